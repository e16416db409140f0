-- Mastery, difficulty, confidence and struggle risk per learner and node from all
-- six evidence kinds; weighted means renormalize over the signals present.
WITH {{landed}},
{{ai}},
{{concepts}},
{{insights}},
{{refs}},
{{scored}},
{{validations}},
{{questions}},
{{paths}},
{{kept}},
{{tree}},
{{curated}},
{{classified}},
{{candidates}},
{{grouped}},
{{first_titles}},
{{parents}},
{{content_taxonomy}},
{{practice}},
{{answers}},
{{typed}},
{{graded}},
{{attempts}},
{{profiles}},
{{dim_learner}},
{{current_learners}},
{{dim_topic}},
{{fact_attempt}},
{{kept_events}},
{{fact_interaction}},
{{fb_landed}},
{{fb_accepted}},
{{topic_items}},
{{slug_keys}},
{{feedback_rows}},
{{fact_feedback}},
{{matchable}},
{{ins_all}},
{{best_ref}},
{{bridge}},
{{ledger}},
{{agg}},
{{state_scores}}
SELECT sha256(s.user_id || '||' || s.taxonomy_id || '||1') AS concept_state_key, c.user_key, d.topic_key,
       1 AS state_version, CAST(s.mastery AS DOUBLE) AS mastery_score, CAST(s.difficulty AS DOUBLE) AS difficulty_score,
       CAST(round(CAST(CAST(s.c AS VARCHAR) AS DECIMAL(38, 18)), 4) AS DOUBLE) AS confidence_score,
       CAST(greatest(s.wrong - 1, 0) AS INTEGER) AS repeated_mistake_count, s.last_practice_score,
       CAST(round(CAST(CAST(CASE WHEN (CASE WHEN (CAST(s.difficulty AS DOUBLE)) IS NOT NULL THEN 0.6 ELSE 0.0 END + CASE WHEN (1 - CAST(s.mastery AS DOUBLE)) IS NOT NULL THEN 0.4 ELSE 0.0 END) > 0 THEN (coalesce((CAST(s.difficulty AS DOUBLE)) * 0.6, 0.0) + coalesce((1 - CAST(s.mastery AS DOUBLE)) * 0.4, 0.0)) / (CASE WHEN (CAST(s.difficulty AS DOUBLE)) IS NOT NULL THEN 0.6 ELSE 0.0 END + CASE WHEN (1 - CAST(s.mastery AS DOUBLE)) IS NOT NULL THEN 0.4 ELSE 0.0 END) END AS VARCHAR) AS DECIMAL(38, 18)), 4) AS DOUBLE)
         AS struggle_risk_score,
       CAST(s.evidence_count AS INTEGER) AS evidence_count, s.last_evidence_time,
       'prototype_weighted_v1' AS state_calculation_version, s.last_evidence_time AS valid_from,
       CAST(NULL AS TIMESTAMPTZ) AS valid_to, true AS is_current, s.user_id, s.taxonomy_id
FROM state_scores s JOIN current_learners c USING (user_id) JOIN dim_topic d USING (taxonomy_id)
