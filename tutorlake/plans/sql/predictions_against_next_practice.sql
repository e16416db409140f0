-- Each model version's predictions against the learner's next session on the topic; every pair is compared.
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
{{anchors}},
chosen AS (
  SELECT user_id, taxonomy_id, model_version, prediction_created_at AS t, struggle_probability AS p
  FROM prediction_history
  WHERE user_id IS NOT NULL AND taxonomy_id IS NOT NULL AND session_id IS NOT NULL AND prediction IS NOT NULL
    AND struggle_probability IS NOT NULL AND model_version IS NOT NULL AND prediction_created_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, taxonomy_id, session_id, model_version
                             ORDER BY prediction_created_at DESC, struggle_probability DESC) = 1),
sessions AS (
  SELECT l.user_id, d.taxonomy_id, a.session_id, anchor_time, CASE WHEN session_avg_score <= 0.5 THEN 1 ELSE 0 END AS outcome
  FROM anchors a JOIN dim_learner l USING (user_key) JOIN dim_topic d USING (topic_key)),
numbered AS (SELECT *, row_number() OVER () AS id FROM chosen),
judged AS (
  SELECT n.id, arg_min(outcome, (anchor_time, session_id IS NULL, coalesce(session_id, ''))) AS outcome
  FROM numbered n JOIN sessions s ON s.user_id = n.user_id AND s.taxonomy_id = n.taxonomy_id AND anchor_time > t GROUP BY n.id),
results AS (SELECT model_version, p, outcome FROM numbered LEFT JOIN judged USING (id)),
pairs AS (
  SELECT a.model_version, avg(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0.0 END) AS auc
  FROM results a JOIN results b ON a.model_version = b.model_version AND a.outcome = 1 AND b.outcome = 0
  GROUP BY a.model_version)
SELECT model_version, count(*) AS predictions, count(outcome) AS judged, count(*) FILTER (WHERE outcome = 1) AS struggles,
       avg(CASE WHEN (p > 0.5) = (outcome = 1) THEN 1.0 WHEN outcome IS NOT NULL THEN 0.0 END) AS accuracy,
       avg((p - outcome) * (p - outcome)) AS brier_score, any_value(auc) AS auc
FROM results LEFT JOIN pairs USING (model_version) GROUP BY model_version
