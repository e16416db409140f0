-- The fifteen point-in-time difficulty features of each anchor, each from facts
-- strictly before the anchor time (plain inequality joins).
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
{{agg_by_day}},
{{state_scores}},
{{state}},
{{ai_all}},
{{ins_full}},
{{ins}},
{{best}},
{{ref_keys}},
{{rel}},
{{name_keys}},
{{fact_validation}},
{{anchors}},
{{practice_scores}},
{{firsts}},
{{gaps}},
{{illusion}},
st AS (
  SELECT c.user_key, d.topic_key, CAST(greatest(s.wrong - 1, 0) AS INTEGER) AS repeated_mistake_count,
         s.last_evidence_time AS valid_from
  FROM state_scores s JOIN current_learners c USING (user_id) JOIN dim_topic d USING (taxonomy_id)),
trail AS (
  SELECT a.user_key, a.topic_key, a.session_id, avg(h.score) AS avg_score_last_7_days,
         count(*) FILTER (WHERE h.is_correct = false) / nullif(count(h.is_correct), 0) AS failure_rate_last_7_days,
         CAST(coalesce(sum(h.hints_used), 0) AS BIGINT) AS hints_used_last_7_days, avg(h.attempt_duration_seconds) AS avg_attempt_duration
  FROM anchors a LEFT JOIN fact_attempt h
    ON h.user_key = a.user_key AND h.topic_key = a.topic_key
   AND h.event_time >= a.anchor_time - INTERVAL 7 DAY AND h.event_time < a.anchor_time
  GROUP BY 1, 2, 3),
prior AS (
  SELECT a.user_key, a.topic_key, a.session_id, avg(r.confidence_score) AS confidence_before_avg
  FROM anchors a LEFT JOIN fact_feedback r
    ON r.feedback_stage = 'before_practice' AND r.user_key = a.user_key AND r.session_id = a.session_id
   AND r.feedback_time < a.anchor_time
  GROUP BY 1, 2, 3),
outcomes AS (
  SELECT a.user_key, a.topic_key, a.session_id, avg(r.confidence_score) AS confidence_after_avg,
         avg(CAST(r.still_confused AS DOUBLE)) AS still_confused_rate
  FROM anchors a LEFT JOIN fact_feedback r
    ON r.feedback_stage = 'after_practice' AND r.user_key = a.user_key AND r.feedback_time < a.anchor_time
   AND (r.session_id IS NULL OR a.session_id IS NULL OR r.session_id <> a.session_id)
  GROUP BY 1, 2, 3),
vals AS (
  SELECT a.user_key, a.topic_key, a.session_id, avg(v.extraction_confidence) AS extraction_confidence_avg,
         avg(v.reliability_score) AS reliability_score_avg
  FROM anchors a LEFT JOIN fact_validation v
    ON v.user_key = a.user_key AND v.topic_key = a.topic_key AND v.validation_time < a.anchor_time
  GROUP BY 1, 2, 3),
as_of AS (
  SELECT a.user_key, a.topic_key, a.session_id,
         coalesce(arg_max(s.repeated_mistake_count, s.valid_from), 0) AS repeated_mistake_count
  FROM anchors a LEFT JOIN st s
    ON s.user_key = a.user_key AND s.topic_key = a.topic_key AND s.valid_from < a.anchor_time
  GROUP BY 1, 2, 3),
past_gaps AS (
  SELECT a.user_key, a.topic_key, a.session_id, avg(i.illusion_gap_score) AS illusion_gap_score
  FROM anchors a LEFT JOIN (
      SELECT i.*, greatest(b.answered, r.reported) AS known FROM illusion i
      JOIN (SELECT user_key, topic_key, session_id, max(event_time) AS answered FROM fact_attempt
            GROUP BY 1, 2, 3 HAVING count(event_time) = count(*)) b USING (user_key, topic_key, session_id)
      JOIN (SELECT user_key, session_id, max(feedback_time) AS reported FROM fact_feedback
            WHERE feedback_stage IN ('before_practice', 'after_practice')
            GROUP BY 1, 2 HAVING count(feedback_time) = count(*)) r USING (user_key, session_id)) i
    ON i.user_key = a.user_key AND i.topic_key = a.topic_key AND i.known < a.anchor_time
   AND (i.session_id IS NULL OR a.session_id IS NULL OR i.session_id <> a.session_id)
  GROUP BY 1, 2, 3)
SELECT a.user_key, a.topic_key, a.session_id, a.anchor_time,
       t.avg_score_last_7_days, t.failure_rate_last_7_days, t.hints_used_last_7_days, t.avg_attempt_duration,
       p.confidence_before_avg, o.confidence_after_avg, o.still_confused_rate, g.illusion_gap_score,
       CAST(s.repeated_mistake_count AS INTEGER) AS repeated_mistake_count,
       v.extraction_confidence_avg, v.reliability_score_avg,
       CAST(NULL AS DOUBLE) AS overall_motivation_avg, CAST(NULL AS DOUBLE) AS overall_stress_avg,
       CAST(NULL AS DOUBLE) AS topic_self_reported_understanding_avg, p.confidence_before_avg AS topic_confidence_avg
FROM anchors a
JOIN trail t ON t.user_key = a.user_key AND t.topic_key = a.topic_key AND t.session_id IS NOT DISTINCT FROM a.session_id
JOIN prior p ON p.user_key = a.user_key AND p.topic_key = a.topic_key AND p.session_id IS NOT DISTINCT FROM a.session_id
JOIN outcomes o ON o.user_key = a.user_key AND o.topic_key = a.topic_key AND o.session_id IS NOT DISTINCT FROM a.session_id
JOIN vals v ON v.user_key = a.user_key AND v.topic_key = a.topic_key AND v.session_id IS NOT DISTINCT FROM a.session_id
JOIN as_of s ON s.user_key = a.user_key AND s.topic_key = a.topic_key AND s.session_id IS NOT DISTINCT FROM a.session_id
JOIN past_gaps g ON g.user_key = a.user_key AND g.topic_key = a.topic_key AND g.session_id IS NOT DISTINCT FROM a.session_id
