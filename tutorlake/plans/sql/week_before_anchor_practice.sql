-- Practice on the anchor's topic in [t - 7 days, t), by a plain inequality join.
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
{{anchors}}
SELECT a.user_key, a.topic_key, a.session_id,
       avg(h.score) AS avg_score_last_7_days,
       count(*) FILTER (WHERE h.is_correct = false) / nullif(count(h.is_correct), 0) AS failure_rate_last_7_days,
       CAST(coalesce(sum(h.hints_used), 0) AS BIGINT) AS hints_used_last_7_days,
       avg(h.attempt_duration_seconds) AS avg_attempt_duration
FROM anchors a LEFT JOIN fact_attempt h
  ON h.user_key = a.user_key AND h.topic_key = a.topic_key
 AND h.event_time >= a.anchor_time - INTERVAL 7 DAY AND h.event_time < a.anchor_time
GROUP BY a.user_key, a.topic_key, a.session_id
