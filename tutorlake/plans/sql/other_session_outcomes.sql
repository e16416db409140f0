-- Mean after-practice confidence and confusion rate from earlier, other sessions.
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
{{fb_landed}},
{{fb_checked}},
{{fb_accepted_2}},
{{reports}}
SELECT a.user_key, a.topic_key, a.session_id, avg(r.confidence_score) AS confidence_after_avg,
       avg(CAST(r.still_confused AS DOUBLE)) AS still_confused_rate
FROM anchors a LEFT JOIN reports r
  ON r.feedback_stage = 'after_practice' AND r.user_key = a.user_key AND r.feedback_time < a.anchor_time
 AND (r.session_id IS NULL OR a.session_id IS NULL OR r.session_id <> a.session_id)
GROUP BY a.user_key, a.topic_key, a.session_id
