-- Mean confidence reported before practice earlier in the anchor's own session.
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
SELECT a.user_key, a.topic_key, a.session_id, avg(r.confidence_score) AS confidence_before_avg
FROM anchors a LEFT JOIN reports r
  ON r.feedback_stage = 'before_practice' AND r.user_key = a.user_key AND r.session_id = a.session_id
 AND r.feedback_time < a.anchor_time
GROUP BY a.user_key, a.topic_key, a.session_id
