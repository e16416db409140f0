-- Mean extraction confidence and reliability of the learner's validations on the
-- anchor's topic strictly before the anchor (plain inequality join).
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
{{ai_all}},
{{ins_full}},
{{ins}},
{{best}},
{{ref_keys}},
{{rel}},
{{name_keys}},
{{fact_validation}},
{{anchors}}
SELECT a.user_key, a.topic_key, a.session_id, avg(v.extraction_confidence) AS extraction_confidence_avg,
       avg(v.reliability_score) AS reliability_score_avg
FROM anchors a LEFT JOIN fact_validation v
  ON v.user_key = a.user_key AND v.topic_key = a.topic_key AND v.validation_time < a.anchor_time
GROUP BY a.user_key, a.topic_key, a.session_id
