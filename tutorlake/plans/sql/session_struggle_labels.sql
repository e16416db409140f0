-- Struggle label per anchor: mean session score on the topic at most one half.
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
SELECT user_key, topic_key, session_id, session_avg_score,
       CAST(CASE WHEN session_avg_score <= 0.5 THEN 1.0 ELSE 0.0 END AS DOUBLE) AS struggle_label
FROM anchors
