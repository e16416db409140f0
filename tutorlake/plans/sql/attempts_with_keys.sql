-- Graded attempts of learners with a current profile, with the current learner key
-- and the topic key of their question's subtopic node.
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
{{fact_attempt}}
SELECT sha256(concat_ws('||', attempt_id, event_id, question_id)) AS attempt_key, attempt_id, event_id, user_key,
       session_id, topic_key, practice_id, question_id, question_version, event_time AS attempt_time,
       selected_option_letter, is_correct, score, hints_used, attempt_duration_seconds, attempt_number
FROM fact_attempt
