-- Every answer of every valid practice submission graded against its question
-- version, numbered per (learner, question) by event time, event id and position.
WITH {{landed}},
{{practice}},
{{answers}},
{{typed}},
{{questions}},
{{graded_2}}
SELECT sha256(concat_ws('||', event_id, question_id, CAST(attempt_number AS VARCHAR))) AS attempt_id,
       event_id, user_id, session_id, practice_id, question_id, question_version,
       event_time AS attempt_time, selected_option_letter, is_correct,
       CAST(CASE WHEN is_correct THEN 1.0 ELSE 0.0 END AS DOUBLE) AS score, hints_used, attempt_duration_seconds, attempt_number
FROM graded
