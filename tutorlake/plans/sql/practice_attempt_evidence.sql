-- Each graded attempt as evidence on its question's subtopic node.
WITH {{landed}},
{{practice}},
{{answers}},
{{typed}},
{{questions}},
{{graded_2}},
{{mapped}}
SELECT sha256('practice_attempt||' || attempt_id || '||' || taxonomy_id) AS evidence_id, user_id, session_id,
       taxonomy_id, event_id, attempt_id, 'practice_attempt' AS evidence_type, event_time AS evidence_time,
       is_correct, CAST(CASE WHEN is_correct THEN 1.0 ELSE 0.0 END AS DOUBLE) AS score, hints_used, attempt_duration_seconds,
       attempt_number, 'practice_attempts' AS source_table
FROM mapped
