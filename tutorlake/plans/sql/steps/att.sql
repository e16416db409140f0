att AS (SELECT *, CAST(CASE WHEN is_correct THEN 1.0 ELSE 0.0 END AS DOUBLE) AS score,
               sha256(concat_ws('||', event_id, question_id, CAST(attempt_number AS VARCHAR))) AS attempt_id FROM graded)
