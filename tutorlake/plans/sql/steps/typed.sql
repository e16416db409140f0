typed AS (
  SELECT event_id, user_id, session_id, event_time, practice_id, pos,
         json_extract_string(a, '$.question_id') AS question_id,
         CAST(json_extract_string(a, '$.question_version') AS INTEGER) AS question_version,
         json_extract_string(a, '$.selected_option_letter') AS selected_option_letter,
         CAST(json_extract_string(a, '$.hints_used') AS INTEGER) AS hints_used,
         CAST(json_extract_string(a, '$.attempt_duration_seconds') AS INTEGER) AS attempt_duration_seconds
  FROM answers)
