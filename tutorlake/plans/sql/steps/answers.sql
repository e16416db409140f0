answers AS (
  SELECT event_id, user_id, session_id, event_time, json_extract_string(raw_payload, '$.practice_id') AS practice_id,
         unnest(CAST(json_extract(raw_payload, '$.answers[*]') AS JSON[])) AS a,
         unnest(range(len(CAST(json_extract(raw_payload, '$.answers[*]') AS JSON[])))) AS pos
  FROM practice)
