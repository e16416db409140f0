concepts AS (
  SELECT DISTINCT event_id, user_id, session_id, ingestion_time,
         unnest(json_extract_string(raw_payload, '$.detected_concepts[*]')) AS c
  FROM ai)
