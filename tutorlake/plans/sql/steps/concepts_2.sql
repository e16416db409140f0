concepts AS (
  SELECT DISTINCT event_id, user_id, session_id, ingestion_time, raw_payload,
         json_extract_string(raw_payload, '$.processing_model') AS processing_model,
         unnest(json_extract_string(raw_payload, '$.detected_concepts[*]')) AS c
  FROM ai)
