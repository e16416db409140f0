insights AS (
  SELECT sha256(event_id || '||' || c) AS insight_id, user_id, session_id, ingestion_time AS extracted_at,
         trim(c, ' ') AS dynamic_concept_name, lower(trim(c, ' ')) AS needle
  FROM concepts WHERE c IS NOT NULL)
