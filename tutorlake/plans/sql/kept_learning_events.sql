-- Landed events of the two kept types with normalized type and source, UTC date
-- and hour, and whether the body is valid.
WITH {{landed}},
{{kept_2}}
SELECT event_id, user_id, session_id, norm_type AS event_type, event_time, ingestion_time,
       lower(trim(source_system, ' ')) AS source_system,
       CAST(timezone('UTC', event_time) AS DATE) AS event_date,
       CAST(hour(timezone('UTC', event_time)) AS INTEGER) AS event_hour,
       valid AS payload_valid,
       CASE WHEN valid THEN 'processed' ELSE 'failed' END AS processing_status
FROM kept
WHERE norm_type IN ('ai_learning_interaction', 'practice_submitted')
