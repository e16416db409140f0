-- First-landed row of each non-NULL key of learning_events: earliest ingestion,
-- then smallest body (NULLs last), then the rest of the row.
SELECT event_id, user_id, session_id, event_type, event_time, ingestion_time, source_system, raw_payload
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY event_id
    ORDER BY ingestion_time ASC NULLS LAST, raw_payload ASC NULLS LAST, user_id ASC NULLS FIRST, session_id ASC NULLS FIRST, event_type ASC NULLS FIRST, event_time ASC NULLS FIRST, ingestion_time ASC NULLS FIRST, source_system ASC NULLS FIRST, raw_payload ASC NULLS FIRST) AS rn
  FROM learning_events
  WHERE event_id IS NOT NULL
) AS ranked
WHERE rn = 1
