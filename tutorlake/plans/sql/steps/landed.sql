landed AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY event_id
      ORDER BY ingestion_time ASC NULLS LAST, raw_payload ASC NULLS LAST, user_id ASC NULLS FIRST, session_id ASC NULLS FIRST, event_type ASC NULLS FIRST, event_time ASC NULLS FIRST, source_system ASC NULLS FIRST) AS rn
    FROM learning_events WHERE event_id IS NOT NULL) t
  WHERE rn = 1)
