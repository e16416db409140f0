-- First-landed row of each non-NULL key of learning_feedback: earliest ingestion,
-- then smallest body (NULLs last), then the rest of the row.
SELECT feedback_id, user_id, session_id, practice_id, feedback_stage, feedback_time, ingestion_time, raw_payload
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY feedback_id
    ORDER BY ingestion_time ASC NULLS LAST, raw_payload ASC NULLS LAST, user_id ASC NULLS FIRST, session_id ASC NULLS FIRST, practice_id ASC NULLS FIRST, feedback_stage ASC NULLS FIRST, feedback_time ASC NULLS FIRST, ingestion_time ASC NULLS FIRST, raw_payload ASC NULLS FIRST) AS rn
  FROM learning_feedback
  WHERE feedback_id IS NOT NULL
) AS ranked
WHERE rn = 1
