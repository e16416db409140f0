fb_landed AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY feedback_id
      ORDER BY ingestion_time ASC NULLS LAST, raw_payload ASC NULLS LAST, user_id ASC NULLS FIRST, session_id ASC NULLS FIRST, practice_id ASC NULLS FIRST, feedback_stage ASC NULLS FIRST, feedback_time ASC NULLS FIRST) AS rn
    FROM learning_feedback WHERE feedback_id IS NOT NULL) t
  WHERE rn = 1)
