-- Late-arrival verdict over the landed self-reports.  Routing sends every
-- accepted report of the three stages to its table and nothing else, so the
-- violation count is that of accepted reports missing from their stage.
WITH landed AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY feedback_id ORDER BY ingestion_time ASC NULLS LAST, raw_payload ASC NULLS LAST,
               user_id ASC NULLS FIRST, session_id ASC NULLS FIRST, practice_id ASC NULLS FIRST,
               feedback_stage ASC NULLS FIRST, feedback_time ASC NULLS FIRST) AS rn
    FROM learning_feedback WHERE feedback_id IS NOT NULL) t
  WHERE rn = 1),
classified AS (
  SELECT *, CASE WHEN feedback_time IS NULL OR ingestion_time IS NULL THEN 'INVALID_TIMESTAMP'
                 WHEN secs < 0 THEN 'INVALID_NEGATIVE_DELAY'
                 WHEN secs <= 172800 THEN 'ACCEPTED'
                 ELSE 'TOO_LATE' END AS status
  FROM (SELECT *, CAST(floor(epoch(ingestion_time)) AS BIGINT)
                  - CAST(floor(epoch(feedback_time)) AS BIGINT) AS secs FROM landed) x),
routed AS (
  SELECT feedback_stage, feedback_id FROM classified
  WHERE status = 'ACCEPTED' AND feedback_stage IN ('before_practice', 'after_practice', 'general_check_in')),
violations AS (
  SELECT count(*) AS n FROM classified c
  WHERE c.feedback_stage IN ('before_practice', 'after_practice', 'general_check_in')
    AND ((c.status = 'ACCEPTED' AND NOT EXISTS (SELECT 1 FROM routed r WHERE r.feedback_id = c.feedback_id
                                                  AND r.feedback_stage = c.feedback_stage))
         OR (c.status = 'TOO_LATE' AND EXISTS (SELECT 1 FROM routed r WHERE r.feedback_id = c.feedback_id
                                                 AND r.feedback_stage = c.feedback_stage)))),
s AS (
  SELECT count(*) AS total_rows,
         count(*) FILTER (WHERE status = 'ACCEPTED') AS accepted,
         count(*) FILTER (WHERE status = 'TOO_LATE') AS too_late,
         count(*) FILTER (WHERE status = 'INVALID_TIMESTAMP') AS invalid_timestamp,
         count(*) FILTER (WHERE status = 'INVALID_NEGATIVE_DELAY') AS invalid_negative_delay
  FROM classified)
SELECT total_rows, accepted, too_late, invalid_timestamp, invalid_negative_delay, n AS violations,
       CASE WHEN accepted + too_late + invalid_timestamp + invalid_negative_delay != total_rows
                 OR invalid_timestamp + invalid_negative_delay > 0 OR n > 0 THEN 'FAIL' ELSE 'PASS' END AS verdict
FROM s, violations
