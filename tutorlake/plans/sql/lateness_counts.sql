-- Landed self-reports per stage and lateness status.
WITH {{landed_3}},
{{d}}
SELECT feedback_stage,
       CASE WHEN feedback_time IS NULL OR ingestion_time IS NULL THEN 'INVALID_TIMESTAMP'
            WHEN secs < 0 THEN 'INVALID_NEGATIVE_DELAY'
            WHEN secs <= 172800 THEN 'ACCEPTED'
            ELSE 'TOO_LATE' END AS lateness_status,
       count(*) AS row_count
FROM d
GROUP BY 1, 2
