-- Lateness of each landed self-report against the 48-hour limit.
WITH {{landed_3}},
{{d}}
SELECT feedback_id, feedback_stage, feedback_time, ingestion_time,
       sign(secs) * floor((abs(secs) * 100 + 30) / 60) / 100.0 AS delay_minutes,
       sign(secs) * floor((abs(secs) * 100 + 1800) / 3600) / 100.0 AS delay_hours,
       CASE WHEN feedback_time IS NULL OR ingestion_time IS NULL THEN 'INVALID_TIMESTAMP'
            WHEN secs < 0 THEN 'INVALID_NEGATIVE_DELAY'
            WHEN secs <= 172800 THEN 'ACCEPTED'
            ELSE 'TOO_LATE' END AS lateness_status
FROM d
