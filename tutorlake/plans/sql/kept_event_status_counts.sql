-- Kept events per normalized type, source and processing status.
WITH {{landed}},
{{kept_2}}
SELECT norm_type AS event_type, lower(trim(source_system, ' ')) AS source_system,
       CASE WHEN valid THEN 'processed' ELSE 'failed' END AS processing_status,
       count(*) AS row_count
FROM kept
WHERE norm_type IN ('ai_learning_interaction', 'practice_submitted')
GROUP BY 1, 2, 3
