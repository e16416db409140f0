-- On-time after-practice reports with their ingestion delay in whole minutes.
WITH {{landed_2}},
{{checked}}
SELECT feedback_id, user_id, session_id, practice_id, feedback_time, ingestion_time, CAST(floor((CAST(floor(epoch(ingestion_time)) AS BIGINT) - CAST(floor(epoch(feedback_time)) AS BIGINT) + 30) / 60) AS INTEGER) AS delay_minutes,
       CAST(CASE WHEN valid THEN json_extract_string(raw_payload, '$.confidence_after_score') END AS INTEGER) AS confidence_after_score,
       CAST(CASE WHEN valid THEN json_extract_string(raw_payload, '$.perceived_understanding_after_score') END AS INTEGER) AS perceived_understanding_after_score,
       CAST(CASE WHEN valid THEN json_extract_string(raw_payload, '$.perceived_difficulty_score') END AS INTEGER) AS perceived_difficulty_score,
       CASE WHEN valid THEN CAST(json_extract(raw_payload, '$.still_confused') AS BOOLEAN) END AS still_confused,
       trim(CASE WHEN valid THEN json_extract_string(raw_payload, '$.free_text_after') END, ' ') AS free_text_after
FROM checked WHERE feedback_stage = 'after_practice' AND accepted
