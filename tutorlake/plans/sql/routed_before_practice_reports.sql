-- On-time before-practice reports with their ingestion delay in whole minutes.
WITH {{landed_2}},
{{checked}}
SELECT feedback_id, user_id, session_id, practice_id, feedback_time, ingestion_time, CAST(floor((CAST(floor(epoch(ingestion_time)) AS BIGINT) - CAST(floor(epoch(feedback_time)) AS BIGINT) + 30) / 60) AS INTEGER) AS delay_minutes,
       CAST(CASE WHEN valid THEN json_extract_string(raw_payload, '$.confidence_before_score') END AS INTEGER) AS confidence_before_score,
       CAST(CASE WHEN valid THEN json_extract_string(raw_payload, '$.perceived_understanding_before_score') END AS INTEGER) AS perceived_understanding_before_score,
       CAST(CASE WHEN valid THEN json_extract_string(raw_payload, '$.expected_difficulty_score') END AS INTEGER) AS expected_difficulty_score,
       trim(CASE WHEN valid THEN json_extract_string(raw_payload, '$.free_text_before') END, ' ') AS free_text_before
FROM checked WHERE feedback_stage = 'before_practice' AND accepted
