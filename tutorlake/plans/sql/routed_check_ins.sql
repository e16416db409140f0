-- On-time general check-ins with overall confidence, motivation and stress.
WITH {{landed_2}},
{{checked}}
SELECT feedback_id, user_id, session_id, feedback_time, ingestion_time, CAST(floor((CAST(floor(epoch(ingestion_time)) AS BIGINT) - CAST(floor(epoch(feedback_time)) AS BIGINT) + 30) / 60) AS INTEGER) AS delay_minutes,
       CAST(CASE WHEN valid THEN json_extract_string(raw_payload, '$.overall_confidence_score') END AS INTEGER) AS overall_confidence_score,
       CAST(CASE WHEN valid THEN json_extract_string(raw_payload, '$.overall_motivation_score') END AS INTEGER) AS overall_motivation_score,
       CAST(CASE WHEN valid THEN json_extract_string(raw_payload, '$.overall_stress_score') END AS INTEGER) AS overall_stress_score,
       trim(CASE WHEN valid THEN json_extract_string(raw_payload, '$.free_text') END, ' ') AS free_text
FROM checked WHERE feedback_stage = 'general_check_in' AND accepted
