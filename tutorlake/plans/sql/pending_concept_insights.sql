-- One pending insight per distinct concept detected in a valid AI interaction.
WITH {{landed}},
{{ai}},
{{concepts_2}}
SELECT sha256(event_id || '||' || c) AS insight_id, event_id, user_id, session_id, ingestion_time AS extracted_at,
       trim(c, ' ') AS dynamic_concept_name, CAST(1.0 AS DOUBLE) AS extraction_confidence, processing_model,
       'pending' AS validation_status, raw_payload AS ai_attributes
FROM concepts WHERE c IS NOT NULL
