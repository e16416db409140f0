-- Landed events that fail no Bronze rule (warnings included).
WITH {{landed}},
{{checked_3}}
SELECT event_id, user_id, session_id, event_type, event_time, ingestion_time, source_system, raw_payload
FROM checked
WHERE NOT (coalesce(raw_payload IS NULL OR trim(raw_payload, ' ') = '', false) OR coalesce(NOT (raw_payload IS NULL OR trim(raw_payload, ' ') = '') AND NOT valid, false) OR coalesce(copies > 1, false) OR coalesce(ingestion_time < event_time, false) OR coalesce(event_id IS NULL, false) OR coalesce(user_id IS NULL, false) OR coalesce(session_id IS NULL, false) OR coalesce(event_type IS NULL, false) OR coalesce(event_time IS NULL, false) OR coalesce(ingestion_time IS NULL, false) OR coalesce(source_system IS NULL, false) OR coalesce(event_type NOT IN ('ai_learning_interaction', 'practice_submitted'), false) OR coalesce((event_type = 'practice_submitted' AND source_system <> 'practice_app') OR (event_type = 'ai_learning_interaction' AND source_system <> 'chat'), false))
