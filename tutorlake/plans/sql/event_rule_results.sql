-- The thirteen Bronze rules of the landed event table: a row fails only when
-- the rule is TRUE (NULL passes).
WITH {{landed}},
{{checked_3}},
counts AS (
  SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE coalesce(raw_payload IS NULL OR trim(raw_payload, ' ') = '', false)) AS "payload_not_blank",
       count(*) FILTER (WHERE coalesce(NOT (raw_payload IS NULL OR trim(raw_payload, ' ') = '') AND NOT valid, false)) AS "payload_parses",
       count(*) FILTER (WHERE coalesce(copies > 1, false)) AS "event_id_unique",
       count(*) FILTER (WHERE coalesce(ingestion_time < event_time, false)) AS "ingestion_not_before_event",
       count(*) FILTER (WHERE coalesce(event_id IS NULL, false)) AS "not_null_event_id",
       count(*) FILTER (WHERE coalesce(user_id IS NULL, false)) AS "not_null_user_id",
       count(*) FILTER (WHERE coalesce(session_id IS NULL, false)) AS "not_null_session_id",
       count(*) FILTER (WHERE coalesce(event_type IS NULL, false)) AS "not_null_event_type",
       count(*) FILTER (WHERE coalesce(event_time IS NULL, false)) AS "not_null_event_time",
       count(*) FILTER (WHERE coalesce(ingestion_time IS NULL, false)) AS "not_null_ingestion_time",
       count(*) FILTER (WHERE coalesce(source_system IS NULL, false)) AS "not_null_source_system",
       count(*) FILTER (WHERE coalesce(event_type NOT IN ('ai_learning_interaction', 'practice_submitted'), false)) AS "event_type_allowed",
       count(*) FILTER (WHERE coalesce((event_type = 'practice_submitted' AND source_system <> 'practice_app') OR (event_type = 'ai_learning_interaction' AND source_system <> 'chat'), false)) AS "source_matches_type"
  FROM checked),
rules(rule_name, severity) AS (VALUES ('payload_not_blank', 'FAIL'), ('payload_parses', 'FAIL'), ('event_id_unique', 'FAIL'), ('ingestion_not_before_event', 'FAIL'), ('not_null_event_id', 'FAIL'), ('not_null_user_id', 'FAIL'), ('not_null_session_id', 'FAIL'), ('not_null_event_type', 'FAIL'), ('not_null_event_time', 'FAIL'), ('not_null_ingestion_time', 'FAIL'), ('not_null_source_system', 'FAIL'), ('event_type_allowed', 'FAIL'), ('source_matches_type', 'WARNING')),
long AS (SELECT total_rows, rule_name, failed_rows FROM counts UNPIVOT (failed_rows FOR rule_name IN ("payload_not_blank", "payload_parses", "event_id_unique", "ingestion_not_before_event", "not_null_event_id", "not_null_user_id", "not_null_session_id", "not_null_event_type", "not_null_event_time", "not_null_ingestion_time", "not_null_source_system", "event_type_allowed", "source_matches_type")))
SELECT r.rule_name, r.severity, l.total_rows, l.failed_rows,
       CASE WHEN l.failed_rows = 0 THEN 'PASS' ELSE r.severity END AS status
FROM rules r JOIN long l USING (rule_name)
