-- The twenty Bronze rules of the landed feedback table: a row fails only when
-- the rule is TRUE (NULL passes); score ranges apply to valid bodies.
WITH {{landed_2}},
checked AS (
  SELECT *, (CASE WHEN raw_payload IS NOT NULL AND trim(raw_payload, ' ') <> '' AND json_valid(raw_payload)
      THEN coalesce(json_type(raw_payload) = 'OBJECT'
       AND coalesce(json_type(raw_payload, '$.confidence_before_score') = 'NULL' OR (json_type(raw_payload, '$.confidence_before_score') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(raw_payload, '$.confidence_before_score') AS HUGEINT) BETWEEN -2147483648 AND 2147483647), true)
       AND coalesce(json_type(raw_payload, '$.perceived_understanding_before_score') = 'NULL' OR (json_type(raw_payload, '$.perceived_understanding_before_score') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(raw_payload, '$.perceived_understanding_before_score') AS HUGEINT) BETWEEN -2147483648 AND 2147483647), true)
       AND coalesce(json_type(raw_payload, '$.expected_difficulty_score') = 'NULL' OR (json_type(raw_payload, '$.expected_difficulty_score') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(raw_payload, '$.expected_difficulty_score') AS HUGEINT) BETWEEN -2147483648 AND 2147483647), true)
       AND coalesce(json_type(raw_payload, '$.confidence_after_score') = 'NULL' OR (json_type(raw_payload, '$.confidence_after_score') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(raw_payload, '$.confidence_after_score') AS HUGEINT) BETWEEN -2147483648 AND 2147483647), true)
       AND coalesce(json_type(raw_payload, '$.perceived_understanding_after_score') = 'NULL' OR (json_type(raw_payload, '$.perceived_understanding_after_score') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(raw_payload, '$.perceived_understanding_after_score') AS HUGEINT) BETWEEN -2147483648 AND 2147483647), true)
       AND coalesce(json_type(raw_payload, '$.perceived_difficulty_score') = 'NULL' OR (json_type(raw_payload, '$.perceived_difficulty_score') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(raw_payload, '$.perceived_difficulty_score') AS HUGEINT) BETWEEN -2147483648 AND 2147483647), true)
       AND coalesce(json_type(raw_payload, '$.still_confused') IN ('NULL', 'BOOLEAN'), true)
       AND coalesce(json_type(raw_payload, '$.overall_confidence_score') = 'NULL' OR (json_type(raw_payload, '$.overall_confidence_score') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(raw_payload, '$.overall_confidence_score') AS HUGEINT) BETWEEN -2147483648 AND 2147483647), true)
       AND coalesce(json_type(raw_payload, '$.overall_motivation_score') = 'NULL' OR (json_type(raw_payload, '$.overall_motivation_score') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(raw_payload, '$.overall_motivation_score') AS HUGEINT) BETWEEN -2147483648 AND 2147483647), true)
       AND coalesce(json_type(raw_payload, '$.overall_stress_score') = 'NULL' OR (json_type(raw_payload, '$.overall_stress_score') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(raw_payload, '$.overall_stress_score') AS HUGEINT) BETWEEN -2147483648 AND 2147483647), true)
       AND coalesce(json_type(raw_payload, '$.topics_feedback') = 'NULL' OR (json_type(raw_payload, '$.topics_feedback') = 'ARRAY' AND coalesce(list_bool_and(list_transform(CAST(json_extract(raw_payload, '$.topics_feedback[*]') AS JSON[]), lambda x: json_type(x) = 'OBJECT' AND coalesce(json_type(x, '$.perceived_understanding_score') = 'NULL' OR (json_type(x, '$.perceived_understanding_score') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(x, '$.perceived_understanding_score') AS HUGEINT) BETWEEN -2147483648 AND 2147483647), true) AND coalesce(json_type(x, '$.confidence_score') = 'NULL' OR (json_type(x, '$.confidence_score') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(x, '$.confidence_score') AS HUGEINT) BETWEEN -2147483648 AND 2147483647), true) AND coalesce(json_type(x, '$.still_confused') IN ('NULL', 'BOOLEAN'), true))), true)), true), false) ELSE false END) AS valid,
         count(*) OVER (PARTITION BY feedback_id) AS copies
  FROM landed),
counts AS (
  SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE coalesce(raw_payload IS NULL OR trim(raw_payload, ' ') = '', false)) AS "payload_not_blank",
       count(*) FILTER (WHERE coalesce(NOT (raw_payload IS NULL OR trim(raw_payload, ' ') = '') AND NOT valid, false)) AS "payload_parses",
       count(*) FILTER (WHERE coalesce(copies > 1, false)) AS "feedback_id_unique",
       count(*) FILTER (WHERE coalesce(ingestion_time < feedback_time, false)) AS "ingestion_not_before_feedback",
       count(*) FILTER (WHERE coalesce(feedback_id IS NULL, false)) AS "not_null_feedback_id",
       count(*) FILTER (WHERE coalesce(user_id IS NULL, false)) AS "not_null_user_id",
       count(*) FILTER (WHERE coalesce(session_id IS NULL, false)) AS "not_null_session_id",
       count(*) FILTER (WHERE coalesce(feedback_stage IS NULL, false)) AS "not_null_feedback_stage",
       count(*) FILTER (WHERE coalesce(feedback_time IS NULL, false)) AS "not_null_feedback_time",
       count(*) FILTER (WHERE coalesce(ingestion_time IS NULL, false)) AS "not_null_ingestion_time",
       count(*) FILTER (WHERE coalesce(feedback_stage NOT IN ('before_practice', 'after_practice', 'general_check_in'), false)) AS "stage_allowed",
       count(*) FILTER (WHERE coalesce(feedback_stage IN ('before_practice', 'after_practice') AND practice_id IS NULL, false)) AS "practice_id_required",
       count(*) FILTER (WHERE coalesce(feedback_stage = 'general_check_in' AND practice_id IS NOT NULL, false)) AS "check_in_without_practice",
       count(*) FILTER (WHERE coalesce(CASE WHEN valid THEN CAST(json_extract_string(raw_payload, '$.confidence_before_score') AS BIGINT) NOT BETWEEN 1 AND 10 END, false)) AS "range_confidence_before_score",
       count(*) FILTER (WHERE coalesce(CASE WHEN valid THEN CAST(json_extract_string(raw_payload, '$.confidence_after_score') AS BIGINT) NOT BETWEEN 1 AND 10 END, false)) AS "range_confidence_after_score",
       count(*) FILTER (WHERE coalesce(CASE WHEN valid THEN CAST(json_extract_string(raw_payload, '$.expected_difficulty_score') AS BIGINT) NOT BETWEEN 1 AND 10 END, false)) AS "range_expected_difficulty_score",
       count(*) FILTER (WHERE coalesce(CASE WHEN valid THEN CAST(json_extract_string(raw_payload, '$.perceived_difficulty_score') AS BIGINT) NOT BETWEEN 1 AND 10 END, false)) AS "range_perceived_difficulty_score",
       count(*) FILTER (WHERE coalesce(CASE WHEN valid THEN CAST(json_extract_string(raw_payload, '$.overall_confidence_score') AS BIGINT) NOT BETWEEN 1 AND 10 END, false)) AS "range_overall_confidence_score",
       count(*) FILTER (WHERE coalesce(CASE WHEN valid THEN CAST(json_extract_string(raw_payload, '$.overall_motivation_score') AS BIGINT) NOT BETWEEN 1 AND 10 END, false)) AS "range_overall_motivation_score",
       count(*) FILTER (WHERE coalesce(CASE WHEN valid THEN CAST(json_extract_string(raw_payload, '$.overall_stress_score') AS BIGINT) NOT BETWEEN 1 AND 10 END, false)) AS "range_overall_stress_score"
  FROM checked),
rules(rule_name, severity) AS (VALUES ('payload_not_blank', 'FAIL'), ('payload_parses', 'FAIL'), ('feedback_id_unique', 'FAIL'), ('ingestion_not_before_feedback', 'FAIL'), ('not_null_feedback_id', 'FAIL'), ('not_null_user_id', 'FAIL'), ('not_null_session_id', 'FAIL'), ('not_null_feedback_stage', 'FAIL'), ('not_null_feedback_time', 'FAIL'), ('not_null_ingestion_time', 'FAIL'), ('stage_allowed', 'FAIL'), ('practice_id_required', 'WARNING'), ('check_in_without_practice', 'WARNING'), ('range_confidence_before_score', 'WARNING'), ('range_confidence_after_score', 'WARNING'), ('range_expected_difficulty_score', 'WARNING'), ('range_perceived_difficulty_score', 'WARNING'), ('range_overall_confidence_score', 'WARNING'), ('range_overall_motivation_score', 'WARNING'), ('range_overall_stress_score', 'WARNING')),
long AS (SELECT total_rows, rule_name, failed_rows FROM counts UNPIVOT (failed_rows FOR rule_name IN ("payload_not_blank", "payload_parses", "feedback_id_unique", "ingestion_not_before_feedback", "not_null_feedback_id", "not_null_user_id", "not_null_session_id", "not_null_feedback_stage", "not_null_feedback_time", "not_null_ingestion_time", "stage_allowed", "practice_id_required", "check_in_without_practice", "range_confidence_before_score", "range_confidence_after_score", "range_expected_difficulty_score", "range_perceived_difficulty_score", "range_overall_confidence_score", "range_overall_motivation_score", "range_overall_stress_score")))
SELECT r.rule_name, r.severity, l.total_rows, l.failed_rows,
       CASE WHEN l.failed_rows = 0 THEN 'PASS' ELSE r.severity END AS status
FROM rules r JOIN long l USING (rule_name)
