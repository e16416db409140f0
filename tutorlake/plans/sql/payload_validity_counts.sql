-- NULL, blank and invalid JSON bodies of each raw feed.  A body is valid when it is
-- a JSON object whose declared fields, when present and non-null, have their types.
SELECT 'learner_profiles' AS table_name, count(*) AS total_rows,
       count(*) FILTER (WHERE raw_payload IS NULL) AS null_payloads,
       count(*) FILTER (WHERE raw_payload IS NOT NULL AND trim(raw_payload, ' ') = '') AS blank_payloads,
       count(*) FILTER (WHERE raw_payload IS NOT NULL AND trim(raw_payload, ' ') <> '' AND NOT (CASE WHEN raw_payload IS NOT NULL AND trim(raw_payload, ' ') <> '' AND json_valid(raw_payload)
      THEN coalesce(json_type(raw_payload) = 'OBJECT', false) ELSE false END)) AS invalid_payloads
FROM learner_profiles
UNION ALL
SELECT 'question_bank' AS table_name, count(*) AS total_rows,
       count(*) FILTER (WHERE raw_payload IS NULL) AS null_payloads,
       count(*) FILTER (WHERE raw_payload IS NOT NULL AND trim(raw_payload, ' ') = '') AS blank_payloads,
       count(*) FILTER (WHERE raw_payload IS NOT NULL AND trim(raw_payload, ' ') <> '' AND NOT (CASE WHEN raw_payload IS NOT NULL AND trim(raw_payload, ' ') <> '' AND json_valid(raw_payload)
      THEN coalesce(json_type(raw_payload) = 'OBJECT'
       AND coalesce(json_type(raw_payload, '$.difficulty_level') = 'NULL' OR (json_type(raw_payload, '$.difficulty_level') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(raw_payload, '$.difficulty_level') AS HUGEINT) BETWEEN -2147483648 AND 2147483647), true)
       AND coalesce(json_type(raw_payload, '$.is_active') IN ('NULL', 'BOOLEAN'), true), false) ELSE false END)) AS invalid_payloads
FROM question_bank
UNION ALL
SELECT 'reference_materials' AS table_name, count(*) AS total_rows,
       count(*) FILTER (WHERE raw_payload IS NULL) AS null_payloads,
       count(*) FILTER (WHERE raw_payload IS NOT NULL AND trim(raw_payload, ' ') = '') AS blank_payloads,
       count(*) FILTER (WHERE raw_payload IS NOT NULL AND trim(raw_payload, ' ') <> '' AND NOT (CASE WHEN raw_payload IS NOT NULL AND trim(raw_payload, ' ') <> '' AND json_valid(raw_payload)
      THEN coalesce(json_type(raw_payload) = 'OBJECT'
       AND coalesce(json_type(raw_payload, '$.page_number') = 'NULL' OR (json_type(raw_payload, '$.page_number') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(raw_payload, '$.page_number') AS HUGEINT) BETWEEN -2147483648 AND 2147483647), true), false) ELSE false END)) AS invalid_payloads
FROM reference_materials
UNION ALL
SELECT 'learning_events' AS table_name, count(*) AS total_rows,
       count(*) FILTER (WHERE raw_payload IS NULL) AS null_payloads,
       count(*) FILTER (WHERE raw_payload IS NOT NULL AND trim(raw_payload, ' ') = '') AS blank_payloads,
       count(*) FILTER (WHERE raw_payload IS NOT NULL AND trim(raw_payload, ' ') <> '' AND NOT (CASE WHEN raw_payload IS NOT NULL AND trim(raw_payload, ' ') <> '' AND json_valid(raw_payload)
      THEN coalesce(json_type(raw_payload) = 'OBJECT'
       AND coalesce(json_type(raw_payload, '$.possible_confusion') IN ('NULL', 'BOOLEAN'), true)
       AND coalesce(json_type(raw_payload, '$.important_points') IN ('NULL', 'ARRAY'), true)
       AND coalesce(json_type(raw_payload, '$.detected_concepts') IN ('NULL', 'ARRAY'), true)
       AND coalesce(json_type(raw_payload, '$.difficulty_indicators') IN ('NULL', 'ARRAY'), true)
       AND coalesce(json_type(raw_payload, '$.answers') = 'NULL' OR (json_type(raw_payload, '$.answers') = 'ARRAY' AND coalesce(list_bool_and(list_transform(CAST(json_extract(raw_payload, '$.answers[*]') AS JSON[]), lambda x: json_type(x) = 'OBJECT' AND coalesce(json_type(x, '$.question_version') = 'NULL' OR (json_type(x, '$.question_version') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(x, '$.question_version') AS HUGEINT) BETWEEN -2147483648 AND 2147483647), true) AND coalesce(json_type(x, '$.hints_used') = 'NULL' OR (json_type(x, '$.hints_used') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(x, '$.hints_used') AS HUGEINT) BETWEEN -2147483648 AND 2147483647), true) AND coalesce(json_type(x, '$.attempt_duration_seconds') = 'NULL' OR (json_type(x, '$.attempt_duration_seconds') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(x, '$.attempt_duration_seconds') AS HUGEINT) BETWEEN -2147483648 AND 2147483647), true))), true)), true), false) ELSE false END)) AS invalid_payloads
FROM learning_events
UNION ALL
SELECT 'learning_feedback' AS table_name, count(*) AS total_rows,
       count(*) FILTER (WHERE raw_payload IS NULL) AS null_payloads,
       count(*) FILTER (WHERE raw_payload IS NOT NULL AND trim(raw_payload, ' ') = '') AS blank_payloads,
       count(*) FILTER (WHERE raw_payload IS NOT NULL AND trim(raw_payload, ' ') <> '' AND NOT (CASE WHEN raw_payload IS NOT NULL AND trim(raw_payload, ' ') <> '' AND json_valid(raw_payload)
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
       AND coalesce(json_type(raw_payload, '$.topics_feedback') = 'NULL' OR (json_type(raw_payload, '$.topics_feedback') = 'ARRAY' AND coalesce(list_bool_and(list_transform(CAST(json_extract(raw_payload, '$.topics_feedback[*]') AS JSON[]), lambda x: json_type(x) = 'OBJECT' AND coalesce(json_type(x, '$.perceived_understanding_score') = 'NULL' OR (json_type(x, '$.perceived_understanding_score') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(x, '$.perceived_understanding_score') AS HUGEINT) BETWEEN -2147483648 AND 2147483647), true) AND coalesce(json_type(x, '$.confidence_score') = 'NULL' OR (json_type(x, '$.confidence_score') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(x, '$.confidence_score') AS HUGEINT) BETWEEN -2147483648 AND 2147483647), true) AND coalesce(json_type(x, '$.still_confused') IN ('NULL', 'BOOLEAN'), true))), true)), true), false) ELSE false END)) AS invalid_payloads
FROM learning_feedback
