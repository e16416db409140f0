ai AS (
  SELECT * FROM (SELECT *, lower(trim(event_type, ' ')) AS norm_type,
                        (CASE WHEN raw_payload IS NOT NULL AND trim(raw_payload, ' ') <> '' AND json_valid(raw_payload)
      THEN coalesce(json_type(raw_payload) = 'OBJECT'
       AND coalesce(json_type(raw_payload, '$.possible_confusion') IN ('NULL', 'BOOLEAN'), true)
       AND coalesce(json_type(raw_payload, '$.important_points') IN ('NULL', 'ARRAY'), true)
       AND coalesce(json_type(raw_payload, '$.detected_concepts') IN ('NULL', 'ARRAY'), true)
       AND coalesce(json_type(raw_payload, '$.difficulty_indicators') IN ('NULL', 'ARRAY'), true)
       AND coalesce(json_type(raw_payload, '$.answers') = 'NULL' OR (json_type(raw_payload, '$.answers') = 'ARRAY' AND coalesce(list_bool_and(list_transform(CAST(json_extract(raw_payload, '$.answers[*]') AS JSON[]), lambda x: json_type(x) = 'OBJECT' AND coalesce(json_type(x, '$.question_version') = 'NULL' OR (json_type(x, '$.question_version') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(x, '$.question_version') AS HUGEINT) BETWEEN -2147483648 AND 2147483647), true) AND coalesce(json_type(x, '$.hints_used') = 'NULL' OR (json_type(x, '$.hints_used') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(x, '$.hints_used') AS HUGEINT) BETWEEN -2147483648 AND 2147483647), true) AND coalesce(json_type(x, '$.attempt_duration_seconds') = 'NULL' OR (json_type(x, '$.attempt_duration_seconds') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(x, '$.attempt_duration_seconds') AS HUGEINT) BETWEEN -2147483648 AND 2147483647), true))), true)), true), false) ELSE false END) AS valid FROM landed) k
  WHERE norm_type = 'ai_learning_interaction' AND valid)
