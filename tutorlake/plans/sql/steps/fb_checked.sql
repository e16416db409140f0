fb_checked AS (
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
         CAST(floor(epoch(ingestion_time)) AS BIGINT) - CAST(floor(epoch(feedback_time)) AS BIGINT) AS secs
  FROM fb_landed)
