-- Per learner and UTC day with attempts or after-practice reports: score,
-- attempts, successes, hint usage and confusion rate.
WITH {{landed}},
{{practice}},
{{answers}},
{{typed}},
{{questions}},
{{graded_2}},
{{att}},
fbl AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY feedback_id
      ORDER BY ingestion_time ASC NULLS LAST, raw_payload ASC NULLS LAST, user_id ASC NULLS FIRST, session_id ASC NULLS FIRST, practice_id ASC NULLS FIRST, feedback_stage ASC NULLS FIRST, feedback_time ASC NULLS FIRST) AS rn
    FROM learning_feedback WHERE feedback_id IS NOT NULL) t
  WHERE rn = 1),
post AS (
  SELECT user_id, feedback_time,
         CASE WHEN valid THEN CAST(json_extract(raw_payload, '$.still_confused') AS BOOLEAN) END AS still_confused
  FROM (SELECT *, (CASE WHEN raw_payload IS NOT NULL AND trim(raw_payload, ' ') <> '' AND json_valid(raw_payload)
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
       AND coalesce(json_type(raw_payload, '$.topics_feedback') = 'NULL' OR (json_type(raw_payload, '$.topics_feedback') = 'ARRAY' AND coalesce(list_bool_and(list_transform(CAST(json_extract(raw_payload, '$.topics_feedback[*]') AS JSON[]), lambda x: json_type(x) = 'OBJECT' AND coalesce(json_type(x, '$.perceived_understanding_score') = 'NULL' OR (json_type(x, '$.perceived_understanding_score') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(x, '$.perceived_understanding_score') AS HUGEINT) BETWEEN -2147483648 AND 2147483647), true) AND coalesce(json_type(x, '$.confidence_score') = 'NULL' OR (json_type(x, '$.confidence_score') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(x, '$.confidence_score') AS HUGEINT) BETWEEN -2147483648 AND 2147483647), true) AND coalesce(json_type(x, '$.still_confused') IN ('NULL', 'BOOLEAN'), true))), true)), true), false) ELSE false END) AS valid FROM fbl) v
  WHERE feedback_stage = 'after_practice' AND feedback_time IS NOT NULL AND ingestion_time IS NOT NULL
    AND CAST(floor(epoch(ingestion_time)) AS BIGINT) - CAST(floor(epoch(feedback_time)) AS BIGINT) BETWEEN 0 AND 172800),
a AS (SELECT user_id, CAST(timezone('UTC', event_time) AS DATE) AS date, count(*) AS total_attempts,
             count(*) FILTER (WHERE is_correct) AS successful_attempts, avg(score) AS avg_practice_score,
             count(*) FILTER (WHERE hints_used > 0) / count(*) AS hint_usage_rate
      FROM att GROUP BY 1, 2),
p AS (SELECT user_id, CAST(timezone('UTC', feedback_time) AS DATE) AS date,
             avg(CAST(still_confused AS DOUBLE)) AS still_confused_rate
      FROM post GROUP BY 1, 2),
days AS (SELECT user_id, date FROM a UNION SELECT user_id, date FROM p)
SELECT d.user_id, d.date, a.avg_practice_score, coalesce(a.total_attempts, 0) AS total_attempts,
       coalesce(a.successful_attempts, 0) AS successful_attempts, a.hint_usage_rate, p.still_confused_rate
FROM days d LEFT JOIN a USING (user_id, date) LEFT JOIN p USING (user_id, date)
WHERE d.user_id IS NOT NULL AND d.date IS NOT NULL
