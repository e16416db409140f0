-- Attempts graded from events ingested before 2025-12-01, then upserted with a
-- grading of all events on attempt_id: matches take the second run's row, ids
-- only in the first run stay and are stale.
WITH all_events AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY event_id
      ORDER BY ingestion_time ASC NULLS LAST, raw_payload ASC NULLS LAST, user_id ASC NULLS FIRST, session_id ASC NULLS FIRST, event_type ASC NULLS FIRST, event_time ASC NULLS FIRST, source_system ASC NULLS FIRST) AS rn
    FROM learning_events WHERE event_id IS NOT NULL) t
  WHERE rn = 1),
early_events AS (SELECT * FROM all_events WHERE ingestion_time < TIMESTAMPTZ '2025-12-01 00:00:00+00'),
{{questions}},
early_events_practice AS (
  SELECT * FROM (SELECT *, lower(trim(event_type, ' ')) AS norm_type,
                        (CASE WHEN raw_payload IS NOT NULL AND trim(raw_payload, ' ') <> '' AND json_valid(raw_payload)
      THEN coalesce(json_type(raw_payload) = 'OBJECT'
       AND coalesce(json_type(raw_payload, '$.possible_confusion') IN ('NULL', 'BOOLEAN'), true)
       AND coalesce(json_type(raw_payload, '$.important_points') IN ('NULL', 'ARRAY'), true)
       AND coalesce(json_type(raw_payload, '$.detected_concepts') IN ('NULL', 'ARRAY'), true)
       AND coalesce(json_type(raw_payload, '$.difficulty_indicators') IN ('NULL', 'ARRAY'), true)
       AND coalesce(json_type(raw_payload, '$.answers') = 'NULL' OR (json_type(raw_payload, '$.answers') = 'ARRAY' AND coalesce(list_bool_and(list_transform(CAST(json_extract(raw_payload, '$.answers[*]') AS JSON[]), lambda x: json_type(x) = 'OBJECT' AND coalesce(json_type(x, '$.question_version') = 'NULL' OR (json_type(x, '$.question_version') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(x, '$.question_version') AS HUGEINT) BETWEEN -2147483648 AND 2147483647), true) AND coalesce(json_type(x, '$.hints_used') = 'NULL' OR (json_type(x, '$.hints_used') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(x, '$.hints_used') AS HUGEINT) BETWEEN -2147483648 AND 2147483647), true) AND coalesce(json_type(x, '$.attempt_duration_seconds') = 'NULL' OR (json_type(x, '$.attempt_duration_seconds') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(x, '$.attempt_duration_seconds') AS HUGEINT) BETWEEN -2147483648 AND 2147483647), true))), true)), true), false) ELSE false END) AS valid FROM early_events) k
  WHERE norm_type = 'practice_submitted' AND valid),
early_events_answers AS (
  SELECT event_id, user_id, event_time,
         unnest(CAST(json_extract(raw_payload, '$.answers[*]') AS JSON[])) AS a,
         unnest(range(len(CAST(json_extract(raw_payload, '$.answers[*]') AS JSON[])))) AS pos
  FROM early_events_practice),
early_events_graded AS (
  SELECT t.event_id, t.user_id, t.event_time, t.pos, t.question_id, t.question_version,
         CASE WHEN q.question_id IS NOT NULL THEN t.letter = q.correct_option_letter END AS is_correct,
         CAST(row_number() OVER (PARTITION BY t.user_id, t.question_id
                                 ORDER BY t.event_time ASC NULLS FIRST, t.event_id, t.pos) AS INTEGER) AS attempt_number
  FROM (SELECT event_id, user_id, event_time, pos, json_extract_string(a, '$.question_id') AS question_id,
               CAST(json_extract_string(a, '$.question_version') AS INTEGER) AS question_version,
               json_extract_string(a, '$.selected_option_letter') AS letter
        FROM early_events_answers) t
  LEFT JOIN questions q ON q.question_id = t.question_id AND q.question_version = t.question_version),
early_events_attempts AS (
  SELECT sha256(concat_ws('||', event_id, question_id, CAST(attempt_number AS VARCHAR))) AS attempt_id,
         event_id, user_id, question_id, question_version, event_time AS attempt_time, is_correct,
         CAST(CASE WHEN is_correct THEN 1.0 ELSE 0.0 END AS DOUBLE) AS score, attempt_number
  FROM early_events_graded),
all_events_practice AS (
  SELECT * FROM (SELECT *, lower(trim(event_type, ' ')) AS norm_type,
                        (CASE WHEN raw_payload IS NOT NULL AND trim(raw_payload, ' ') <> '' AND json_valid(raw_payload)
      THEN coalesce(json_type(raw_payload) = 'OBJECT'
       AND coalesce(json_type(raw_payload, '$.possible_confusion') IN ('NULL', 'BOOLEAN'), true)
       AND coalesce(json_type(raw_payload, '$.important_points') IN ('NULL', 'ARRAY'), true)
       AND coalesce(json_type(raw_payload, '$.detected_concepts') IN ('NULL', 'ARRAY'), true)
       AND coalesce(json_type(raw_payload, '$.difficulty_indicators') IN ('NULL', 'ARRAY'), true)
       AND coalesce(json_type(raw_payload, '$.answers') = 'NULL' OR (json_type(raw_payload, '$.answers') = 'ARRAY' AND coalesce(list_bool_and(list_transform(CAST(json_extract(raw_payload, '$.answers[*]') AS JSON[]), lambda x: json_type(x) = 'OBJECT' AND coalesce(json_type(x, '$.question_version') = 'NULL' OR (json_type(x, '$.question_version') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(x, '$.question_version') AS HUGEINT) BETWEEN -2147483648 AND 2147483647), true) AND coalesce(json_type(x, '$.hints_used') = 'NULL' OR (json_type(x, '$.hints_used') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(x, '$.hints_used') AS HUGEINT) BETWEEN -2147483648 AND 2147483647), true) AND coalesce(json_type(x, '$.attempt_duration_seconds') = 'NULL' OR (json_type(x, '$.attempt_duration_seconds') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(x, '$.attempt_duration_seconds') AS HUGEINT) BETWEEN -2147483648 AND 2147483647), true))), true)), true), false) ELSE false END) AS valid FROM all_events) k
  WHERE norm_type = 'practice_submitted' AND valid),
all_events_answers AS (
  SELECT event_id, user_id, event_time,
         unnest(CAST(json_extract(raw_payload, '$.answers[*]') AS JSON[])) AS a,
         unnest(range(len(CAST(json_extract(raw_payload, '$.answers[*]') AS JSON[])))) AS pos
  FROM all_events_practice),
all_events_graded AS (
  SELECT t.event_id, t.user_id, t.event_time, t.pos, t.question_id, t.question_version,
         CASE WHEN q.question_id IS NOT NULL THEN t.letter = q.correct_option_letter END AS is_correct,
         CAST(row_number() OVER (PARTITION BY t.user_id, t.question_id
                                 ORDER BY t.event_time ASC NULLS FIRST, t.event_id, t.pos) AS INTEGER) AS attempt_number
  FROM (SELECT event_id, user_id, event_time, pos, json_extract_string(a, '$.question_id') AS question_id,
               CAST(json_extract_string(a, '$.question_version') AS INTEGER) AS question_version,
               json_extract_string(a, '$.selected_option_letter') AS letter
        FROM all_events_answers) t
  LEFT JOIN questions q ON q.question_id = t.question_id AND q.question_version = t.question_version),
all_events_attempts AS (
  SELECT sha256(concat_ws('||', event_id, question_id, CAST(attempt_number AS VARCHAR))) AS attempt_id,
         event_id, user_id, question_id, question_version, event_time AS attempt_time, is_correct,
         CAST(CASE WHEN is_correct THEN 1.0 ELSE 0.0 END AS DOUBLE) AS score, attempt_number
  FROM all_events_graded)
SELECT *, false AS stale FROM all_events_attempts
UNION ALL
SELECT *, true AS stale FROM early_events_attempts
WHERE attempt_id NOT IN (SELECT attempt_id FROM all_events_attempts)
