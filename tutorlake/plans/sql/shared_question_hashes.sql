-- Content hashes carried by two or more distinct questions.
WITH {{questions}},
hashed AS (
  SELECT question_id, CASE WHEN valid THEN json_extract_string(raw_payload, '$.content_hash') END AS content_hash
  FROM (SELECT *, (CASE WHEN raw_payload IS NOT NULL AND trim(raw_payload, ' ') <> '' AND json_valid(raw_payload)
      THEN coalesce(json_type(raw_payload) = 'OBJECT'
       AND coalesce(json_type(raw_payload, '$.difficulty_level') = 'NULL' OR (json_type(raw_payload, '$.difficulty_level') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(raw_payload, '$.difficulty_level') AS HUGEINT) BETWEEN -2147483648 AND 2147483647), true)
       AND coalesce(json_type(raw_payload, '$.is_active') IN ('NULL', 'BOOLEAN'), true), false) ELSE false END) AS valid FROM (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY question_id, question_version
      ORDER BY ingestion_time ASC NULLS LAST, raw_payload ASC NULLS LAST, source_system ASC NULLS FIRST,
               created_at ASC NULLS FIRST) AS rn
    FROM question_bank WHERE question_id IS NOT NULL AND question_version IS NOT NULL) t
  WHERE rn = 1) q) v)
SELECT content_hash, count(DISTINCT question_id) AS question_count,
       list_sort(list(DISTINCT question_id)) AS question_ids, count(*) AS version_rows
FROM hashed WHERE content_hash IS NOT NULL
GROUP BY content_hash HAVING count(DISTINCT question_id) >= 2
