-- Typed questions with trimmed text and normalized type, status and answer letter.
WITH v AS (SELECT *, (CASE WHEN raw_payload IS NOT NULL AND trim(raw_payload, ' ') <> '' AND json_valid(raw_payload)
      THEN coalesce(json_type(raw_payload) = 'OBJECT'
       AND coalesce(json_type(raw_payload, '$.difficulty_level') = 'NULL' OR (json_type(raw_payload, '$.difficulty_level') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(raw_payload, '$.difficulty_level') AS HUGEINT) BETWEEN -2147483648 AND 2147483647), true)
       AND coalesce(json_type(raw_payload, '$.is_active') IN ('NULL', 'BOOLEAN'), true), false) ELSE false END) AS valid FROM (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY question_id, question_version
      ORDER BY ingestion_time ASC NULLS LAST, raw_payload ASC NULLS LAST, source_system ASC NULLS FIRST,
               created_at ASC NULLS FIRST) AS rn
    FROM question_bank WHERE question_id IS NOT NULL AND question_version IS NOT NULL) t
  WHERE rn = 1) q)
SELECT question_id, question_version, trim(CASE WHEN valid THEN json_extract_string(raw_payload, '$.question_text') END, ' ') AS question_text,
       lower(trim(CASE WHEN valid THEN json_extract_string(raw_payload, '$.question_type') END, ' ')) AS question_type, trim(CASE WHEN valid THEN json_extract_string(raw_payload, '$.domain') END, ' ') AS domain, trim(CASE WHEN valid THEN json_extract_string(raw_payload, '$.topic') END, ' ') AS topic,
       trim(CASE WHEN valid THEN json_extract_string(raw_payload, '$.subtopic') END, ' ') AS subtopic, CAST(CASE WHEN valid THEN json_extract_string(raw_payload, '$.difficulty_level') END AS INTEGER) AS difficulty_level,
       trim(CASE WHEN valid THEN json_extract_string(raw_payload, '$.option_a_text') END, ' ') AS option_a_text, trim(CASE WHEN valid THEN json_extract_string(raw_payload, '$.option_b_text') END, ' ') AS option_b_text,
       trim(CASE WHEN valid THEN json_extract_string(raw_payload, '$.option_c_text') END, ' ') AS option_c_text, trim(CASE WHEN valid THEN json_extract_string(raw_payload, '$.option_d_text') END, ' ') AS option_d_text,
       upper(trim(CASE WHEN valid THEN json_extract_string(raw_payload, '$.correct_option_letter') END, ' ')) AS correct_option_letter, trim(CASE WHEN valid THEN json_extract_string(raw_payload, '$.created_by') END, ' ') AS created_by,
       trim(CASE WHEN valid THEN json_extract_string(raw_payload, '$.generation_model') END, ' ') AS generation_model, created_at, CASE WHEN valid THEN CAST(json_extract(raw_payload, '$.is_active') AS BOOLEAN) END AS is_active,
       lower(trim(CASE WHEN valid THEN json_extract_string(raw_payload, '$.validation_status') END, ' ')) AS validation_status, CASE WHEN valid THEN json_extract_string(raw_payload, '$.content_hash') END AS content_hash
FROM v
