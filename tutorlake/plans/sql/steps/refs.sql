refs AS (
  SELECT reference_id, trim(CASE WHEN valid THEN json_extract_string(raw_payload, '$.title') END, ' ') AS title, trim(CASE WHEN valid THEN json_extract_string(raw_payload, '$.domain') END, ' ') AS domain, trim(CASE WHEN valid THEN json_extract_string(raw_payload, '$.topic') END, ' ') AS topic,
         lower(trim(CASE WHEN valid THEN json_extract_string(raw_payload, '$.content_text') END, ' ')) AS content
  FROM (SELECT *, (CASE WHEN raw_payload IS NOT NULL AND trim(raw_payload, ' ') <> '' AND json_valid(raw_payload)
      THEN coalesce(json_type(raw_payload) = 'OBJECT'
       AND coalesce(json_type(raw_payload, '$.page_number') = 'NULL' OR (json_type(raw_payload, '$.page_number') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(raw_payload, '$.page_number') AS HUGEINT) BETWEEN -2147483648 AND 2147483647), true), false) ELSE false END) AS valid FROM (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY reference_id ORDER BY ingestion_time ASC NULLS LAST, raw_payload ASC NULLS LAST, batch_id ASC NULLS FIRST,
               source_type ASC NULLS FIRST, source_name ASC NULLS FIRST, file_name ASC NULLS FIRST, import_time ASC NULLS FIRST) AS rn
    FROM reference_materials WHERE reference_id IS NOT NULL) t
  WHERE rn = 1) r) v)
