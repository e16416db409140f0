-- First-landed row of each non-NULL key of reference_materials: earliest ingestion,
-- then smallest body (NULLs last), then the rest of the row.
SELECT reference_id, batch_id, source_type, source_name, file_name, import_time, ingestion_time, raw_payload
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY reference_id
    ORDER BY ingestion_time ASC NULLS LAST, raw_payload ASC NULLS LAST, batch_id ASC NULLS FIRST, source_type ASC NULLS FIRST, source_name ASC NULLS FIRST, file_name ASC NULLS FIRST, import_time ASC NULLS FIRST, ingestion_time ASC NULLS FIRST, raw_payload ASC NULLS FIRST) AS rn
  FROM reference_materials
  WHERE reference_id IS NOT NULL
) AS ranked
WHERE rn = 1
