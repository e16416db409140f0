-- First-landed row of each non-NULL key of question_bank: earliest ingestion,
-- then smallest body (NULLs last), then the rest of the row.
SELECT question_id, question_version, source_system, created_at, ingestion_time, raw_payload
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY question_id, question_version
    ORDER BY ingestion_time ASC NULLS LAST, raw_payload ASC NULLS LAST, source_system ASC NULLS FIRST, created_at ASC NULLS FIRST, ingestion_time ASC NULLS FIRST, raw_payload ASC NULLS FIRST) AS rn
  FROM question_bank
  WHERE question_id IS NOT NULL AND question_version IS NOT NULL
) AS ranked
WHERE rn = 1
