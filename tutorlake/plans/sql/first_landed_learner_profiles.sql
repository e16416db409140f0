-- First-landed row of each non-NULL key of learner_profiles: earliest ingestion,
-- then smallest body (NULLs last), then the rest of the row.
SELECT user_id, profile_updated_at, ingestion_time, source_system, raw_payload
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY user_id, profile_updated_at
    ORDER BY ingestion_time ASC NULLS LAST, raw_payload ASC NULLS LAST, ingestion_time ASC NULLS FIRST, source_system ASC NULLS FIRST, raw_payload ASC NULLS FIRST) AS rn
  FROM learner_profiles
  WHERE user_id IS NOT NULL AND profile_updated_at IS NOT NULL
) AS ranked
WHERE rn = 1
