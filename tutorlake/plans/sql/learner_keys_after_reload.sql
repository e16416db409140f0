-- Learner dimension keys after a first load of profiles ingested before
-- 2025-12-01 and a reload of all profiles: first-load keys are kept, new
-- versions are numbered after the largest first-load key.
WITH landed AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY user_id, profile_updated_at
      ORDER BY ingestion_time ASC NULLS LAST, raw_payload ASC NULLS LAST) AS rn
    FROM learner_profiles WHERE user_id IS NOT NULL AND profile_updated_at IS NOT NULL) t
  WHERE rn = 1),
first_keys AS (
  SELECT user_id, profile_updated_at,
         row_number() OVER (ORDER BY user_id, profile_updated_at) AS user_key
  FROM landed WHERE ingestion_time < TIMESTAMPTZ '2025-12-01 00:00:00+00'),
top_key AS (SELECT coalesce(max(user_key), 0) AS m FROM first_keys),
new_keys AS (
  SELECT l.user_id, l.profile_updated_at,
         (SELECT m FROM top_key) + row_number() OVER (ORDER BY l.user_id, l.profile_updated_at) AS user_key
  FROM landed l ANTI JOIN first_keys f USING (user_id, profile_updated_at)),
all_keys AS (SELECT * FROM first_keys UNION ALL SELECT * FROM new_keys)
SELECT user_id, profile_updated_at, CAST(user_key AS INTEGER) AS user_key,
       profile_updated_at AS valid_from,
       lead(profile_updated_at) OVER (PARTITION BY user_id ORDER BY profile_updated_at) AS valid_to,
       lead(profile_updated_at) OVER (PARTITION BY user_id ORDER BY profile_updated_at) IS NULL AS is_current
FROM all_keys
