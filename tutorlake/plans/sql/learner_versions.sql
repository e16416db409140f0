-- One row and dense key per profile version, with validity intervals and a current flag.
WITH pr_landed AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY user_id, profile_updated_at
      ORDER BY ingestion_time ASC NULLS LAST, raw_payload ASC NULLS LAST, source_system ASC NULLS FIRST) AS rn
    FROM learner_profiles WHERE user_id IS NOT NULL AND profile_updated_at IS NOT NULL) t
  WHERE rn = 1),
{{profiles}}
SELECT CAST(row_number() OVER (ORDER BY user_id, profile_updated_at) AS INTEGER) AS user_key, user_id,
       registration_date, preferred_language, background_level, learning_goal, main_domain, profile_updated_at,
       true AS is_active, profile_updated_at AS valid_from,
       lead(profile_updated_at) OVER (PARTITION BY user_id ORDER BY profile_updated_at) AS valid_to,
       lead(profile_updated_at) OVER (PARTITION BY user_id ORDER BY profile_updated_at) IS NULL AS is_current
FROM profiles
