dim_learner AS (
  SELECT CAST(row_number() OVER (ORDER BY user_id, profile_updated_at) AS INTEGER) AS user_key, *,
         lead(profile_updated_at) OVER (PARTITION BY user_id ORDER BY profile_updated_at) AS valid_to
  FROM profiles)
