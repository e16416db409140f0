-- The six integrity checks of the versioned learner dimension built from all landed profiles.
WITH landed AS (
  SELECT DISTINCT user_id, profile_updated_at FROM learner_profiles
  WHERE user_id IS NOT NULL AND profile_updated_at IS NOT NULL),
dim AS (
  SELECT user_id, profile_updated_at AS valid_from,
         lead(profile_updated_at) OVER (PARTITION BY user_id ORDER BY profile_updated_at) AS valid_to
  FROM landed),
flags AS (
  SELECT *, valid_to IS NULL AS is_current,
         lead(valid_from) OVER (PARTITION BY user_id ORDER BY valid_from) AS next_from,
         sum(CASE WHEN valid_to IS NULL THEN 1 ELSE 0 END) OVER (PARTITION BY user_id) AS currents
  FROM dim),
counts AS (
  SELECT count(*) FILTER (WHERE currents != 1) AS one_current_per_user,
         count(*) FILTER (WHERE NOT is_current AND valid_to IS NULL) AS history_closed,
         count(*) FILTER (WHERE is_current AND valid_to IS NOT NULL) AS current_open,
         count(*) FILTER (WHERE valid_from IS NULL) AS valid_from_set,
         count(*) FILTER (WHERE valid_to IS NOT NULL AND valid_to <= valid_from) AS valid_to_after_from,
         count(*) FILTER (WHERE next_from IS NOT NULL AND (valid_to IS NULL OR valid_to > next_from)) AS no_overlap
  FROM flags)
SELECT check_name, failed_rows, CASE WHEN failed_rows = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM counts UNPIVOT (failed_rows FOR check_name IN
  (one_current_per_user, history_closed, current_open, valid_from_set, valid_to_after_from, no_overlap))
