firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY feedback_stage, user_key, session_id, practice_id
                                 ORDER BY feedback_time ASC NULLS LAST, feedback_key) AS rn
    FROM fact_feedback WHERE feedback_stage IN ('before_practice', 'after_practice')) x
  WHERE rn = 1)
