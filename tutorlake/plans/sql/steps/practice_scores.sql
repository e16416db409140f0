practice_scores AS (
  SELECT user_key, session_id, practice_id, topic_key, avg(score) AS practice_score
  FROM fact_attempt WHERE topic_key IS NOT NULL GROUP BY 1, 2, 3, 4)
