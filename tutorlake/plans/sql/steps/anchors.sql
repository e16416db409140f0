anchors AS (
  SELECT user_key, topic_key, session_id, min(event_time) AS anchor_time, avg(score) AS session_avg_score,
         count(*) AS attempts
  FROM fact_attempt WHERE topic_key IS NOT NULL AND event_time IS NOT NULL
  GROUP BY user_key, topic_key, session_id)
