fact_attempt AS (
  SELECT a.*, c.user_key, d.topic_key
  FROM attempts a JOIN current_learners c USING (user_id)
       LEFT JOIN dim_topic d ON d.taxonomy_id = a.taxonomy_id)
