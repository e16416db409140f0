state AS (
  SELECT c.user_key, d.topic_key, CAST(s.mastery AS DOUBLE) AS mastery_score,
         CAST(round(CAST(CAST(CASE WHEN (CASE WHEN (CAST(s.difficulty AS DOUBLE)) IS NOT NULL THEN 0.6 ELSE 0.0 END + CASE WHEN (1 - CAST(s.mastery AS DOUBLE)) IS NOT NULL THEN 0.4 ELSE 0.0 END) > 0 THEN (coalesce((CAST(s.difficulty AS DOUBLE)) * 0.6, 0.0) + coalesce((1 - CAST(s.mastery AS DOUBLE)) * 0.4, 0.0)) / (CASE WHEN (CAST(s.difficulty AS DOUBLE)) IS NOT NULL THEN 0.6 ELSE 0.0 END + CASE WHEN (1 - CAST(s.mastery AS DOUBLE)) IS NOT NULL THEN 0.4 ELSE 0.0 END) END AS VARCHAR) AS DECIMAL(38, 18)), 4) AS DOUBLE)
           AS struggle_risk_score,
         CAST(greatest(s.wrong - 1, 0) AS INTEGER) AS repeated_mistake_count,
         CAST(s.difficulty AS DOUBLE) AS difficulty_score, CAST(round(CAST(CAST(s.c AS VARCHAR) AS DECIMAL(38, 18)), 4) AS DOUBLE) AS confidence_score,
         CAST(timezone('UTC', s.last_evidence_time) AS DATE) AS date
  FROM state_scores s JOIN current_learners c USING (user_id) JOIN dim_topic d USING (taxonomy_id))
