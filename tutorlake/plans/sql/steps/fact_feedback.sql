fact_feedback AS (
  SELECT sha256(concat_ws('||', r.feedback_stage, r.feedback_id, r.topic_id, r.user_id)) AS feedback_key, c.user_key,
         r.session_id, r.topic_key, r.practice_id, r.feedback_stage, r.feedback_time, r.ingestion_time,
         r.delay_minutes, r.confidence_score, r.perceived_understanding_score, r.perceived_difficulty_score,
         r.motivation_score, r.stress_score, r.still_confused
  FROM feedback_rows r JOIN current_learners c USING (user_id))
