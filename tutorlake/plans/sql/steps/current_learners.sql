current_learners AS (SELECT user_id, user_key FROM dim_learner WHERE valid_to IS NULL)
