kept_events AS (
  SELECT *, lower(trim(event_type, ' ')) AS norm_type FROM landed
  WHERE lower(trim(event_type, ' ')) IN ('ai_learning_interaction', 'practice_submitted'))
