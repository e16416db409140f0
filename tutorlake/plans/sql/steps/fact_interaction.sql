fact_interaction AS (
  SELECT sha256(concat_ws('||', e.event_id, e.user_id, e.session_id)) AS interaction_key, e.event_id, c.user_key,
         e.session_id, e.event_time, CAST(timezone('UTC', e.event_time) AS DATE) AS event_date,
         CAST(hour(timezone('UTC', e.event_time)) AS INTEGER) AS event_hour, e.norm_type AS event_type,
         lower(trim(e.source_system, ' ')) AS source_system, e.norm_type = 'practice_submitted' AS is_practice_event
  FROM kept_events e JOIN current_learners c USING (user_id))
