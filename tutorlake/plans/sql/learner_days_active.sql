-- Per learner and UTC day with kept events: sessions, events and practised subtopics.
WITH {{landed}},
{{practice}},
{{answers}},
{{typed}},
{{questions}},
{{graded_2}},
{{mapped}},
kept_events AS (
  SELECT user_id, CAST(timezone('UTC', event_time) AS DATE) AS event_date, session_id
  FROM (SELECT *, lower(trim(event_type, ' ')) AS norm_type FROM landed) k
  WHERE norm_type IN ('ai_learning_interaction', 'practice_submitted')
    AND user_id IS NOT NULL AND event_time IS NOT NULL),
days AS (
  SELECT user_id, event_date, count(DISTINCT session_id) AS total_sessions, count(*) AS total_learning_events
  FROM kept_events GROUP BY 1, 2),
topics AS (
  SELECT user_id, CAST(timezone('UTC', event_time) AS DATE) AS event_date, count(DISTINCT taxonomy_id) AS n
  FROM mapped WHERE event_time IS NOT NULL GROUP BY 1, 2)
SELECT d.user_id, d.event_date, d.total_sessions, d.total_learning_events, coalesce(t.n, 0) AS topics_practiced
FROM days d LEFT JOIN topics t USING (user_id, event_date)
