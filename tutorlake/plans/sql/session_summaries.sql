-- Per (session, learner key) with events: span, events, earliest source, attempts,
-- hints and mean score; NULL sessions form one group.
WITH {{landed}},
{{ai}},
{{concepts}},
{{insights}},
{{refs}},
{{scored}},
{{validations}},
{{questions}},
{{paths}},
{{kept}},
{{tree}},
{{curated}},
{{classified}},
{{candidates}},
{{grouped}},
{{first_titles}},
{{parents}},
{{content_taxonomy}},
{{practice}},
{{answers}},
{{typed}},
{{graded}},
{{attempts}},
{{profiles}},
{{dim_learner}},
{{current_learners}},
{{dim_topic}},
{{fact_attempt}},
{{kept_events}},
{{fact_interaction}},
{{fb_landed}},
{{fb_accepted}},
{{topic_items}},
{{slug_keys}},
{{feedback_rows}},
{{fact_feedback}},
ev AS (
  SELECT session_id, user_key, min(event_time) AS session_start_time, max(event_time) AS session_end_time,
         count(*) AS total_events FROM fact_interaction GROUP BY 1, 2),
src AS (
  SELECT session_id, user_key, source_system AS main_source_system FROM (
    SELECT *, row_number() OVER (PARTITION BY session_id, user_key
                                 ORDER BY event_time ASC NULLS LAST, event_id) AS rn
    FROM fact_interaction) x WHERE rn = 1),
tr AS (
  SELECT session_id, user_key, count(*) AS total_attempts, coalesce(sum(hints_used), 0) AS total_hints_used,
         avg(score) AS average_practice_score FROM fact_attempt GROUP BY 1, 2)
SELECT ev.session_id, ev.user_key, session_start_time, session_end_time,
       CAST(floor((CAST(floor(epoch(session_end_time)) AS BIGINT) - CAST(floor(epoch(session_start_time)) AS BIGINT) + 30) / 60)
            AS INTEGER) AS session_duration_minutes,
       main_source_system, CAST(total_events AS INTEGER) AS total_events,
       CAST(coalesce(total_attempts, 0) AS INTEGER) AS total_attempts,
       CAST(coalesce(total_hints_used, 0) AS INTEGER) AS total_hints_used, average_practice_score,
       CASE WHEN coalesce(total_attempts, 0) > 0 THEN 'completed' ELSE 'interrupted' END AS session_status
FROM ev
JOIN src ON src.session_id IS NOT DISTINCT FROM ev.session_id AND src.user_key = ev.user_key
LEFT JOIN tr ON tr.session_id IS NOT DISTINCT FROM ev.session_id AND tr.user_key = ev.user_key
