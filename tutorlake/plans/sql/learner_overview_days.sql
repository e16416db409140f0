-- Per learner key and UTC day with events, reports, validations or a concept state: sessions, events, practised, weak and
-- at-risk topics, mistakes, mean mastery and reliability, and check-in moods.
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
{{matchable}},
{{ins_all}},
{{best_ref}},
{{bridge}},
{{ledger}},
{{agg}},
{{state_scores}},
{{state}},
{{ai_all}},
{{ins_full}},
{{ins}},
{{best}},
{{ref_keys}},
{{rel}},
{{name_keys}},
{{fact_validation}},
e AS (SELECT user_key, event_date AS date, count(DISTINCT session_id) AS sessions, count(DISTINCT event_id) AS events
      FROM fact_interaction WHERE event_date IS NOT NULL GROUP BY 1, 2),
t AS (SELECT user_key, CAST(timezone('UTC', event_time) AS DATE) AS date, count(DISTINCT topic_key) AS topics
      FROM fact_attempt GROUP BY 1, 2),
s AS (SELECT user_key, date, count(DISTINCT topic_key) FILTER (WHERE mastery_score < 0.6) AS weak,
             count(DISTINCT topic_key) FILTER (WHERE struggle_risk_score >= 0.6) AS risky,
             sum(repeated_mistake_count) AS mistakes, avg(mastery_score) AS mastery
      FROM state GROUP BY 1, 2),
v AS (SELECT user_key, CAST(timezone('UTC', validation_time) AS DATE) AS date, avg(reliability_score) AS reliability
      FROM fact_validation GROUP BY 1, 2),
k AS (SELECT user_key, CAST(timezone('UTC', feedback_time) AS DATE) AS date, avg(motivation_score) AS motivation,
             avg(stress_score) AS stress, avg(perceived_understanding_score) AS understanding
      FROM fact_feedback WHERE feedback_stage = 'general_check_in' GROUP BY 1, 2),
d AS (SELECT user_key, date FROM e UNION SELECT user_key, date FROM s UNION SELECT user_key, date FROM v UNION
      SELECT user_key, CAST(timezone('UTC', feedback_time) AS DATE) FROM fact_feedback)
SELECT d.user_key, d.date, CAST(coalesce(e.sessions, 0) AS INTEGER) AS total_sessions,
       CAST(coalesce(e.events, 0) AS INTEGER) AS total_learning_events, CAST(coalesce(t.topics, 0) AS INTEGER) AS topics_practiced,
       CAST(coalesce(s.weak, 0) AS INTEGER) AS weak_topics_count,
       CAST(coalesce(s.mistakes, 0) AS INTEGER) AS repeated_mistakes_count,
       s.mastery AS avg_mastery_score, CAST(coalesce(s.risky, 0) AS INTEGER) AS at_risk_topics_count,
       v.reliability AS avg_reliability_score, k.motivation AS avg_motivation_score,
       k.stress AS avg_stress_score, k.understanding AS avg_self_reported_understanding
FROM d LEFT JOIN e USING (user_key, date) LEFT JOIN t USING (user_key, date) LEFT JOIN s USING (user_key, date) LEFT JOIN v USING (user_key, date)
       LEFT JOIN k USING (user_key, date)
WHERE d.date IS NOT NULL
