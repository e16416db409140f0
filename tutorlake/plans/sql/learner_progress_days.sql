-- Per learner key and UTC day with attempts, reports of confusion or a concept
-- state: mean mastery and score, attempts, successes, hint usage and confusion rate.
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
a AS (SELECT user_key, CAST(timezone('UTC', event_time) AS DATE) AS date, avg(score) AS s, count(*) AS n,
             count(*) FILTER (WHERE is_correct) AS ok, count(*) FILTER (WHERE hints_used > 0) AS hinted
      FROM fact_attempt GROUP BY 1, 2),
p AS (SELECT user_key, CAST(timezone('UTC', feedback_time) AS DATE) AS date,
             avg(CAST(still_confused AS DOUBLE)) AS confused
      FROM fact_feedback WHERE still_confused IS NOT NULL GROUP BY 1, 2),
{{m}},
{{days}}
SELECT d.user_key, d.date, m.mastery AS avg_mastery_score,
       a.s AS avg_practice_score, CAST(coalesce(a.n, 0) AS INTEGER) AS total_attempts,
       CAST(coalesce(a.ok, 0) AS INTEGER) AS successful_attempts,
       CASE WHEN a.n > 0 THEN a.hinted / a.n END AS hint_usage_rate,
       p.confused AS still_confused_rate
FROM days d LEFT JOIN a USING (user_key, date) LEFT JOIN p USING (user_key, date) LEFT JOIN m USING (user_key, date)
WHERE d.date IS NOT NULL
