-- Per day over the earliest thirty days: mean of learners' practice score and
-- mastery, and summed attempts.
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
a AS (SELECT user_key, CAST(timezone('UTC', event_time) AS DATE) AS date, avg(score) AS s, count(*) AS n
      FROM fact_attempt GROUP BY 1, 2),
p AS (SELECT user_key, CAST(timezone('UTC', feedback_time) AS DATE) AS date FROM fact_feedback
      WHERE still_confused IS NOT NULL GROUP BY 1, 2),
{{m}},
{{days}},
progress AS (
  SELECT d.user_key, d.date, m.mastery, a.s, coalesce(a.n, 0) AS n
  FROM days d LEFT JOIN a USING (user_key, date) LEFT JOIN m USING (user_key, date) WHERE d.date IS NOT NULL),
daily AS (
  SELECT date, avg(s) AS avg_practice_score, avg(mastery) AS avg_mastery_score,
         CAST(sum(n) AS BIGINT) AS event_count
  FROM progress GROUP BY date ORDER BY date LIMIT 30)
SELECT * FROM daily
