-- Per learner key, topic and UTC day: failure rate, score, hints, mistakes,
-- difficulty and confidence, ranked by a renormalized weighted weakness.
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
att AS (SELECT user_key, topic_key, CAST(timezone('UTC', event_time) AS DATE) AS date,
               count(*) AS n, sum(CASE WHEN is_correct = false THEN 1.0 ELSE 0.0 END) AS wrong,
               avg(score) AS s, avg(hints_used) AS h
        FROM fact_attempt WHERE topic_key IS NOT NULL GROUP BY 1, 2, 3),
fbc AS (SELECT user_key, topic_key, CAST(timezone('UTC', feedback_time) AS DATE) AS date,
               avg(confidence_score / 10.0) AS conf
        FROM fact_feedback WHERE topic_key IS NOT NULL GROUP BY 1, 2, 3),
st AS (SELECT user_key, topic_key, date, max(repeated_mistake_count) AS mistakes, avg(difficulty_score) AS diff,
              avg(confidence_score) AS conf
       FROM state GROUP BY 1, 2, 3),
keys AS (SELECT user_key, topic_key, date FROM att UNION SELECT user_key, topic_key, date FROM fbc
         UNION SELECT user_key, topic_key, date FROM st),
joined AS (
  SELECT k.user_key, k.topic_key, k.date, CASE WHEN att.n > 0 THEN att.wrong / att.n END AS fr, att.s, att.h,
         st.mistakes, st.diff, round(CAST(CAST(coalesce(fbc.conf, st.conf) AS VARCHAR) AS DECIMAL(38, 18)), 4) AS conf, att.n
  FROM keys k LEFT JOIN att USING (user_key, topic_key, date) LEFT JOIN fbc USING (user_key, topic_key, date)
       LEFT JOIN st USING (user_key, topic_key, date)
  WHERE k.date IS NOT NULL),
weighted AS (
  SELECT *, round(CASE WHEN (CASE WHEN (fr) IS NOT NULL THEN 0.4 ELSE 0.0 END + CASE WHEN (diff) IS NOT NULL THEN 0.3 ELSE 0.0 END + CASE WHEN (1 - s) IS NOT NULL THEN 0.2 ELSE 0.0 END + CASE WHEN (1 - CAST(conf AS DOUBLE)) IS NOT NULL THEN 0.1 ELSE 0.0 END) > 0 THEN (coalesce((fr) * 0.4, 0.0) + coalesce((diff) * 0.3, 0.0) + coalesce((1 - s) * 0.2, 0.0) + coalesce((1 - CAST(conf AS DOUBLE)) * 0.1, 0.0)) / (CASE WHEN (fr) IS NOT NULL THEN 0.4 ELSE 0.0 END + CASE WHEN (diff) IS NOT NULL THEN 0.3 ELSE 0.0 END + CASE WHEN (1 - s) IS NOT NULL THEN 0.2 ELSE 0.0 END + CASE WHEN (1 - CAST(conf AS DOUBLE)) IS NOT NULL THEN 0.1 ELSE 0.0 END) END, 10) AS w
  FROM joined)
SELECT user_key, topic_key, date, CAST(round(CAST(CAST(fr AS VARCHAR) AS DECIMAL(38, 18)), 4) AS DOUBLE) AS failure_rate, CAST(round(CAST(CAST(s AS VARCHAR) AS DECIMAL(38, 18)), 4) AS DOUBLE) AS avg_score,
       CAST(round(CAST(CAST(h AS VARCHAR) AS DECIMAL(38, 18)), 4) AS DOUBLE) AS avg_hints_used, CAST(coalesce(mistakes, 0) AS INTEGER) AS repeated_mistake_count,
       CAST(conf AS DOUBLE) AS avg_confidence_score, CAST(round(CAST(CAST(diff AS VARCHAR) AS DECIMAL(38, 18)), 4) AS DOUBLE) AS difficulty_score,
       CASE WHEN w IS NOT NULL THEN CAST(row_number() OVER (
         PARTITION BY user_key, date ORDER BY w DESC NULLS LAST, topic_key) AS INTEGER) END AS weakness_rank,
       CAST(coalesce(n, 0) AS INTEGER) AS attempt_count
FROM weighted
