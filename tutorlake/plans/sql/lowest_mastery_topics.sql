-- The eight topics with the lowest mean current mastery, with learner counts.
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
per_topic AS (
  SELECT topic_key, avg(mastery_score) AS m, count(DISTINCT user_key) AS learner_count
  FROM state WHERE mastery_score IS NOT NULL GROUP BY topic_key),
named AS (
  SELECT p.*, coalesce(d.topic_name, 'Topic ' || CAST(p.topic_key AS VARCHAR)) AS concept
  FROM per_topic p LEFT JOIN dim_topic d USING (topic_key))
SELECT concept, m AS avg_mastery_score, learner_count
FROM named ORDER BY m, concept, topic_key LIMIT 8
