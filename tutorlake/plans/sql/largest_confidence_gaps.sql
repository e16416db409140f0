-- The eight largest confidence gaps, labelled High, Medium or Low.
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
{{practice_scores}},
{{firsts}},
{{gaps}},
{{illusion}},
named AS (
  SELECT i.*, coalesce(d.topic_name, 'Topic ' || CAST(i.topic_key AS VARCHAR)) AS concept
  FROM illusion i LEFT JOIN dim_topic d USING (topic_key)),
ordered AS (
  SELECT *, row_number() OVER (ORDER BY illusion_gap_score DESC NULLS LAST, concept, user_key,
                                        session_id ASC NULLS FIRST) AS rank
  FROM named)
SELECT CAST(rank AS INTEGER) AS rank, concept, confidence_before, practice_score, confidence_after, illusion_gap_score,
       CASE WHEN illusion_gap_score >= 0.3 THEN 'High' WHEN illusion_gap_score >= 0.15 THEN 'Medium' ELSE 'Low' END
         AS gap_level
FROM ordered WHERE rank <= 8
