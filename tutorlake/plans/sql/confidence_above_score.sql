-- Per learner key, topic and session: confidence before practice against the
-- score achieved, for the practice with the largest gap.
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
{{illusion}}
SELECT * FROM illusion
