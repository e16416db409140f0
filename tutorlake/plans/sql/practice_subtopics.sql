-- Distinct subtopic nodes touched by each practice of a learner session.
WITH {{landed}},
{{practice}},
{{answers}},
{{typed}},
{{questions}},
{{graded_2}},
{{mapped}}
SELECT DISTINCT practice_id, user_id, session_id, taxonomy_id FROM mapped WHERE practice_id IS NOT NULL
