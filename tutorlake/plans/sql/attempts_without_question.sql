-- Graded attempts whose (question, version) is not in the question bank.
WITH {{landed}},
{{practice}},
{{answers}},
{{typed}},
{{questions}},
{{graded_2}},
{{att}}
SELECT attempt_id, event_id, user_id, question_id, question_version,
       question_id IN (SELECT question_id FROM questions WHERE question_id IS NOT NULL) AS known_question
FROM att a
WHERE NOT EXISTS (SELECT 1 FROM questions q WHERE q.question_id = a.question_id
                                              AND q.question_version = a.question_version)
