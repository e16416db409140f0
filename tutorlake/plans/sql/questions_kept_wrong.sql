-- Questions that a learner got wrong at least twice, with the wrong option chosen most.
WITH {{landed}},
{{practice}},
{{answers}},
{{typed}},
{{questions}},
{{graded_2}},
known AS (SELECT * FROM graded WHERE user_id IS NOT NULL AND is_correct IS NOT NULL),
options AS (
  SELECT user_id, question_id, question_version, selected_option_letter AS option, count(*) AS n,
         row_number() OVER (PARTITION BY user_id, question_id, question_version
                            ORDER BY count(*) DESC, encode(selected_option_letter)) AS place
  FROM known WHERE NOT is_correct GROUP BY 1, 2, 3, 4)
SELECT k.user_id, k.question_id, k.question_version, count(*) AS attempts,
       count(*) FILTER (WHERE NOT is_correct) AS wrong_attempts, any_value(o.option) AS favourite_wrong_option,
       any_value(o.n) AS favourite_count, max(event_time) FILTER (WHERE NOT is_correct) AS last_wrong_time,
       arg_max(is_correct, attempt_number) AS overcome
FROM known k JOIN options o ON o.place = 1 AND o.user_id = k.user_id AND o.question_id = k.question_id
  AND o.question_version = k.question_version
GROUP BY 1, 2, 3 HAVING count(*) FILTER (WHERE NOT is_correct) >= 2
