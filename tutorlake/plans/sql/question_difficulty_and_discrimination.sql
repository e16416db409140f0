-- Per question version: graded attempts, learners, success, hints, duration, and the
-- correlation of an attempt's score with the learner's mean score on other questions.
WITH {{landed}},
{{practice}},
{{answers}},
{{typed}},
{{questions}},
{{graded_2}},
g AS (SELECT row_number() OVER () AS id, *, CAST(is_correct AS DOUBLE) AS score FROM graded WHERE is_correct IS NOT NULL),
others AS (
  SELECT g.id, (SELECT avg(o.score) FROM g o WHERE o.user_id = g.user_id AND o.question_id <> g.question_id) AS rest
  FROM g),
scored AS (SELECT g.*, rest FROM g JOIN others USING (id)),
found AS (
  SELECT question_id, question_version, count(*) AS attempts, count(DISTINCT user_id) AS learners,
         avg(score) AS success_rate, avg(hints_used) AS avg_hints_used,
         avg(attempt_duration_seconds) AS avg_duration_seconds,
         CASE WHEN count(DISTINCT score) FILTER (WHERE rest IS NOT NULL) > 1 AND count(DISTINCT rest) > 1
              THEN round(corr(score, rest) FILTER (WHERE rest IS NOT NULL), 6) END AS discrimination
  FROM scored GROUP BY 1, 2)
SELECT question_id, question_version, q.difficulty_level, coalesce(f.attempts, 0) AS attempts,
       coalesce(f.learners, 0) AS learners, f.success_rate, f.avg_hints_used, f.avg_duration_seconds, f.discrimination
FROM questions q LEFT JOIN found f USING (question_id, question_version)
