-- Each learner's practised subtopics ranked by weakness per UTC day, from graded
-- answers mapped to the subtopic node of their question's normalized path.
WITH {{landed}},
{{practice}},
{{answers}},
{{typed}},
{{questions}},
{{graded_2}},
mapped AS (
  SELECT user_id, is_correct, CAST(CASE WHEN is_correct THEN 1.0 ELSE 0.0 END AS DOUBLE) AS score, hints_used,
         CAST(timezone('UTC', event_time) AS DATE) AS date,
         sha256('subtopic||' || trim(regexp_replace(lower(domain), '[ \t\n\r\f\v]+', ' ', 'g'), ' ') || '||' || trim(regexp_replace(lower(topic), '[ \t\n\r\f\v]+', ' ', 'g'), ' ') || '||' || trim(regexp_replace(lower(subtopic), '[ \t\n\r\f\v]+', ' ', 'g'), ' ')) AS taxonomy_id
  FROM graded
  WHERE event_time IS NOT NULL AND trim(regexp_replace(lower(domain), '[ \t\n\r\f\v]+', ' ', 'g'), ' ') <> '' AND trim(regexp_replace(lower(topic), '[ \t\n\r\f\v]+', ' ', 'g'), ' ') <> '' AND trim(regexp_replace(lower(subtopic), '[ \t\n\r\f\v]+', ' ', 'g'), ' ') <> ''),
per_day AS (
  SELECT user_id, taxonomy_id, date, count(*) AS attempts,
         count(*) FILTER (WHERE is_correct = false) / count(*) AS failure_rate,
         avg(score) AS avg_score, avg(hints_used) AS avg_hints_used
  FROM mapped GROUP BY 1, 2, 3)
SELECT user_id, taxonomy_id, date, attempts, failure_rate, avg_score, avg_hints_used,
       (0.4 * failure_rate + 0.2 * (1 - avg_score)) / 0.6 AS weakness_score,
       CAST(row_number() OVER (PARTITION BY user_id, date
                               ORDER BY (0.4 * failure_rate + 0.2 * (1 - avg_score)) / 0.6 DESC, taxonomy_id) AS INTEGER)
         AS weakness_rank
FROM per_day
