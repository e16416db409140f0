-- Practice scores on a subtopic in the week before and after the assistant was asked about it.
WITH {{landed}},
{{practice}},
{{answers}},
{{typed}},
{{questions}},
{{graded_2}},
{{mapped}},
{{ai}},
{{concepts}},
{{paths}},
{{kept}},
nodes AS (SELECT sha256('subtopic||' || nd || '||' || nt || '||' || ns) AS taxonomy_id, min(s) AS subtopic, ns
          FROM kept GROUP BY nd, nt, ns),
helps AS (
  SELECT DISTINCT l.event_id, l.user_id, l.event_time AS t, n.taxonomy_id
  FROM concepts c JOIN landed l USING (event_id)
       JOIN nodes n ON n.ns = trim(regexp_replace(lower(c.c), '[ \t\n\r\f\v]+', ' ', 'g'), ' ')
  WHERE l.user_id IS NOT NULL AND l.event_time IS NOT NULL),
scores AS (SELECT user_id, taxonomy_id, event_time, CASE WHEN is_correct THEN 1.0 ELSE 0.0 END AS score FROM mapped),
weeks AS (
  SELECT h.event_id, h.taxonomy_id, avg(score) FILTER (WHERE s.event_time < t) AS before,
         avg(score) FILTER (WHERE s.event_time >= t) AS after
  FROM helps h LEFT JOIN scores s ON s.user_id = h.user_id AND s.taxonomy_id = h.taxonomy_id
       AND s.event_time >= t - INTERVAL 168 HOURS AND s.event_time < t + INTERVAL 168 HOURS
  GROUP BY h.event_id, h.taxonomy_id)
SELECT taxonomy_id, any_value(subtopic) AS subtopic, count(*) AS helps, count(before + after) AS compared,
       avg(before) FILTER (WHERE after IS NOT NULL) AS avg_score_before,
       avg(after) FILTER (WHERE before IS NOT NULL) AS avg_score_after, count(*) FILTER (WHERE after > before) AS improved
FROM weeks JOIN nodes USING (taxonomy_id) GROUP BY taxonomy_id
