agg AS (
  SELECT l.user_id, l.taxonomy_id, v.day,
         avg(score) FILTER (WHERE kind = 'practice_attempt') AS p,
         avg(und) / 10.0 AS u, avg(conf) / 10.0 AS c, avg(diff) / 10.0 AS d, avg(CAST(confused AS DOUBLE)) AS x,
         count(*) AS evidence_count,
         count(*) FILTER (WHERE kind = 'practice_attempt' AND is_correct = false) AS wrong,
         max(t) AS last_evidence_time
  FROM (SELECT DISTINCT user_id, taxonomy_id, CAST(timezone('UTC', t) AS DATE) AS day FROM ledger WHERE t IS NOT NULL) v
  JOIN ledger l ON l.user_id = v.user_id AND l.taxonomy_id = v.taxonomy_id AND CAST(timezone('UTC', l.t) AS DATE) <= v.day
  GROUP BY 1, 2, 3)
