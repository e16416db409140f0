agg AS (
  SELECT user_id, taxonomy_id,
         avg(score) FILTER (WHERE kind = 'practice_attempt') AS p,
         avg(und) / 10.0 AS u, avg(conf) / 10.0 AS c, avg(diff) / 10.0 AS d, avg(CAST(confused AS DOUBLE)) AS x,
         count(*) AS evidence_count,
         count(*) FILTER (WHERE kind = 'practice_attempt' AND is_correct = false) AS wrong,
         max(t) AS last_evidence_time,
         CAST(arg_max(score, (coalesce(t, TIMESTAMPTZ '0001-01-01 00:00:00+00'), evidence_id))
              FILTER (WHERE kind = 'practice_attempt') AS DOUBLE)
           AS last_practice_score
  FROM ledger GROUP BY user_id, taxonomy_id)
