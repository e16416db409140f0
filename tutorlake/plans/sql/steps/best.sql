best AS (
  SELECT insight_id, reference_id, tenths FROM (
    SELECT *, row_number() OVER (PARTITION BY insight_id ORDER BY tenths DESC, reference_id) AS rn FROM scored) s
  WHERE rn = 1)
