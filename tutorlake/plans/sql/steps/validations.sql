validations AS (
  SELECT insight_id, reference_id,
         CASE WHEN tenths >= 7 THEN 'validated' WHEN tenths >= 3 THEN 'weak_match' ELSE 'no_reference' END AS validation_status
  FROM (SELECT *, row_number() OVER (PARTITION BY insight_id ORDER BY tenths DESC, reference_id) AS rn FROM scored) s
  WHERE rn = 1)
