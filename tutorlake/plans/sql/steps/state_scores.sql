state_scores AS (
  SELECT *, round(CAST(CAST(CASE WHEN (CASE WHEN (p) IS NOT NULL THEN 0.5 ELSE 0.0 END + CASE WHEN (u) IS NOT NULL THEN 0.3 ELSE 0.0 END + CASE WHEN (c) IS NOT NULL THEN 0.2 ELSE 0.0 END) > 0 THEN (coalesce((p) * 0.5, 0.0) + coalesce((u) * 0.3, 0.0) + coalesce((c) * 0.2, 0.0)) / (CASE WHEN (p) IS NOT NULL THEN 0.5 ELSE 0.0 END + CASE WHEN (u) IS NOT NULL THEN 0.3 ELSE 0.0 END + CASE WHEN (c) IS NOT NULL THEN 0.2 ELSE 0.0 END) END AS VARCHAR) AS DECIMAL(38, 18)), 4) AS mastery,
         round(CAST(CAST(CASE WHEN (CASE WHEN (1 - p) IS NOT NULL THEN 0.5 ELSE 0.0 END + CASE WHEN (d) IS NOT NULL THEN 0.3 ELSE 0.0 END + CASE WHEN (x) IS NOT NULL THEN 0.2 ELSE 0.0 END) > 0 THEN (coalesce((1 - p) * 0.5, 0.0) + coalesce((d) * 0.3, 0.0) + coalesce((x) * 0.2, 0.0)) / (CASE WHEN (1 - p) IS NOT NULL THEN 0.5 ELSE 0.0 END + CASE WHEN (d) IS NOT NULL THEN 0.3 ELSE 0.0 END + CASE WHEN (x) IS NOT NULL THEN 0.2 ELSE 0.0 END) END AS VARCHAR) AS DECIMAL(38, 18)), 4) AS difficulty
  FROM agg)
