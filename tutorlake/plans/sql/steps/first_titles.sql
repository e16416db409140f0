first_titles AS (
  SELECT d, t, n, lower(title) AS lt FROM (
    SELECT *, row_number() OVER (PARTITION BY d, t, n
                                 ORDER BY extracted_at IS NULL, extracted_at, insight_id) AS rn
    FROM candidates) x WHERE rn = 1)
