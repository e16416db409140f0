d AS (
  SELECT *, CAST(floor(epoch(ingestion_time)) AS BIGINT) - CAST(floor(epoch(feedback_time)) AS BIGINT) AS secs
  FROM landed)
