firsts AS (
  SELECT * FROM (
    SELECT *, json_extract_string(item, '$.topic_id') AS topic_id,
           row_number() OVER (PARTITION BY feedback_id, json_extract_string(item, '$.topic_id') ORDER BY pos) AS rn
    FROM items) t
  WHERE rn = 1 AND topic_id IS NOT NULL)
