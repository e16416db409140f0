topic_items AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY feedback_id, json_extract_string(item, '$.topic_id') ORDER BY pos) AS rn
    FROM (SELECT f.*, unnest(CAST(json_extract(f.raw_payload, '$.topics_feedback[*]') AS JSON[])) AS item,
                 unnest(range(len(CAST(json_extract(f.raw_payload, '$.topics_feedback[*]') AS JSON[])))) AS pos
          FROM fb_accepted f WHERE f.feedback_stage = 'general_check_in' AND f.valid) x) y
  WHERE rn = 1 AND json_extract_string(item, '$.topic_id') IS NOT NULL)
