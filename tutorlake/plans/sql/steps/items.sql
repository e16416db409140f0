items AS (
  SELECT feedback_id, user_id, session_id, feedback_time,
         unnest(CAST(json_extract(raw_payload, '$.topics_feedback[*]') AS JSON[])) AS item,
         unnest(range(len(CAST(json_extract(raw_payload, '$.topics_feedback[*]') AS JSON[])))) AS pos
  FROM checked WHERE feedback_stage = 'general_check_in' AND accepted AND valid)
