-- One row per topic of an on-time, valid check-in; a repeated topic keeps its first item.
WITH {{landed_2}},
{{checked}},
{{items}},
{{firsts_2}}
SELECT feedback_id, user_id, session_id, topic_id, feedback_time,
       CAST(json_extract_string(item, '$.perceived_understanding_score') AS INTEGER) AS perceived_understanding_score,
       CAST(json_extract_string(item, '$.confidence_score') AS INTEGER) AS topic_confidence_score,
       CAST(json_extract(item, '$.still_confused') AS BOOLEAN) AS still_confused
FROM firsts
