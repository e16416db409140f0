name_keys AS (SELECT normalized_topic_name AS n, min(topic_key) AS topic_key FROM dim_topic GROUP BY 1)
