slug_keys AS (
  SELECT normalized_topic_name AS slug_name, min(topic_key) AS topic_key FROM dim_topic
  WHERE taxonomy_level IN ('topic', 'subtopic', 'concept') GROUP BY 1)
