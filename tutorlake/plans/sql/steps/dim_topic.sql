dim_topic AS (
  SELECT *, CAST(row_number() OVER (ORDER BY taxonomy_id) AS INTEGER) AS topic_key,
         CASE taxonomy_level WHEN 'domain' THEN domain WHEN 'topic' THEN topic
                           WHEN 'subtopic' THEN subtopic WHEN 'concept' THEN concept_name END AS topic_name, CASE taxonomy_level WHEN 'domain' THEN normalized_domain WHEN 'topic' THEN normalized_topic
                           WHEN 'subtopic' THEN normalized_subtopic WHEN 'concept' THEN normalized_concept_name END AS normalized_topic_name
  FROM content_taxonomy WHERE is_active AND validation_status IN ('approved', 'pending'))
