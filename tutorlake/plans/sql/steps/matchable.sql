matchable AS (
  SELECT taxonomy_id, CASE taxonomy_level WHEN 'domain' THEN normalized_domain WHEN 'topic' THEN normalized_topic
                           WHEN 'subtopic' THEN normalized_subtopic WHEN 'concept' THEN normalized_concept_name END AS match_name FROM content_taxonomy
  WHERE taxonomy_level IN ('topic', 'subtopic', 'concept'))
