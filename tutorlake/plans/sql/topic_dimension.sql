-- Active approved or pending tree nodes with dense keys, slugs and parent keys.
WITH {{landed}},
{{ai}},
{{concepts}},
{{insights}},
{{refs}},
{{scored}},
{{validations}},
{{questions}},
{{paths}},
{{kept}},
{{tree}},
{{curated}},
{{classified}},
{{candidates}},
{{grouped}},
{{first_titles}},
{{parents}},
{{content_taxonomy}},
nodes AS (
  SELECT *, CAST(row_number() OVER (ORDER BY taxonomy_id) AS INTEGER) AS topic_key,
         CASE taxonomy_level WHEN 'domain' THEN domain WHEN 'topic' THEN topic
                           WHEN 'subtopic' THEN subtopic WHEN 'concept' THEN concept_name END AS topic_name, CASE taxonomy_level WHEN 'domain' THEN normalized_domain WHEN 'topic' THEN normalized_topic
                           WHEN 'subtopic' THEN normalized_subtopic WHEN 'concept' THEN normalized_concept_name END AS normalized_topic_name
  FROM content_taxonomy WHERE is_active AND validation_status IN ('approved', 'pending'))
SELECT n.topic_key, n.taxonomy_id, n.taxonomy_level || '_' || replace(n.normalized_topic_name, ' ', '_') AS topic_id,
       n.topic_name, n.normalized_topic_name, n.domain, p.topic_key AS parent_topic_key, n.taxonomy_level,
       n.first_detected_at, n.validation_status, n.is_active
FROM nodes n LEFT JOIN nodes p ON p.taxonomy_id = n.parent_taxonomy_id
