-- Tree nodes whose parent is missing or sits at a level that does not fit.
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
checked AS (
  SELECT c.taxonomy_id, c.taxonomy_level, c.parent_taxonomy_id, p.taxonomy_level AS parent_level
  FROM content_taxonomy c LEFT JOIN content_taxonomy p ON p.taxonomy_id = c.parent_taxonomy_id)
SELECT * FROM (
  SELECT *, CASE WHEN taxonomy_level = 'domain' THEN CASE WHEN parent_taxonomy_id IS NOT NULL THEN 'unexpected_parent' END
                 WHEN parent_level IS NULL THEN 'missing_parent'
                 WHEN NOT ((taxonomy_level = 'topic' AND parent_level = 'domain')
                           OR (taxonomy_level = 'subtopic' AND parent_level = 'topic')
                           OR (taxonomy_level = 'concept' AND parent_level IN ('topic', 'subtopic')))
                   THEN 'wrong_parent_level' END AS problem
  FROM checked) x
WHERE problem IS NOT NULL
