-- Root, depth and root-to-node path of every tree node, following parents
-- recursively; chains that revisit a node give NULLs.
WITH RECURSIVE {{landed}},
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
  SELECT taxonomy_id, taxonomy_level, parent_taxonomy_id,
         coalesce(CASE taxonomy_level WHEN 'domain' THEN domain WHEN 'topic' THEN topic
                  WHEN 'subtopic' THEN subtopic WHEN 'concept' THEN concept_name END, '') AS name
  FROM content_taxonomy),
walk(start_id, cur_id, depth, path, seen) AS (
  SELECT taxonomy_id, taxonomy_id, 0, name, [taxonomy_id] FROM nodes
  UNION ALL
  SELECT w.start_id, p.taxonomy_id, w.depth + 1, p.name || ' > ' || w.path, list_append(w.seen, p.taxonomy_id)
  FROM walk w JOIN nodes c ON c.taxonomy_id = w.cur_id JOIN nodes p ON p.taxonomy_id = c.parent_taxonomy_id
  WHERE NOT list_contains(w.seen, p.taxonomy_id)),
ends AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY start_id ORDER BY depth DESC) AS rn FROM walk) x
  WHERE rn = 1),
cyclic AS (
  SELECT DISTINCT w.start_id FROM walk w JOIN nodes c ON c.taxonomy_id = w.cur_id
  WHERE list_contains(w.seen, c.parent_taxonomy_id))
SELECT n.taxonomy_id, n.taxonomy_level,
       CASE WHEN cy.start_id IS NULL THEN e.cur_id END AS root_taxonomy_id,
       CASE WHEN cy.start_id IS NULL THEN CAST(e.depth AS INTEGER) END AS depth,
       CASE WHEN cy.start_id IS NULL THEN e.path END AS path
FROM nodes n JOIN ends e ON e.start_id = n.taxonomy_id LEFT JOIN cyclic cy ON cy.start_id = n.taxonomy_id
