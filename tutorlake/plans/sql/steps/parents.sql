parents AS (
  SELECT g.taxonomy_id,
         coalesce((SELECT min(s.taxonomy_id) FROM curated s JOIN first_titles ft ON ft.d = g.d AND ft.t = g.t AND ft.n = g.n
                   WHERE s.taxonomy_level = 'subtopic' AND s.normalized_domain = g.d AND s.normalized_topic = g.t
                     AND contains(ft.lt, s.normalized_subtopic)),
                  (SELECT min(p.taxonomy_id) FROM curated p
                   WHERE p.taxonomy_level = 'topic' AND p.normalized_domain = g.d AND p.normalized_topic = g.t))
           AS parent_taxonomy_id
  FROM grouped g)
