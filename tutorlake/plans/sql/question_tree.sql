-- Domain, topic and subtopic nodes over the normalized paths of questions whose
-- three levels are all non-blank.
WITH {{questions}},
{{paths}},
{{kept}},
nodes AS (
  SELECT 'domain' AS taxonomy_level, nd, NULL AS nt, NULL AS ns, min(d) AS domain, NULL AS topic, NULL AS subtopic,
         min(created_at) AS f, max(created_at) AS l, bool_or(active) AS is_active FROM kept GROUP BY nd
  UNION ALL
  SELECT 'topic', nd, nt, NULL, min(d), min(t), NULL, min(created_at), max(created_at), bool_or(active)
  FROM kept GROUP BY nd, nt
  UNION ALL
  SELECT 'subtopic', nd, nt, ns, min(d), min(t), min(s), min(created_at), max(created_at), bool_or(active)
  FROM kept GROUP BY nd, nt, ns)
SELECT sha256(concat_ws('||', taxonomy_level, nd, nt, ns)) AS taxonomy_id, taxonomy_level,
       CASE taxonomy_level WHEN 'subtopic' THEN sha256('topic||' || nd || '||' || nt)
                           WHEN 'topic' THEN sha256('domain||' || nd) END AS parent_taxonomy_id,
       domain, topic, subtopic, nd AS normalized_domain, nt AS normalized_topic, ns AS normalized_subtopic,
       f AS first_detected_at, l AS last_detected_at, is_active,
       'approved' AS validation_status, 'question_bank' AS source_type
FROM nodes
