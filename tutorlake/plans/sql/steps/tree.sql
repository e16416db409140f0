tree AS (
  SELECT 'domain' AS taxonomy_level, nd, CAST(NULL AS VARCHAR) AS nt, CAST(NULL AS VARCHAR) AS ns, min(d) AS domain,
         CAST(NULL AS VARCHAR) AS topic, CAST(NULL AS VARCHAR) AS subtopic,
         min(created_at) AS f, max(created_at) AS l, bool_or(active) AS is_active FROM kept GROUP BY nd
  UNION ALL
  SELECT 'topic', nd, nt, CAST(NULL AS VARCHAR), min(d), min(t), CAST(NULL AS VARCHAR), min(created_at),
         max(created_at), bool_or(active)
  FROM kept GROUP BY nd, nt
  UNION ALL
  SELECT 'subtopic', nd, nt, ns, min(d), min(t), min(s), min(created_at), max(created_at), bool_or(active)
  FROM kept GROUP BY nd, nt, ns)
