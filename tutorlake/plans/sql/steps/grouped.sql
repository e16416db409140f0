grouped AS (
  SELECT d, t, n, min(ref_domain) AS domain, min(ref_topic) AS topic, min(dynamic_concept_name) AS concept_name,
         min(extracted_at) AS f, max(extracted_at) AS l, bool_or(validation_status = 'validated') AS approved,
         sha256(concat_ws('||', 'concept', d, t, n)) AS taxonomy_id
  FROM candidates GROUP BY d, t, n)
