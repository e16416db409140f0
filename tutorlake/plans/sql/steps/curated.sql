curated AS (
  SELECT sha256(concat_ws('||', taxonomy_level, nd, nt, ns)) AS taxonomy_id, taxonomy_level,
         CASE taxonomy_level WHEN 'subtopic' THEN sha256('topic||' || nd || '||' || nt)
                             WHEN 'topic' THEN sha256('domain||' || nd) END AS parent_taxonomy_id,
         domain, topic, subtopic, CAST(NULL AS VARCHAR) AS concept_name, nd AS normalized_domain,
         nt AS normalized_topic, ns AS normalized_subtopic, CAST(NULL AS VARCHAR) AS normalized_concept_name, f AS first_detected_at,
         l AS last_detected_at, is_active, 'approved' AS validation_status, 'question_bank' AS source_type
  FROM tree)
