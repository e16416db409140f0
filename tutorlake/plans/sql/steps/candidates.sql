candidates AS (
  SELECT c.insight_id, c.n, i.dynamic_concept_name, i.extracted_at, v.validation_status,
         r.domain AS ref_domain, r.topic AS ref_topic, r.title,
         trim(regexp_replace(lower(r.domain), '[ \t\n\r\f\v]+', ' ', 'g'), ' ') AS d, trim(regexp_replace(lower(r.topic), '[ \t\n\r\f\v]+', ' ', 'g'), ' ') AS t
  FROM classified c JOIN insights i USING (insight_id) JOIN validations v USING (insight_id)
       LEFT JOIN refs r ON r.reference_id = v.reference_id
  WHERE c.n <> ''
    AND c.n NOT IN (SELECT normalized_topic FROM curated WHERE taxonomy_level = 'topic')
    AND c.n NOT IN (SELECT normalized_subtopic FROM curated WHERE taxonomy_level = 'subtopic'))
