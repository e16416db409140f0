-- Each insight's best reference by containment of its lower-cased concept in the
-- lower-cased title (0.5), topic (0.3) and content (0.2), scored against every
-- reference (a plain cross join); ties go to the lowest reference id.
WITH {{landed}},
{{ai}},
{{concepts}},
{{insights}},
refs AS (
  SELECT reference_id, trim(CASE WHEN valid THEN json_extract_string(raw_payload, '$.title') END, ' ') AS shown_title,
         lower(trim(CASE WHEN valid THEN json_extract_string(raw_payload, '$.title') END, ' ')) AS title, lower(trim(CASE WHEN valid THEN json_extract_string(raw_payload, '$.topic') END, ' ')) AS topic,
         lower(trim(CASE WHEN valid THEN json_extract_string(raw_payload, '$.content_text') END, ' ')) AS content,
         lower(trim(CASE WHEN valid THEN json_extract_string(raw_payload, '$.reliability_level') END, ' ')) AS reliability_level
  FROM (SELECT *, (CASE WHEN raw_payload IS NOT NULL AND trim(raw_payload, ' ') <> '' AND json_valid(raw_payload)
      THEN coalesce(json_type(raw_payload) = 'OBJECT'
       AND coalesce(json_type(raw_payload, '$.page_number') = 'NULL' OR (json_type(raw_payload, '$.page_number') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(raw_payload, '$.page_number') AS HUGEINT) BETWEEN -2147483648 AND 2147483647), true), false) ELSE false END) AS valid FROM (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY reference_id ORDER BY ingestion_time ASC NULLS LAST, raw_payload ASC NULLS LAST, batch_id ASC NULLS FIRST,
               source_type ASC NULLS FIRST, source_name ASC NULLS FIRST, file_name ASC NULLS FIRST, import_time ASC NULLS FIRST) AS rn
    FROM reference_materials WHERE reference_id IS NOT NULL) t
  WHERE rn = 1) r) v),
scored AS (
  SELECT i.*, r.reference_id, r.reliability_level, r.shown_title,
         (CASE WHEN i.needle <> '' AND contains(r.title, i.needle) THEN 5 ELSE 0 END
          + CASE WHEN i.needle <> '' AND contains(r.topic, i.needle) THEN 3 ELSE 0 END
          + CASE WHEN i.needle <> '' AND contains(r.content, i.needle) THEN 2 ELSE 0 END) AS tenths
  FROM insights i CROSS JOIN refs r),
best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY insight_id ORDER BY tenths DESC, reference_id) AS rn
                 FROM scored) s WHERE rn = 1),
weighted AS (
  SELECT *, CAST(tenths AS DECIMAL(10, 4)) / 10 AS m,
         CASE reliability_level WHEN 'official' THEN 1.0 WHEN 'approved' THEN 0.8 WHEN 'external' THEN 0.6
              ELSE 0.4 END AS w
  FROM best)
SELECT sha256(insight_id || '||' || reference_id) AS validation_id, insight_id, reference_id, user_id, session_id,
       dynamic_concept_name, extracted_at AS validation_time,
       CAST(round(m, 2) AS DOUBLE) AS semantic_match_score,
       CAST(round(CAST(0.7 AS DECIMAL(10, 4)) * m + CAST(0.3 AS DECIMAL(10, 4)) * CAST(w AS DECIMAL(10, 4)), 2) AS DOUBLE)
         AS reliability_score,
       false AS contradiction_flag,
       'Best reference: ' || coalesce(shown_title, '') || ' (' || coalesce(reliability_level, 'unknown') || ')'
         AS validation_notes,
       CASE WHEN m >= 0.7 THEN 'validated' WHEN m >= 0.3 THEN 'weak_match' ELSE 'no_reference' END AS validation_status
FROM weighted
