fact_validation AS (
  SELECT sha256(concat_ws('||', sha256(i.insight_id || '||' || b.reference_id), i.insight_id, b.reference_id)) AS validation_key,
         sha256(i.insight_id || '||' || b.reference_id) AS validation_id, i.insight_id, i.event_id, c.user_key,
         i.session_id, nk.topic_key, rk.reference_key, i.dynamic_concept_name, i.extracted_at,
         i.extracted_at AS validation_time, CAST(1.0 AS DOUBLE) AS extraction_confidence,
         CAST(round(CAST(b.tenths AS DECIMAL(10, 4)) / 10, 2) AS DOUBLE) AS semantic_match_score,
         CAST(round(CAST(0.7 AS DECIMAL(10, 4)) * CAST(b.tenths AS DECIMAL(10, 4)) / 10
                    + CAST(0.3 AS DECIMAL(10, 4)) * CAST(CASE rl.lvl WHEN 'official' THEN 1.0 WHEN 'approved' THEN 0.8
                                                        WHEN 'external' THEN 0.6 ELSE 0.4 END AS DECIMAL(10, 4)), 2)
              AS DOUBLE) AS reliability_score,
         false AS contradiction_flag,
         CASE WHEN b.tenths >= 7 THEN 'validated' WHEN b.tenths >= 3 THEN 'weak_match' ELSE 'no_reference' END
           AS validation_status,
         1 AS match_rank
  FROM ins i JOIN best b USING (insight_id) JOIN current_learners c ON c.user_id = i.user_id
       LEFT JOIN name_keys nk ON nk.n = trim(regexp_replace(lower(i.dynamic_concept_name), '[ \t\n\r\f\v]+', ' ', 'g'), ' ')
       LEFT JOIN ref_keys rk ON rk.reference_id = b.reference_id
       LEFT JOIN rel rl ON rl.reference_id = b.reference_id)
