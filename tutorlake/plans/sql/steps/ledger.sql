ledger AS (
  SELECT user_id, taxonomy_id, 'practice_attempt' AS kind, event_time AS t,
         sha256('practice_attempt||' || attempt_id || '||' || taxonomy_id) AS evidence_id,
         is_correct, score, CAST(NULL AS INTEGER) AS conf, CAST(NULL AS INTEGER) AS und, CAST(NULL AS INTEGER) AS diff,
         CAST(NULL AS BOOLEAN) AS confused
  FROM attempts WHERE taxonomy_id IS NOT NULL
  UNION ALL
  SELECT i.user_id, m.taxonomy_id, 'ai_insight', i.extracted_at, NULL, NULL, NULL, NULL, NULL, NULL, NULL
  FROM ins_all i JOIN matchable m ON m.match_name = trim(regexp_replace(lower(i.dynamic_concept_name), '[ \t\n\r\f\v]+', ' ', 'g'), ' ')
  UNION ALL
  SELECT i.user_id, m.taxonomy_id, 'validated_insight', i.extracted_at, NULL, NULL, NULL, NULL, NULL, NULL, NULL
  FROM ins_all i JOIN best_ref b USING (insight_id) JOIN matchable m ON m.match_name = trim(regexp_replace(lower(i.dynamic_concept_name), '[ \t\n\r\f\v]+', ' ', 'g'), ' ')
  UNION ALL
  SELECT f.user_id, b.taxonomy_id, 'pre_feedback', f.feedback_time, NULL, NULL, NULL,
         CAST(CASE WHEN f.valid THEN json_extract_string(f.raw_payload, '$.confidence_before_score') END AS INTEGER),
         CAST(CASE WHEN f.valid THEN json_extract_string(f.raw_payload, '$.perceived_understanding_before_score') END AS INTEGER),
         CAST(CASE WHEN f.valid THEN json_extract_string(f.raw_payload, '$.expected_difficulty_score') END AS INTEGER), NULL
  FROM fb_accepted f JOIN bridge b USING (practice_id, user_id, session_id) WHERE f.feedback_stage = 'before_practice'
  UNION ALL
  SELECT f.user_id, b.taxonomy_id, 'post_feedback', f.feedback_time, NULL, NULL, NULL,
         CAST(CASE WHEN f.valid THEN json_extract_string(f.raw_payload, '$.confidence_after_score') END AS INTEGER),
         CAST(CASE WHEN f.valid THEN json_extract_string(f.raw_payload, '$.perceived_understanding_after_score') END AS INTEGER),
         CAST(CASE WHEN f.valid THEN json_extract_string(f.raw_payload, '$.perceived_difficulty_score') END AS INTEGER),
         CASE WHEN f.valid THEN CAST(json_extract(f.raw_payload, '$.still_confused') AS BOOLEAN) END
  FROM fb_accepted f JOIN bridge b USING (practice_id, user_id, session_id) WHERE f.feedback_stage = 'after_practice'
  UNION ALL
  SELECT t.user_id, m.taxonomy_id, 'check_in', t.feedback_time, NULL, NULL, NULL,
         CAST(json_extract_string(t.item, '$.confidence_score') AS INTEGER),
         CAST(json_extract_string(t.item, '$.perceived_understanding_score') AS INTEGER), NULL,
         CAST(json_extract(t.item, '$.still_confused') AS BOOLEAN)
  FROM topic_items t JOIN matchable m
    ON m.match_name = trim(regexp_replace(lower(replace(regexp_replace(json_extract_string(t.item, '$.topic_id'), '^topic_', ''), '_', ' ')), '[ \t\n\r\f\v]+', ' ', 'g'), ' '))
