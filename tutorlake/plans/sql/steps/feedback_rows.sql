feedback_rows AS (
  SELECT 'before_practice' AS feedback_stage, f.feedback_id, f.user_id, f.session_id, NULL AS topic_id,
         CAST(NULL AS INTEGER) AS topic_key, f.practice_id, f.feedback_time, f.ingestion_time, f.delay_minutes,
         CAST(CASE WHEN f.valid THEN json_extract_string(f.raw_payload, '$.confidence_before_score') END AS INTEGER) AS confidence_score,
         CAST(CASE WHEN f.valid THEN json_extract_string(f.raw_payload, '$.perceived_understanding_before_score') END AS INTEGER) AS perceived_understanding_score,
         CAST(CASE WHEN f.valid THEN json_extract_string(f.raw_payload, '$.expected_difficulty_score') END AS INTEGER) AS perceived_difficulty_score,
         CAST(NULL AS INTEGER) AS motivation_score, CAST(NULL AS INTEGER) AS stress_score,
         CAST(NULL AS BOOLEAN) AS still_confused
  FROM fb_accepted f WHERE f.feedback_stage = 'before_practice'
  UNION ALL
  SELECT 'after_practice', f.feedback_id, f.user_id, f.session_id, NULL, NULL, f.practice_id, f.feedback_time,
         f.ingestion_time, f.delay_minutes, CAST(CASE WHEN f.valid THEN json_extract_string(f.raw_payload, '$.confidence_after_score') END AS INTEGER),
         CAST(CASE WHEN f.valid THEN json_extract_string(f.raw_payload, '$.perceived_understanding_after_score') END AS INTEGER), CAST(CASE WHEN f.valid THEN json_extract_string(f.raw_payload, '$.perceived_difficulty_score') END AS INTEGER), NULL, NULL,
         CASE WHEN f.valid THEN CAST(json_extract(f.raw_payload, '$.still_confused') AS BOOLEAN) END
  FROM fb_accepted f WHERE f.feedback_stage = 'after_practice'
  UNION ALL
  SELECT 'general_check_in', f.feedback_id, f.user_id, f.session_id, json_extract_string(f.item, '$.topic_id'),
         s.topic_key, NULL, f.feedback_time, f.ingestion_time, f.delay_minutes,
         CAST(json_extract_string(f.item, '$.confidence_score') AS INTEGER),
         CAST(json_extract_string(f.item, '$.perceived_understanding_score') AS INTEGER), NULL,
         CAST(CASE WHEN f.valid THEN json_extract_string(f.raw_payload, '$.overall_motivation_score') END AS INTEGER), CAST(CASE WHEN f.valid THEN json_extract_string(f.raw_payload, '$.overall_stress_score') END AS INTEGER),
         CAST(json_extract(f.item, '$.still_confused') AS BOOLEAN)
  FROM topic_items f LEFT JOIN slug_keys s ON s.slug_name = trim(regexp_replace(lower(replace(regexp_replace(json_extract_string(f.item, '$.topic_id'), '^topic_', ''), '_', ' ')), '[ \t\n\r\f\v]+', ' ', 'g'), ' '))
