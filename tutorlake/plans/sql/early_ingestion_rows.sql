-- Landed rows ingested strictly before their business time, per feed.
WITH ev AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingestion_time ASC NULLS LAST, raw_payload ASC NULLS LAST,
                   user_id ASC NULLS FIRST, session_id ASC NULLS FIRST, event_type ASC NULLS FIRST, event_time ASC NULLS FIRST, source_system ASC NULLS FIRST) rn
                 FROM learning_events WHERE event_id IS NOT NULL) t WHERE rn = 1),
fb AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY feedback_id ORDER BY ingestion_time ASC NULLS LAST, raw_payload ASC NULLS LAST,
                   user_id ASC NULLS FIRST, session_id ASC NULLS FIRST, practice_id ASC NULLS FIRST, feedback_stage ASC NULLS FIRST, feedback_time ASC NULLS FIRST) rn
                 FROM learning_feedback WHERE feedback_id IS NOT NULL) t WHERE rn = 1),
pr AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id, profile_updated_at ORDER BY ingestion_time ASC NULLS LAST, raw_payload ASC NULLS LAST) rn
                 FROM learner_profiles WHERE user_id IS NOT NULL AND profile_updated_at IS NOT NULL) t WHERE rn = 1),
qb AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY question_id, question_version ORDER BY ingestion_time ASC NULLS LAST, raw_payload ASC NULLS LAST) rn
                 FROM question_bank WHERE question_id IS NOT NULL AND question_version IS NOT NULL) t WHERE rn = 1),
rf AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY reference_id ORDER BY ingestion_time ASC NULLS LAST, raw_payload ASC NULLS LAST) rn
                 FROM reference_materials WHERE reference_id IS NOT NULL) t WHERE rn = 1),
u AS (
  SELECT 'learner_profiles' AS table_name,
         user_id || '||' || strftime(profile_updated_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%fZ') AS record_id,
         profile_updated_at AS business_time, ingestion_time FROM pr
  UNION ALL SELECT 'question_bank', question_id || '||' || CAST(question_version AS VARCHAR), created_at, ingestion_time FROM qb
  UNION ALL SELECT 'reference_materials', reference_id, import_time, ingestion_time FROM rf
  UNION ALL SELECT 'learning_events', event_id, event_time, ingestion_time FROM ev
  UNION ALL SELECT 'learning_feedback', feedback_id, feedback_time, ingestion_time FROM fb)
SELECT table_name, record_id, business_time, ingestion_time,
       CAST(floor(epoch(business_time)) AS BIGINT) - CAST(floor(epoch(ingestion_time)) AS BIGINT) AS early_seconds
FROM u
WHERE ingestion_time < business_time
