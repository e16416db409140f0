profiles AS (
  SELECT user_id,
         CASE WHEN regexp_full_match(CASE WHEN valid THEN json_extract_string(raw_payload, '$.registration_date') END, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(CASE WHEN valid THEN json_extract_string(raw_payload, '$.registration_date') END AS DATE) END AS registration_date,
         trim(CASE WHEN valid THEN json_extract_string(raw_payload, '$.preferred_language') END, ' ') AS preferred_language,
         array_to_string(list_transform(string_split(trim(CASE WHEN valid THEN json_extract_string(raw_payload, '$.declared_background_level') END, ' '), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS background_level,
         trim(CASE WHEN valid THEN json_extract_string(raw_payload, '$.learning_goal') END, ' ') AS learning_goal, trim(CASE WHEN valid THEN json_extract_string(raw_payload, '$.main_domain') END, ' ') AS main_domain,
         profile_updated_at, ingestion_time,
         profile_updated_at = max(profile_updated_at) OVER (PARTITION BY user_id) AS is_current
  FROM (SELECT *, (CASE WHEN raw_payload IS NOT NULL AND trim(raw_payload, ' ') <> '' AND json_valid(raw_payload)
      THEN coalesce(json_type(raw_payload) = 'OBJECT', false) ELSE false END) AS valid FROM (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY user_id, profile_updated_at
      ORDER BY ingestion_time ASC NULLS LAST, raw_payload ASC NULLS LAST, source_system ASC NULLS FIRST) AS rn
    FROM learner_profiles WHERE user_id IS NOT NULL AND profile_updated_at IS NOT NULL) t
  WHERE rn = 1) p) v)
