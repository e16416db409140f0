reports AS (
  SELECT c.user_key, f.session_id, f.feedback_stage, f.feedback_time,
         CASE WHEN f.feedback_stage = 'before_practice' THEN CAST(CASE WHEN f.valid THEN json_extract_string(f.raw_payload, '$.confidence_before_score') END AS INTEGER)
              ELSE CAST(CASE WHEN f.valid THEN json_extract_string(f.raw_payload, '$.confidence_after_score') END AS INTEGER) END AS confidence_score,
         CASE WHEN f.valid THEN CAST(json_extract(f.raw_payload, '$.still_confused') AS BOOLEAN) END AS still_confused
  FROM fb_accepted f JOIN current_learners c USING (user_id)
  WHERE f.feedback_stage IN ('before_practice', 'after_practice'))
