illusion AS (
  SELECT user_key, topic_key, session_id, confidence_before, practice_score, confidence_after, confidence_drop,
         illusion_gap_score, illusion_gap_score >= 0.3 AS illusion_flag
  FROM (SELECT *, row_number() OVER (PARTITION BY user_key, topic_key, session_id
                                     ORDER BY illusion_gap_score DESC NULLS LAST, practice_id) AS rn
        FROM gaps) x
  WHERE rn = 1)
