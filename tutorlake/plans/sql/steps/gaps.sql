gaps AS (
  SELECT p.user_key, p.topic_key, p.session_id, p.practice_id, b.confidence_score AS confidence_before,
         p.practice_score, a.confidence_score AS confidence_after,
         b.confidence_score - a.confidence_score AS confidence_drop,
         round(b.confidence_score / 10.0 - p.practice_score, 4) AS illusion_gap_score
  FROM practice_scores p
  JOIN firsts b ON b.feedback_stage = 'before_practice' AND b.user_key = p.user_key
                 AND b.session_id = p.session_id AND b.practice_id = p.practice_id
  JOIN firsts a ON a.feedback_stage = 'after_practice' AND a.user_key = p.user_key
                 AND a.session_id = p.session_id AND a.practice_id = p.practice_id)
