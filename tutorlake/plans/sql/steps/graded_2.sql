graded AS (
  SELECT t.*, CASE WHEN q.question_id IS NOT NULL THEN t.selected_option_letter = q.correct_option_letter END AS is_correct,
         CAST(row_number() OVER (PARTITION BY t.user_id, t.question_id
                                 ORDER BY t.event_time ASC NULLS FIRST, t.event_id, t.pos) AS INTEGER) AS attempt_number,
         q.domain, q.topic, q.subtopic
  FROM typed t LEFT JOIN questions q
    ON q.question_id = t.question_id AND q.question_version = t.question_version)
