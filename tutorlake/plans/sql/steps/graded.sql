graded AS (
  SELECT t.*, CASE WHEN q.question_id IS NOT NULL THEN t.selected_option_letter = q.correct_option_letter END AS is_correct,
         CAST(row_number() OVER (PARTITION BY t.user_id, t.question_id
                                 ORDER BY t.event_time ASC NULLS FIRST, t.event_id, t.pos) AS INTEGER) AS attempt_number,
         CASE WHEN trim(regexp_replace(lower(q.domain), '[ \t\n\r\f\v]+', ' ', 'g'), ' ') <> '' AND trim(regexp_replace(lower(q.topic), '[ \t\n\r\f\v]+', ' ', 'g'), ' ') <> '' AND trim(regexp_replace(lower(q.subtopic), '[ \t\n\r\f\v]+', ' ', 'g'), ' ') <> ''
              THEN sha256('subtopic||' || trim(regexp_replace(lower(q.domain), '[ \t\n\r\f\v]+', ' ', 'g'), ' ') || '||' || trim(regexp_replace(lower(q.topic), '[ \t\n\r\f\v]+', ' ', 'g'), ' ') || '||' || trim(regexp_replace(lower(q.subtopic), '[ \t\n\r\f\v]+', ' ', 'g'), ' '))
         END AS taxonomy_id
  FROM typed t LEFT JOIN questions q
    ON q.question_id = t.question_id AND q.question_version = t.question_version)
