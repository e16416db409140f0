mapped AS (
  SELECT *, sha256('subtopic||' || trim(regexp_replace(lower(domain), '[ \t\n\r\f\v]+', ' ', 'g'), ' ') || '||' || trim(regexp_replace(lower(topic), '[ \t\n\r\f\v]+', ' ', 'g'), ' ') || '||' || trim(regexp_replace(lower(subtopic), '[ \t\n\r\f\v]+', ' ', 'g'), ' ')) AS taxonomy_id,
         sha256(concat_ws('||', event_id, question_id, CAST(attempt_number AS VARCHAR))) AS attempt_id
  FROM graded
  WHERE trim(regexp_replace(lower(domain), '[ \t\n\r\f\v]+', ' ', 'g'), ' ') <> '' AND trim(regexp_replace(lower(topic), '[ \t\n\r\f\v]+', ' ', 'g'), ' ') <> '' AND trim(regexp_replace(lower(subtopic), '[ \t\n\r\f\v]+', ' ', 'g'), ' ') <> '')
