paths AS (
  SELECT trim(regexp_replace(lower(domain), '[ \t\n\r\f\v]+', ' ', 'g'), ' ') AS nd, trim(regexp_replace(lower(topic), '[ \t\n\r\f\v]+', ' ', 'g'), ' ') AS nt, trim(regexp_replace(lower(subtopic), '[ \t\n\r\f\v]+', ' ', 'g'), ' ') AS ns,
         trim(domain, ' ') AS d, trim(topic, ' ') AS t, trim(subtopic, ' ') AS s, created_at,
         coalesce(is_active, false) AS active
  FROM questions)
