classified AS (
  SELECT insight_id, trim(regexp_replace(lower(dynamic_concept_name), '[ \t\n\r\f\v]+', ' ', 'g'), ' ') AS n FROM insights)
