-- Whether each insight's normalized concept names a topic, a subtopic, or neither.
WITH {{landed}},
{{ai}},
{{concepts_2}},
insights AS (SELECT sha256(event_id || '||' || c) AS insight_id, trim(regexp_replace(lower(trim(c, ' ')), '[ \t\n\r\f\v]+', ' ', 'g'), ' ') AS n FROM concepts WHERE c IS NOT NULL),
{{questions}},
kept AS (SELECT trim(regexp_replace(lower(domain), '[ \t\n\r\f\v]+', ' ', 'g'), ' ') AS nd, trim(regexp_replace(lower(topic), '[ \t\n\r\f\v]+', ' ', 'g'), ' ') AS nt, trim(regexp_replace(lower(subtopic), '[ \t\n\r\f\v]+', ' ', 'g'), ' ') AS ns FROM questions),
paths AS (SELECT * FROM kept WHERE nd <> '' AND nt <> '' AND ns <> '')
SELECT insight_id, n AS normalized_concept,
       CASE WHEN n IN (SELECT nt FROM paths) THEN 'use_existing_topic'
            WHEN n IN (SELECT ns FROM paths) THEN 'use_existing_subtopic'
            ELSE 'new_concept_candidate' END AS action
FROM insights
