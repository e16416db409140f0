-- Each check-in topic report as evidence on every node whose name its slug names.
WITH {{landed}},
{{ai}},
{{concepts}},
{{insights}},
{{refs}},
{{scored}},
{{validations}},
{{questions}},
{{paths}},
{{kept}},
{{tree}},
{{curated}},
{{classified}},
{{candidates}},
{{grouped}},
{{first_titles}},
{{parents}},
{{content_taxonomy}},
{{fb_landed}},
{{checked_2}},
{{items}},
{{firsts_2}},
{{matchable}},
topics AS (
  SELECT feedback_id, user_id, session_id, topic_id, feedback_time,
         CAST(json_extract_string(item, '$.perceived_understanding_score') AS INTEGER) AS perceived_understanding_score,
         CAST(json_extract_string(item, '$.confidence_score') AS INTEGER) AS confidence_score,
         CAST(json_extract(item, '$.still_confused') AS BOOLEAN) AS still_confused,
         trim(regexp_replace(lower(replace(regexp_replace(topic_id, '^topic_', ''), '_', ' ')), '[ \t\n\r\f\v]+', ' ', 'g'), ' ') AS slug_name
  FROM firsts)
SELECT sha256('check_in||' || t.feedback_id || '||' || t.topic_id || '||' || m.taxonomy_id) AS evidence_id,
       t.user_id, t.session_id, m.taxonomy_id, t.feedback_id, 'check_in' AS evidence_type,
       t.feedback_time AS evidence_time, t.confidence_score, t.perceived_understanding_score, t.still_confused
FROM topics t JOIN matchable m ON m.match_name = t.slug_name
