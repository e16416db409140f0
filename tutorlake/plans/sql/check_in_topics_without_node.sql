-- Check-in topic reports whose slug names no topic, subtopic or concept node.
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
{{matchable}}
SELECT feedback_id, user_id, topic_id, trim(regexp_replace(lower(replace(regexp_replace(topic_id, '^topic_', ''), '_', ' ')), '[ \t\n\r\f\v]+', ' ', 'g'), ' ') AS slug_name
FROM firsts
WHERE trim(regexp_replace(lower(replace(regexp_replace(topic_id, '^topic_', ''), '_', ' ')), '[ \t\n\r\f\v]+', ' ', 'g'), ' ') NOT IN (SELECT match_name FROM matchable WHERE match_name IS NOT NULL)
