-- The curated question tree plus one concept node per (reference domain, topic,
-- concept) of new-concept insights, filed under a subtopic named in the first
-- candidate's reference title, else under the topic.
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
{{content_taxonomy}}
SELECT * FROM content_taxonomy
