-- Validations per status and matched reliability level, with the mean match score.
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
{{best}},
{{rel}}
SELECT CASE WHEN b.tenths >= 7 THEN 'validated' WHEN b.tenths >= 3 THEN 'weak_match' ELSE 'no_reference' END
         AS validation_status,
       rel.lvl AS reliability_level, count(*) AS row_count,
       round(avg(CAST(round(CAST(b.tenths AS DECIMAL(10, 4)) / 10, 2) AS DOUBLE)), 4) AS avg_match_score
FROM best b LEFT JOIN rel USING (reference_id)
GROUP BY 1, 2
