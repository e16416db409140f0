scored AS (
  SELECT i.insight_id, r.reference_id,
         (CASE WHEN i.needle <> '' AND contains(lower(r.title), i.needle) THEN 5 ELSE 0 END
          + CASE WHEN i.needle <> '' AND contains(lower(r.topic), i.needle) THEN 3 ELSE 0 END
          + CASE WHEN i.needle <> '' AND contains(r.content, i.needle) THEN 2 ELSE 0 END) AS tenths
  FROM insights i CROSS JOIN refs r)
