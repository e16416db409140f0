ref_keys AS (SELECT reference_id, CAST(row_number() OVER (ORDER BY reference_id) AS INTEGER) AS reference_key FROM refs)
