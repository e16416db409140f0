-- Active references with dense keys in reference id order.
WITH {{refs_2}}
SELECT CAST(row_number() OVER (ORDER BY reference_id) AS INTEGER) AS reference_key, reference_id, source_name,
       source_type, file_name, reliability_level, domain, is_active
FROM refs WHERE is_active
