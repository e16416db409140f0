-- Event ids delivered more than once (NULL ids form one group).
SELECT event_id,
       count(*) AS copies,
       count(DISTINCT raw_payload) + max(CASE WHEN raw_payload IS NULL THEN 1 ELSE 0 END) AS distinct_bodies,
       min(ingestion_time) AS first_ingestion,
       max(ingestion_time) AS last_ingestion
FROM learning_events
GROUP BY event_id
HAVING count(*) >= 2
