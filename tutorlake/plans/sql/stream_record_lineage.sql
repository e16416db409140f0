-- Transport coordinates of every stream record with a copy number per event id.
WITH r AS (
  SELECT decode(key) AS message_key, topic, "partition" AS kafka_partition,
         "offset" AS kafka_offset, "timestamp" AS kafka_timestamp,
         CASE WHEN value IS NOT NULL AND json_valid(decode(value))
                   AND json_type(decode(value)) = 'OBJECT'
              THEN json_extract_string(decode(value), '$.event_id') END AS event_id,
         CAST(octet_length(value) AS INTEGER) AS value_bytes
  FROM stream_messages)
SELECT *, CASE WHEN event_id IS NOT NULL THEN CAST(row_number() OVER (
              PARTITION BY event_id ORDER BY kafka_timestamp, kafka_partition, kafka_offset) AS INTEGER) END AS copy_number
FROM r
