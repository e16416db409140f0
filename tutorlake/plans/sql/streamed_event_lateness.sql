-- Each streamed event id's earliest record, classified by the delay from its
-- event time to the record's arrival against the 48-hour limit.
WITH decoded AS (
  SELECT "timestamp" AS arrival_time, "partition" AS p, "offset" AS o, decode(value) AS txt
  FROM stream_messages
  WHERE value IS NOT NULL),
objects AS (
  SELECT *, json_extract_string(txt, '$.event_id') AS event_id
  FROM decoded
  WHERE json_valid(txt) AND json_type(txt) = 'OBJECT'),
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY arrival_time, p, o) AS rn
    FROM objects WHERE event_id IS NOT NULL) t
  WHERE rn = 1),
timed AS (
  SELECT event_id, json_extract_string(txt, '$.user_id') AS user_id,
         TRY_CAST(json_extract_string(txt, '$.event_time') AS TIMESTAMPTZ) AS event_time, arrival_time
  FROM firsts),
d AS (
  SELECT *, CAST(floor(epoch(arrival_time)) AS BIGINT) - CAST(floor(epoch(event_time)) AS BIGINT) AS secs
  FROM timed)
SELECT event_id, user_id, event_time, arrival_time,
       CASE WHEN event_time IS NOT NULL AND secs >= 0
            THEN floor((secs * 100 + 30) / 60) / 100.0 END AS delay_minutes,
       CASE WHEN event_time IS NULL THEN 'INVALID_TIMESTAMP'
            WHEN secs < 0 THEN 'INVALID_NEGATIVE_DELAY'
            WHEN secs <= 172800 THEN 'ACCEPTED'
            ELSE 'TOO_LATE' END AS lateness_status
FROM d
