-- Byte-identical values delivered at several offsets of one topic partition.
WITH recs AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", value
  FROM trade_log WHERE starts_with(topic, 'trades.')
)
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS copies,
       arg_min("timestamp", "offset") AS first_timestamp, arg_max("timestamp", "offset") AS last_timestamp
FROM recs
GROUP BY topic, "partition", value
HAVING count(*) > 1
