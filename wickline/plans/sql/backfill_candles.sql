-- 1s, 1m and 1h candles of every valid trade, open windows included.
WITH recs AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", value
  FROM trade_log
  WHERE starts_with(topic, 'trades.')
),
parsed AS (
  SELECT topic, "partition", "offset", "timestamp",
         CASE WHEN json_valid(txt) AND json_type(txt::JSON) = 'OBJECT' THEN txt::JSON END AS m
  FROM (SELECT *, decode(value) AS txt FROM recs)
),
typed AS (
  SELECT topic, "partition", "offset", "timestamp",
         json_type(m, '$.s') AS t_s, json_type(m, '$.p') AS t_p, json_type(m, '$.q') AS t_q, json_type(m, '$.E') AS t_e,
         json_extract_string(m, '$.s') AS s, json_extract_string(m, '$.p') AS p,
         json_extract_string(m, '$.q') AS q, json_extract_string(m, '$.E') AS e
  FROM parsed
),
trades AS (
  SELECT topic, "partition", "offset", "timestamp", s AS symbol,
         CAST(p AS DOUBLE) AS price, CAST(q AS DOUBLE) AS size, CAST(e AS BIGINT) AS event_ts
  FROM typed
  WHERE t_s = 'VARCHAR'
    AND (((t_p) IN ('UBIGINT', 'BIGINT', 'DOUBLE') OR ((t_p) = 'VARCHAR' AND regexp_full_match(p, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'))) AND coalesce(isfinite(TRY_CAST(p AS DOUBLE)), false))
    AND (((t_q) IN ('UBIGINT', 'BIGINT', 'DOUBLE') OR ((t_q) = 'VARCHAR' AND regexp_full_match(q, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'))) AND coalesce(isfinite(TRY_CAST(q AS DOUBLE)), false))
    AND (t_e IN ('UBIGINT', 'BIGINT') OR (t_e = 'VARCHAR' AND regexp_full_match(e, '[0-9]+')))
    AND TRY_CAST(e AS BIGINT) IS NOT NULL
),
ivs AS (SELECT '1s' AS interval, 1000 AS len UNION ALL SELECT '1m' AS interval, 60000 AS len UNION ALL SELECT '1h' AS interval, 3600000 AS len),
candles AS (
  SELECT symbol, interval, event_ts - event_ts % len AS window_start, event_ts - event_ts % len + len AS window_end,
         first(price ORDER BY "timestamp", topic, "offset", "partition") AS open, max(price) AS high, min(price) AS low,
         last(price ORDER BY "timestamp", topic, "offset", "partition") AS close, sum(size) AS volume, max(event_ts) AS max_event_ts
  FROM trades, ivs
  GROUP BY ALL
)
SELECT symbol, interval, window_start, window_end, open, high, low, close, volume FROM candles
