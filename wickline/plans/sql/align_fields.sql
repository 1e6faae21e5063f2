-- The five fields' newest 150 samples joined back into wide candles.
WITH recs AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", value
  FROM candle_log
  WHERE starts_with(topic, 'candles.')
),
parsed AS (
  SELECT topic, "partition", "offset", "timestamp",
         CASE WHEN json_valid(txt) AND json_type(txt::JSON) = 'OBJECT' THEN txt::JSON END AS m
  FROM (SELECT *, decode(value) AS txt FROM recs)
),
typed AS (
  SELECT topic, "partition", "offset", "timestamp",
         json_type(m, '$.symbol') = 'VARCHAR' AND json_type(m, '$.interval') = 'VARCHAR'
           AND json_type(m, '$.window_start') IN ('UBIGINT', 'BIGINT')
           AND TRY_CAST(json_extract_string(m, '$.window_start') AS BIGINT) IS NOT NULL
           AND json_type(m, '$.open') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND isfinite(CAST(json_extract_string(m, '$.open') AS DOUBLE))
           AND json_type(m, '$.high') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND isfinite(CAST(json_extract_string(m, '$.high') AS DOUBLE))
           AND json_type(m, '$.low') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND isfinite(CAST(json_extract_string(m, '$.low') AS DOUBLE))
           AND json_type(m, '$.close') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND isfinite(CAST(json_extract_string(m, '$.close') AS DOUBLE))
           AND json_type(m, '$.volume') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND isfinite(CAST(json_extract_string(m, '$.volume') AS DOUBLE))
           AS core_ok,
         json_type(m, '$.window_end') IN ('UBIGINT', 'BIGINT')
           AND TRY_CAST(json_extract_string(m, '$.window_end') AS BIGINT) IS NOT NULL AS end_ok,
         json_extract_string(m, '$.symbol') AS symbol, json_extract_string(m, '$.interval') AS interval,
         TRY_CAST(json_extract_string(m, '$.window_start') AS BIGINT) AS window_start,
         TRY_CAST(json_extract_string(m, '$.window_end') AS BIGINT) AS window_end,
         TRY_CAST(json_extract_string(m, '$.open') AS DOUBLE) AS open,
         TRY_CAST(json_extract_string(m, '$.high') AS DOUBLE) AS high,
         TRY_CAST(json_extract_string(m, '$.low') AS DOUBLE) AS low,
         TRY_CAST(json_extract_string(m, '$.close') AS DOUBLE) AS close,
         TRY_CAST(json_extract_string(m, '$.volume') AS DOUBLE) AS volume
  FROM parsed
),
valid AS (SELECT * FROM typed WHERE coalesce(core_ok, false) AND interval IN ('1s', '1m', '1h')),
stored AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY symbol, interval, window_start ORDER BY "timestamp", topic, "offset", "partition") = 1
),
kept AS (SELECT * FROM stored QUALIFY window_start >= max(window_start) OVER (PARTITION BY symbol, interval) - 150 * CASE interval WHEN '1s' THEN 1000 WHEN '1m' THEN 60000 WHEN '1h' THEN 3600000 END),
samples AS (
  UNPIVOT (SELECT symbol, interval, window_start, open, high, low, close, volume FROM kept)
  ON open, high, low, close, volume INTO NAME field VALUE value
),
taken AS (
  SELECT * FROM samples
  QUALIFY row_number() OVER (PARTITION BY symbol, interval, field ORDER BY window_start DESC) <= 150
)
SELECT symbol, interval, window_start,
       max(value) FILTER (WHERE field = 'open') AS open, max(value) FILTER (WHERE field = 'high') AS high,
       max(value) FILTER (WHERE field = 'low') AS low, max(value) FILTER (WHERE field = 'close') AS close,
       max(value) FILTER (WHERE field = 'volume') AS volume
FROM taken GROUP BY symbol, interval, window_start
