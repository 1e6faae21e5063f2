-- 14-candle Wilder RSI of every stored series, as a recursion over candles.
WITH RECURSIVE recs AS (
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
s AS (
  SELECT symbol, interval, window_start, close,
         row_number() OVER (PARTITION BY symbol, interval ORDER BY window_start) AS t,
         close - lag(close) OVER (PARTITION BY symbol, interval ORDER BY window_start) AS chg
  FROM stored
),
seed AS (
  SELECT symbol, interval, sum(greatest(chg, 0)) / 14 AS g, sum(greatest(-chg, 0)) / 14 AS l
  FROM s WHERE t BETWEEN 2 AND 15 GROUP BY symbol, interval HAVING count(*) = 14
),
wilder(symbol, interval, t, g, l) AS (
  SELECT symbol, interval, 15, g, l FROM seed
  UNION ALL
  SELECT w.symbol, w.interval, w.t + 1, (13 * w.g + greatest(s.chg, 0)) / 14, (13 * w.l + greatest(-s.chg, 0)) / 14
  FROM wilder w JOIN s ON s.symbol = w.symbol AND s.interval = w.interval AND s.t = w.t + 1
)
SELECT s.symbol, s.interval, s.window_start, s.close,
       CASE WHEN w.g IS NULL THEN NULL WHEN w.g + w.l = 0 THEN 50.0 ELSE 100 * w.g / (w.g + w.l) END AS rsi
FROM s LEFT JOIN wilder w ON w.symbol = s.symbol AND w.interval = s.interval AND w.t = s.t
