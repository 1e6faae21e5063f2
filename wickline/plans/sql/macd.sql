-- MACD 12/26/9 of every stored series, as a recursion over candles.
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
ema(symbol, interval, t, ef, es, sig) AS (
  SELECT symbol, interval, 1, close, close, CAST(0 AS DOUBLE) FROM s WHERE t = 1
  UNION ALL
  SELECT e.symbol, e.interval, e.t + 1,
         (2.0 / 13) * s.close + (1 - 2.0 / 13) * e.ef,
         (2.0 / 27) * s.close + (1 - 2.0 / 27) * e.es,
         (2.0 / 10) * (((2.0 / 13) * s.close + (1 - 2.0 / 13) * e.ef) - ((2.0 / 27) * s.close + (1 - 2.0 / 27) * e.es))
           + (1 - 2.0 / 10) * e.sig
  FROM ema e JOIN s ON s.symbol = e.symbol AND s.interval = e.interval AND s.t = e.t + 1
)
SELECT s.symbol, s.interval, s.window_start, s.close, e.ef AS ema_fast, e.es AS ema_slow, e.ef - e.es AS macd,
       e.sig AS signal, (e.ef - e.es) - e.sig AS hist
FROM s JOIN ema e ON e.symbol = s.symbol AND e.interval = s.interval AND e.t = s.t
