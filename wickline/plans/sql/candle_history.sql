-- The newest 500 distinct candle messages per symbol and interval.
WITH recs AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", value
  FROM candle_log
  WHERE starts_with(topic, 'candles.')
),
parsed AS (
  SELECT topic, "partition", "offset", "timestamp", txt,
         CASE WHEN json_valid(txt) AND json_type(txt::JSON) = 'OBJECT' THEN txt::JSON END AS m
  FROM (SELECT *, decode(value) AS txt FROM recs)
),
typed AS (
  SELECT topic, "partition", "offset", "timestamp", txt, m,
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
entries AS (
  SELECT DISTINCT symbol, interval, txt AS value, window_start, window_end, open, high, low, close, volume
  FROM typed WHERE coalesce(core_ok AND end_ok, false)
)
SELECT symbol, interval, value, window_start, window_end, open, high, low, close, volume FROM entries
QUALIFY row_number() OVER (PARTITION BY symbol, interval ORDER BY window_start DESC, encode(value) DESC) <= 500
