-- Hourly per-topic counts of records, valid trades, rejects and republished messages.
WITH recs AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", value
  FROM trade_log
  WHERE starts_with(topic, 'trades.')
),
parsed AS (
  SELECT topic, "partition", "offset", "timestamp", value,
         CASE WHEN json_valid(txt) AND json_type(txt::JSON) = 'OBJECT' THEN txt::JSON END AS m
  FROM (SELECT *, decode(value) AS txt FROM recs)
),
typed AS (
  SELECT topic, "partition", "offset", "timestamp", value,
         json_type(m, '$.s') AS t_s, json_type(m, '$.p') AS t_p, json_type(m, '$.q') AS t_q, json_type(m, '$.E') AS t_e,
         json_extract_string(m, '$.s') AS s, json_extract_string(m, '$.p') AS p,
         json_extract_string(m, '$.q') AS q, json_extract_string(m, '$.E') AS e
  FROM parsed
),
flags AS (
  SELECT topic, date_trunc('hour', "timestamp") AS hour,
         coalesce(t_s = 'VARCHAR' AND (((t_p) IN ('UBIGINT', 'BIGINT', 'DOUBLE') OR ((t_p) = 'VARCHAR' AND regexp_full_match(p, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'))) AND coalesce(isfinite(TRY_CAST(p AS DOUBLE)), false)) AND (((t_q) IN ('UBIGINT', 'BIGINT', 'DOUBLE') OR ((t_q) = 'VARCHAR' AND regexp_full_match(q, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'))) AND coalesce(isfinite(TRY_CAST(q AS DOUBLE)), false))
           AND (t_e IN ('UBIGINT', 'BIGINT') OR (t_e = 'VARCHAR' AND regexp_full_match(e, '[0-9]+')))
           AND TRY_CAST(e AS BIGINT) IS NOT NULL, false) AS valid,
         row_number() OVER (PARTITION BY topic, "partition", value ORDER BY "offset") > 1 AS republished
  FROM typed
)
SELECT topic, hour, count(*) AS records, count(*) FILTER (WHERE valid) AS valid,
       count(*) FILTER (WHERE NOT valid) AS rejected, count(*) FILTER (WHERE republished) AS republished
FROM flags GROUP BY topic, hour
