-- Trade messages that cannot be decoded, with the first check each fails.
WITH recs AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", value
  FROM trade_log
  WHERE starts_with(topic, 'trades.')
),
parsed AS (
  SELECT topic, "partition", "offset", "timestamp", txt,
         CASE WHEN json_valid(txt) AND json_type(txt::JSON) = 'OBJECT' THEN txt::JSON END AS m
  FROM (SELECT *, decode(value) AS txt FROM recs)
),
typed AS (
  SELECT topic, "partition", "offset", "timestamp", txt, m,
         json_type(m, '$.s') AS t_s, json_type(m, '$.p') AS t_p, json_type(m, '$.q') AS t_q, json_type(m, '$.E') AS t_e,
         json_extract_string(m, '$.s') AS s, json_extract_string(m, '$.p') AS p,
         json_extract_string(m, '$.q') AS q, json_extract_string(m, '$.E') AS e
  FROM parsed
),
reasons AS (
  SELECT topic, "partition", "offset", txt AS value,
         CASE
           WHEN m IS NULL THEN 'not_json'
           WHEN coalesce(t_s, 'NULL') = 'NULL' OR coalesce(t_p, 'NULL') = 'NULL'
                OR coalesce(t_q, 'NULL') = 'NULL' OR coalesce(t_e, 'NULL') = 'NULL' THEN 'missing_field'
           WHEN t_s <> 'VARCHAR' THEN 'bad_symbol'
           WHEN NOT ((((t_p) IN ('UBIGINT', 'BIGINT', 'DOUBLE') OR ((t_p) = 'VARCHAR' AND regexp_full_match(p, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'))) AND coalesce(isfinite(TRY_CAST(p AS DOUBLE)), false)) AND (((t_q) IN ('UBIGINT', 'BIGINT', 'DOUBLE') OR ((t_q) = 'VARCHAR' AND regexp_full_match(q, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'))) AND coalesce(isfinite(TRY_CAST(q AS DOUBLE)), false))) THEN 'bad_number'
           WHEN NOT ((t_e IN ('UBIGINT', 'BIGINT') OR (t_e = 'VARCHAR' AND regexp_full_match(e, '[0-9]+')))
                     AND TRY_CAST(e AS BIGINT) IS NOT NULL) THEN 'bad_time'
         END AS reason
  FROM typed
)
SELECT topic, "partition", "offset", reason, value FROM reasons WHERE reason IS NOT NULL
