-- Records of the trades. topics, each once, key and value as text.
SELECT DISTINCT topic, "partition", "offset", decode(key) AS key, decode(value) AS value, "timestamp"
FROM trade_log
WHERE starts_with(topic, 'trades.')
