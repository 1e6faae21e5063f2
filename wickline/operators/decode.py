"""Decoding and validation of trade and candle messages.

Both message kinds are JSON objects in the ``value`` bytes of a log record.
Each is parsed once with ``from_json`` into variant members, so one pass gives
both the typed values and the checks that name why a record is rejected.
Everything stays inside Spark's JVM expressions; no row enters Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickline.functions import json as J
from wickline.functions.intervals import STANDARD_INTERVALS
from wickline.sources.logs import CANDLE_PREFIX, TRADE_PREFIX, distinct_records, select_topics

# Wire members of a trade: symbol, price, quantity, event time.  Other
# members (e, T, t, X, m, notes) are skipped by the parser.
TRADE_WIRE = f"s variant, p variant, q variant, E variant, {J.CORRUPT} string"

CANDLE_FIELDS = ["open", "high", "low", "close", "volume"]
CANDLE_MEMBERS = ["symbol", "interval", "window_start", "window_end", *CANDLE_FIELDS]
CANDLE_WIRE = ", ".join(f"`{m}` variant" for m in CANDLE_MEMBERS) + f", {J.CORRUPT} string"

# Reasons a trade message is quarantined, in the order they are checked.
TRADE_REASONS = ("not_json", "missing_field", "bad_symbol", "bad_number", "bad_time")
# Reasons the store rejects a candle message, in the order they are checked.
CANDLE_REASONS = ("not_json", "missing_field", "bad_type", "unknown_interval")

TRADE_COLUMNS = ["topic", "partition", "seq", "symbol", "price", "size", "event_ts"]


def _parse(text: Column, wire: str) -> Column:
    return F.from_json(text, wire, J.json_options())


def _with_parsed(df: DataFrame, text: Column, wire: str) -> DataFrame:
    """Add ``_text`` and the parsed members ``_m``, parsing each row once.

    The parse sits in a one-element generator: filters on the checks derived
    from ``_m`` cannot be pushed below a generator, so the optimizer cannot
    inline (and repeat) the JSON parse into every predicate.
    """
    return (
        df.withColumn("_text", text)
        .withColumn("_m", F.explode(F.array(_parse(F.col("_text"), wire))))
    )


_VIEWS = {"t": J.vtype, "s": J.as_string, "d": J.as_double, "l": J.as_bigint}


def _with_facts(df: DataFrame, members: dict) -> DataFrame:
    """Add ``_f``: for each member the views it needs, computed once per row.

    ``members`` maps a member name to view codes: ``t`` type name, ``s``
    text, ``d`` double, ``l`` bigint.  A second one-element generator, for
    the same reason as the parse: checks that read a view several times must
    not repeat the variant work.
    """
    facts = []
    for name, views in members.items():
        m = F.col(f"_m.`{name}`")
        facts += [_VIEWS[v](m).alias(f"{name}_{v}") for v in views]
    return df.withColumn("_f", F.explode(F.array(F.struct(*facts))))


def _fact(name: str, kind: str) -> Column:
    return F.col(f"_f.{name}_{kind}")


_INT_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _is_num_type(t: Column) -> Column:
    return t.isin(*_INT_TYPES, "DOUBLE", "FLOAT") | t.startswith("DECIMAL")


def _finite(x: Column) -> Column:
    return F.coalesce(J.is_finite(x), F.lit(False))


def _is_str(name: str) -> Column:
    return F.coalesce(_fact(name, "t") == F.lit("STRING"), F.lit(False))


def _is_int(name: str) -> Column:
    return F.coalesce(_fact(name, "t").isin(*_INT_TYPES), F.lit(False))


def _present(name: str) -> Column:
    t = _fact(name, "t")
    return t.isNotNull() & (t != F.lit("VOID"))


def _number_or_numeric_string(name: str) -> Column:
    t, txt, d = _fact(name, "t"), _fact(name, "s"), _fact(name, "d")
    numeric_text = (t == F.lit("STRING")) & F.coalesce(txt.rlike(J.DECIMAL_STRING), F.lit(False))
    return F.coalesce(_is_num_type(t) | numeric_text, F.lit(False)) & _finite(d)


def _integer_or_digits(name: str) -> Column:
    t, txt, n = _fact(name, "t"), _fact(name, "s"), _fact(name, "l")
    digits = (t == F.lit("STRING")) & F.coalesce(txt.rlike(J.DIGIT_STRING), F.lit(False))
    return F.coalesce(t.isin(*_INT_TYPES) | digits, F.lit(False)) & n.isNotNull()


def parse_trades(log: DataFrame) -> DataFrame:
    """Add ``reason`` (null when valid) and typed trade columns to log records.

    Expects ``topic, partition, offset, timestamp, value`` (binary or string).
    """
    df = _with_facts(_with_parsed(log, F.col("value").cast("string"), TRADE_WIRE),
                     {"s": "ts", "p": "tsd", "q": "tsd", "E": "tsl"})
    ok_json = J.is_json_object_text(F.col("_text"), F.col(f"_m.{J.CORRUPT}"))
    reason = (
        F.when(~ok_json, "not_json")
        .when(~(_present("s") & _present("p") & _present("q") & _present("E")), "missing_field")
        .when(~_is_str("s"), "bad_symbol")
        .when(~(_number_or_numeric_string("p") & _number_or_numeric_string("q")), "bad_number")
        .when(~_integer_or_digits("E"), "bad_time")
    )
    return (
        df.withColumn("reason", reason)
        .withColumn("symbol", _fact("s", "s"))
        .withColumn("price", _fact("p", "d"))
        .withColumn("size", _fact("q", "d"))
        .withColumn("event_ts", _fact("E", "l"))
    )


def trade_records(log: DataFrame) -> DataFrame:
    """Records of the trade topics, each ``(topic, partition, offset)`` once."""
    return distinct_records(
        select_topics(log, TRADE_PREFIX).select("topic", "partition", "offset", "timestamp", "value")
    )


def valid_trades(log: DataFrame, dedupe: bool = True) -> DataFrame:
    """Typed trades of the trade topics with their arrival position.

    Columns: ``topic, partition, offset, timestamp, symbol, price, size,
    event_ts``.  Invalid records are dropped.  Copies of a record are
    removed after decoding, so the de-duplicating shuffle carries only the
    narrow typed row, never the JSON text.  ``dedupe=False`` leaves copies in
    for callers whose results copies cannot change (first/last/max/min).
    """
    recs = select_topics(log, TRADE_PREFIX).select("topic", "partition", "offset", "timestamp", "value")
    t = (
        parse_trades(recs)
        .where(F.col("reason").isNull())
        .select("topic", "partition", "offset", "timestamp", "symbol", "price", "size", "event_ts")
    )
    return distinct_records(t) if dedupe else t


def trade_rejects(log: DataFrame) -> DataFrame:
    """Quarantine rows: ``topic, partition, offset, reason, value`` (text)."""
    recs = select_topics(log, TRADE_PREFIX).select("topic", "partition", "offset", "timestamp", "value")
    bad = parse_trades(recs).where(F.col("reason").isNotNull())
    return distinct_records(
        bad.select("topic", "partition", "offset", "reason", F.col("_text").alias("value"))
    )


def fail_on_bad_trade(log: DataFrame) -> DataFrame:
    """Decoded trades that stop the job at the first bad record.

    The strict mode of a feed that must never skip a trade: any record that
    fails a check raises with its reason, topic and offset.
    """
    recs = select_topics(log, TRADE_PREFIX).select("topic", "partition", "offset", "timestamp", "value")
    parsed = parse_trades(recs)
    guard = F.when(
        F.col("reason").isNotNull(),
        F.raise_error(F.concat(F.lit("bad trade message ("), F.col("reason"), F.lit(") at "),
                               F.col("topic"), F.lit(":"), F.col("partition").cast("string"),
                               F.lit(":"), F.col("offset").cast("string"))),
    )
    return (
        parsed.withColumn("_guard", guard)
        .where(F.col("_guard").isNull())
        .select("topic", "partition", "offset", "timestamp", "symbol", "price", "size", "event_ts")
    )


def as_trade_rows(trades: DataFrame) -> DataFrame:
    """The public trade layout: ``topic, partition, seq, symbol, price, size, event_ts``."""
    return trades.select("topic", "partition", F.col("offset").alias("seq"), "symbol", "price",
                         "size", "event_ts")


# ---------------------------------------------------------------- candles


def parse_candles(log: DataFrame) -> DataFrame:
    """Add typed candle members and check flags to candle log records.

    Flags: ``ok_json``; ``core_present``/``core_typed`` cover symbol,
    interval, window_start and the five numbers; ``end_present``/``end_typed``
    cover window_end.  Consumers combine them as their rules require.
    """
    df = _with_facts(_with_parsed(log, F.col("value").cast("string"), CANDLE_WIRE),
                     {"symbol": "ts", "interval": "ts", "window_start": "tl", "window_end": "tl",
                      **{c: "td" for c in CANDLE_FIELDS}})
    core = ["symbol", "interval", "window_start", *CANDLE_FIELDS]
    core_present = None
    for c in core:
        core_present = _present(c) if core_present is None else core_present & _present(c)
    core_typed = _is_str("symbol") & _is_str("interval") & _is_int("window_start")
    for c in CANDLE_FIELDS:
        core_typed = core_typed & F.coalesce(_is_num_type(_fact(c, "t")), F.lit(False)) & _finite(_fact(c, "d"))
    df = (
        df.withColumn("ok_json", J.is_json_object_text(F.col("_text"), F.col(f"_m.{J.CORRUPT}")))
        .withColumn("core_present", core_present)
        .withColumn("core_typed", core_typed)
        .withColumn("end_present", _present("window_end"))
        .withColumn("end_typed", _is_int("window_end"))
        .withColumn("symbol", _fact("symbol", "s"))
        .withColumn("interval", _fact("interval", "s"))
        .withColumn("window_start", _fact("window_start", "l"))
        .withColumn("window_end", _fact("window_end", "l"))
    )
    for c in CANDLE_FIELDS:
        df = df.withColumn(c, _fact(c, "d"))
    return df


def candle_validity(require_end: bool, intervals=None) -> Column:
    ok = F.col("ok_json") & F.col("core_present") & F.col("core_typed")
    if require_end:
        ok = ok & F.col("end_present") & F.col("end_typed")
    if intervals is not None:
        ok = ok & F.col("interval").isin(*intervals)
    return F.coalesce(ok, F.lit(False))


def valid_candles(log: DataFrame, require_end: bool = True, intervals=None,
                  dedupe: bool = True, keep_text: bool = False) -> DataFrame:
    """Typed candle messages of the candle topics.

    Columns: ``topic, partition, offset, timestamp`` and the nine members
    (plus ``value`` text with ``keep_text``).  ``require_end`` demands an
    integer window_end; ``intervals`` limits the interval labels (any label
    when None).  Copies of a record are removed after decoding unless
    ``dedupe=False``.
    """
    recs = select_topics(log, CANDLE_PREFIX).select("topic", "partition", "offset", "timestamp", "value")
    cols = ["topic", "partition", "offset", "timestamp", *CANDLE_MEMBERS]
    if keep_text:
        cols.append(F.col("_text").alias("value"))
    c = parse_candles(recs).where(candle_validity(require_end, intervals)).select(*cols)
    return distinct_records(c) if dedupe else c


def candle_rejects(log: DataFrame, intervals=STANDARD_INTERVALS) -> DataFrame:
    """Quarantine rows for the store: ``topic, partition, offset, reason, value``."""
    recs = select_topics(log, CANDLE_PREFIX).select("topic", "partition", "offset", "timestamp", "value")
    p = parse_candles(recs)
    reason = (
        F.when(~F.col("ok_json"), "not_json")
        .when(~(F.col("core_present") & F.col("end_present")), "missing_field")
        .when(~(F.col("core_typed") & F.col("end_typed")), "bad_type")
        .when(~F.col("interval").isin(*intervals), "unknown_interval")
    )
    bad = p.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return distinct_records(
        bad.select("topic", "partition", "offset", "reason", F.col("_text").alias("value"))
    )
