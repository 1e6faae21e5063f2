"""Properties that must hold for any input: partitioning does not change
results, merging partials equals direct aggregation, and encodings round-trip."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import assert_same_rows
from test_examples import log_df, trade
from wickline.operators import candles as C
from wickline.operators import decode as D
from wickline.operators import serving as V
from wickline.operators import store as S

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

trade_rows = st.lists(
    st.tuples(
        st.sampled_from(["AAA", "BBB"]),                 # symbol
        st.integers(min_value=1, max_value=500),         # price in cents
        st.integers(min_value=1, max_value=9),           # whole size, exact sums
        st.integers(min_value=0, max_value=7_200_000),   # event time, two hours
        st.integers(min_value=0, max_value=20_000),      # broker time
    ),
    min_size=1, max_size=60,
)


def to_log(spark, rows):
    return log_df(spark, [(f"trades.{s}", 0, i, b, trade(s, f"{p / 100:.2f}", str(q), e))
                          for i, (s, p, q, e, b) in enumerate(rows)])


def by_key(df):
    return {(r.symbol, r.interval, r.window_start): (r.window_end, r.open, r.high, r.low, r.close, r.volume)
            for r in df.collect()}


@SETTINGS
@given(rows=trade_rows, parts=st.integers(min_value=1, max_value=7))
def test_repartitioning_changes_nothing(spark, rows, parts):
    t = D.valid_trades(to_log(spark, rows))
    assert_same_rows(by_key(C.ohlcv(t)), by_key(C.ohlcv(t.repartition(parts))), name="repartition")


@SETTINGS
@given(rows=trade_rows)
def test_merged_partials_equal_direct_candles(spark, rows):
    t = D.valid_trades(to_log(spark, rows))
    parts = C.candle_partials(t, ["1s"])
    for lab, L in (("1m", 60000), ("1h", 3600000)):
        coarse = (parts.withColumn("interval", F.lit(lab)).withColumn("length_ms", F.lit(L))
                  .withColumn("window_start", C.window_start(F.col("window_start"), F.lit(L))))
        merged = by_key(C.finish_candles(C.merge_partials(coarse)))
        assert_same_rows(by_key(C.ohlcv(t, [lab])), merged, name=f"merge {lab}")


@SETTINGS
@given(rows=trade_rows)
def test_candle_json_and_field_series_round_trip(spark, rows):
    candles = C.ohlcv(D.valid_trades(to_log(spark, rows)))
    direct = by_key(candles)
    msgs = [json.loads(r.json) for r in S.encode_candles(
        candles.withColumn("topic", F.lit("candles.x")).withColumn("partition", F.lit(0))
        .withColumn("offset", F.lit(0).cast("bigint"))).collect()]
    back = {(m["symbol"], m["interval"], m["window_start"]):
            (m["window_end"], m["open"], m["high"], m["low"], m["close"], m["volume"]) for m in msgs}
    assert_same_rows(direct, back, name="json")
    wide = V.align_fields(S.to_field_series(candles))
    pivoted = {(r.symbol, r.interval, r.window_start): (r.open, r.high, r.low, r.close, r.volume)
               for r in wide.collect()}
    assert_same_rows({k: v[1:] for k, v in direct.items()}, pivoted, name="pivot")
