"""Technical indicators over candle series: Bollinger bands, MACD and RSI.

A series is one ``(symbol, interval)`` in ``window_start`` order; gaps are not
filled.  A series can be long (a year of one-second candles is 31 million
rows), so no step holds a whole series in one task:

1. ``index_series`` numbers each series 1..N from per-block counts: coarse
   time blocks are counted, the small table of counts is prefix-summed per
   series, and a row number inside each block finishes the index.
2. Rows are regrouped into index blocks of ``BLOCK`` rows.  Rolling windows
   (Bollinger's 20 closes, RSI's previous close) need a few rows of the
   previous block, which ``with_halo`` copies in.
3. The recurrences (EMA, Wilder smoothing) are linear:
   ``y_t = b * y_(t-1) + u_t``.  Inside a block the part that does not depend
   on the incoming state is a window sum ``b^tau * sum(u_j * b^-tau_j)`` with
   block-relative exponents; ``block_for`` makes blocks short enough for the
   decay ``b`` that no power overflows.
   Only the block-to-block carry is sequential; it runs per series over the
   block summary (one row per ``BLOCK`` candles) with ``applyInPandas``.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wickline.functions.intervals import STANDARD_INTERVALS, interval_ms_col
from wickline.session import cut_lineage

SERIES = ["symbol", "interval"]
BLOCK = 1024
COARSE_WINDOWS = 4096


def block_for(*decays: float) -> int:
    """Rows of a block in which no ``decay ** -tau`` exceeds 1e150, ``BLOCK`` at most."""
    return min([BLOCK, *[int(150 / -math.log10(b)) for b in decays if b > 0]])


def index_series(df: DataFrame, series=SERIES, order: str = "window_start",
                 intervals=STANDARD_INTERVALS, block: int = BLOCK) -> DataFrame:
    """Add ``_t`` (1-based position in the series), ``_blk`` and ``_tau``.

    ``_blk = (_t - 1) div block`` and ``_tau = (_t - 1) mod block``.
    """
    L = interval_ms_col(F.col("interval"), intervals)
    x = df.withColumn("_cb", F.floor(F.col(order) / (L * F.lit(COARSE_WINDOWS))).cast("bigint"))
    counts = x.groupBy(*series, "_cb").agg(F.count(F.lit(1)).alias("_n"))
    wc = Window.partitionBy(*series).orderBy("_cb").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(*series, "_cb", F.coalesce(F.sum("_n").over(wc), F.lit(0)).alias("_before"))
    x = x.join(counts, [*series, "_cb"])
    wr = Window.partitionBy(*series, "_cb").orderBy(order)
    x = x.withColumn("_t", F.col("_before") + F.row_number().over(wr)).drop("_cb", "_before")
    return (x.withColumn("_blk", F.floor((F.col("_t") - 1) / F.lit(block)).cast("bigint"))
            .withColumn("_tau", F.pmod(F.col("_t") - 1, F.lit(block))))


def with_halo(df: DataFrame, rows: int, block: int = BLOCK) -> DataFrame:
    """Copy the last ``rows`` rows of each block into the next block (``_halo`` true)."""
    own = df.withColumn("_halo", F.lit(False))
    tail = (df.where(F.col("_tau") >= F.lit(block - rows))
            .withColumn("_blk", F.col("_blk") + 1)
            .withColumn("_tau", F.col("_tau") - F.lit(block))
            .withColumn("_halo", F.lit(True)))
    return own.unionByName(tail)


def _carry_schema(outs):
    fields = [T.StructField("symbol", T.StringType()), T.StructField("interval", T.StringType()),
              T.StructField("_blk", T.LongType())]
    for o in outs:
        fields += [T.StructField(f"_anchor_{o}", T.DoubleType()), T.StructField(f"_pos_{o}", T.LongType())]
    return T.StructType(fields)


def _carry_fn(specs, block: int):
    """Sequential state carry over one series' block summaries, for every recurrence."""

    def carry(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_blk")
        out = {"symbol": pdf["symbol"].values, "interval": pdf["interval"].values,
               "_blk": pdf["_blk"].values}
        blks = pdf["_blk"].to_numpy()
        ends = pdf["_end"].to_numpy()
        for o, decay, start in specs:
            anchors, positions = [], []
            state = None
            for blk, end, loc_end, seed in zip(blks, ends, pdf[f"_locend_{o}"], pdf[f"_seed_{o}"]):
                s = int(blk) * block + 1
                if end < start or pd.isna(seed):
                    anchors.append(None)
                    positions.append(None)
                    continue
                if s <= start:
                    anchor, pos = float(seed), start
                else:
                    anchor, pos = state, s - 1
                anchors.append(anchor)
                positions.append(pos)
                state = anchor * decay ** (int(end) - pos) + float(loc_end)
            out[f"_anchor_{o}"] = anchors
            out[f"_pos_{o}"] = pd.array(positions, dtype="Int64")
        return pd.DataFrame(out)

    return carry


def linear_scan(rows: DataFrame, specs, seeds: DataFrame, block: int = BLOCK) -> DataFrame:
    """Solve linear recurrences ``y_t = decay * y_(t-1) + u_t`` for ``t > start``
    with ``y_start = seed``, several at once.

    ``specs`` is a list of ``(out, u, decay, start)``; ``seeds`` has one
    ``_seed_<out>`` column per recurrence and one row per series (series
    without a seed get nulls).  ``rows`` are indexed, halo-free rows.  Adds
    one column ``out`` per recurrence, null for ``t < start``.
    """
    w = Window.partitionBy(*SERIES, "_blk").orderBy("_t").rowsBetween(Window.unboundedPreceding,
                                                                     Window.currentRow)
    x = rows
    for o, u, decay, start in specs:
        b = float(decay)
        u_eff = F.when(F.col("_t") > F.lit(start), u).otherwise(F.lit(0.0))
        if b == 0:  # nothing is carried over
            x = x.withColumn(f"_loc_{o}", u_eff)
            continue
        scaled = u_eff * F.pow(F.lit(b), -F.col("_tau").cast("double"))
        x = x.withColumn(f"_loc_{o}", F.pow(F.lit(b), F.col("_tau").cast("double")) * F.sum(scaled).over(w))
    summary = x.groupBy(*SERIES, "_blk").agg(
        F.max("_t").alias("_end"),
        *[F.max_by(f"_loc_{o}", "_t").alias(f"_locend_{o}") for o, _, _, _ in specs])
    summary = summary.join(seeds, SERIES, "left")
    plain = [(o, float(d), int(s)) for o, _, d, s in specs]
    anchors = summary.groupBy(*SERIES).applyInPandas(_carry_fn(plain, block),
                                                     _carry_schema([o for o, _, _, _ in specs]))
    x = x.join(anchors, [*SERIES, "_blk"], "left")
    for o, _, decay, start in specs:
        y = (F.col(f"_anchor_{o}") * F.pow(F.lit(float(decay)), (F.col("_t") - F.col(f"_pos_{o}")).cast("double"))
             + F.col(f"_loc_{o}"))
        x = x.withColumn(o, F.when(F.col("_t") >= F.lit(start), y)).drop(f"_loc_{o}", f"_anchor_{o}", f"_pos_{o}")
    return x


def bollinger(candles: DataFrame, n: int = 20, k: float = 2.0) -> DataFrame:
    """Mean of the last ``n`` closes +/- ``k`` population standard deviations.

    Null for the first ``n - 1`` candles of a series.
    """
    x = with_halo(index_series(candles.select(*SERIES, "window_start", "close")), n - 1)
    w = Window.partitionBy(*SERIES, "_blk").orderBy("_t").rowsBetween(-(n - 1), 0)
    mid = F.avg("close").over(w)
    sd = F.stddev_pop("close").over(w)
    full = F.col("_t") >= F.lit(n)
    x = (x.withColumn("_mid", mid).withColumn("_sd", sd).where(~F.col("_halo")))
    return x.select(
        *SERIES, "window_start", "close",
        F.when(full, F.col("_mid")).alias("mid"),
        F.when(full, F.col("_mid") + F.lit(k) * F.col("_sd")).alias("upper"),
        F.when(full, F.col("_mid") - F.lit(k) * F.col("_sd")).alias("lower"),
    )


def macd(candles: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9) -> DataFrame:
    """MACD: fast EMA minus slow EMA of close, its signal EMA and the histogram.

    Each EMA uses weight ``a = 2 / (n + 1)`` and is seeded with the first
    value; the two close EMAs are solved in one scan, the signal in a second.
    """
    af, aslow, ag = 2.0 / (fast + 1), 2.0 / (slow + 1), 2.0 / (signal + 1)
    block = block_for(1.0 - af, 1.0 - aslow, 1.0 - ag)
    x = cut_lineage(index_series(candles.select(*SERIES, "window_start", "close"), block=block))
    first = x.where(F.col("_t") == 1).select(
        *SERIES, F.col("close").alias("_seed_ema_fast"), F.col("close").alias("_seed_ema_slow"))
    x = linear_scan(x, [("ema_fast", F.lit(af) * F.col("close"), 1.0 - af, 1),
                        ("ema_slow", F.lit(aslow) * F.col("close"), 1.0 - aslow, 1)], first, block)
    x = cut_lineage(x.withColumn("macd", F.col("ema_fast") - F.col("ema_slow")))
    # The first MACD value is fast_1 - slow_1 = 0, the signal's seed.
    zero = first.select(*SERIES, F.lit(0.0).alias("_seed_signal"))
    x = linear_scan(x, [("signal", F.lit(ag) * F.col("macd"), 1.0 - ag, 1)], zero, block)
    return x.select(*SERIES, "window_start", "close", "ema_fast", "ema_slow", "macd", "signal",
                    (F.col("macd") - F.col("signal")).alias("hist"))


def rsi(candles: DataFrame, n: int = 14) -> DataFrame:
    """Wilder's relative strength index.

    Gains and losses of close-to-close changes are averaged over the first
    ``n`` changes, then smoothed by ``1/n``; ``100 * G / (G + L)``, 50 when
    both are zero, null for the first ``n`` candles.
    """
    decay = (n - 1) / n
    block = block_for(decay)
    x = with_halo(index_series(candles.select(*SERIES, "window_start", "close"), block=block), 1, block)
    w = Window.partitionBy(*SERIES, "_blk").orderBy("_t")
    x = x.withColumn("_chg", F.col("close") - F.lag("close").over(w)).where(~F.col("_halo")).drop("_halo")
    x = (x.withColumn("_gain", F.greatest(F.col("_chg"), F.lit(0.0)))
         .withColumn("_loss", F.greatest(-F.col("_chg"), F.lit(0.0))))
    x = cut_lineage(x)
    m = n + 1
    seeds = x.where((F.col("_t") >= 2) & (F.col("_t") <= m)).groupBy(*SERIES).agg(
        (F.sum("_gain") / F.lit(n)).alias("_seed__G"), (F.sum("_loss") / F.lit(n)).alias("_seed__L"),
        F.count(F.lit(1)).alias("_c"))
    seeds = seeds.where(F.col("_c") == n).drop("_c")
    x = linear_scan(x, [("_G", F.col("_gain") / F.lit(n), decay, m),
                        ("_L", F.col("_loss") / F.lit(n), decay, m)], seeds, block)
    tot = F.col("_G") + F.col("_L")
    r = F.when(tot == 0, F.lit(50.0)).otherwise(F.lit(100.0) * F.col("_G") / tot)
    return x.select(*SERIES, "window_start", "close", F.when(F.col("_G").isNotNull(), r).alias("rsi"))
