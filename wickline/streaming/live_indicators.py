"""Bollinger bands, MACD and RSI of every candle series, kept current while candles arrive.

The averages behind MACD and RSI depend on all earlier candles of a series.  So
the state of a series is cut into blocks of time, and each block remembers the
averages as they stood at its beginning.  A new candle costs the work of the
last block.  One that is published late changes all rows behind it: work starts
again at its own block and not at the beginning of the series.

The output is a log of rows; of each candle the row with the highest
``revision`` counts (``current_rows``).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from wickline.functions.intervals import STANDARD_INTERVALS, interval_ms
from wickline.streaming.live_views import STATE_STORE

#: Windows in a block of state.
BLOCK = 512
BAND, DEVIATIONS = 20, 2.0
FAST, SLOW, SIGNAL = 12, 26, 9
STRENGTH = 14

VALUES = ["mid", "upper", "lower", "macd", "signal", "hist", "rsi"]
ROWS = "symbol string, interval string, window_start bigint, close double, " + ", ".join(f"{c} double" for c in VALUES) + ", revision bigint"


class Averages(NamedTuple):
    """What the next candle of a series needs to know of all earlier ones."""

    count: float = 0.0
    fast: float = 0.0
    slow: float = 0.0
    signal: float = 0.0
    gain: float = 0.0
    loss: float = 0.0
    closes: tuple = ()

    def add(self, close: float) -> tuple[Averages, list[float | None]]:
        """The averages with one more candle, and its indicators in the order of ``VALUES``."""
        n = self.count + 1
        ema = lambda old, new, length: old + 2 * (new - old) / (length + 1)
        fast, slow = (ema(self.fast, close, FAST), ema(self.slow, close, SLOW)) if self.count else (close, close)
        signal = ema(self.signal, fast - slow, SIGNAL) if self.count else fast - slow
        change = close - self.closes[-1] if self.count else 0.0
        up, down = max(change, 0.0), max(-change, 0.0)
        if n <= STRENGTH + 1:  # the first changes are averaged plainly
            gain, loss = self.gain + up / STRENGTH, self.loss + down / STRENGTH
        else:
            gain, loss = (((STRENGTH - 1) * old + new) / STRENGTH for old, new in ((self.gain, up), (self.loss, down)))
        closes = (*self.closes[-(BAND - 1):], close)
        mid = width = rsi = None
        if n >= BAND:
            mid, width = float(np.mean(closes)), DEVIATIONS * float(np.std(closes))
        if n > STRENGTH:
            rsi = 100 * gain / (gain + loss) if gain + loss else 50.0
        return (Averages(n, fast, slow, signal, gain, loss, closes),
                [mid, None if mid is None else mid + width, None if mid is None else mid - width, fast - slow, signal, fast - slow - signal, rsi])


class IndicatorTracker(StatefulProcessor):
    """Keeps the candles of a series in blocks, and works out its indicators from the first block that changed."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.series = handle.getValueState("series", "blocks array<bigint>, revision bigint")
        self.blocks = handle.getMapState("blocks", "block bigint", "windows array<bigint>, closes array<double>, us array<bigint>, topics array<string>, "
                                         "offsets array<bigint>, before array<double>")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        span = BLOCK * interval_ms(key[1])
        known, revision = self.series.get() if self.series.exists() else ([], 0)
        changed = self._insert(pd.concat(list(rows), ignore_index=True), span)
        if not changed:
            return
        known, revision = sorted({*known, *changed}), revision + 1
        begin = known.index(min(changed))
        state = self._state_after(known[begin - 1]) if begin else Averages()
        since, out = min(changed.values()), []
        for block in known[begin:]:
            windows, closes, *position, _ = self.blocks.getValue((block,))
            self.blocks.updateValue((block,), (windows, closes, *position, [*state[:6], *state.closes]))
            for window, close in zip(windows, closes, strict=True):
                state, values = state.add(close)
                if window >= since:
                    out.append((*key, window, close, *values, revision))
        self.series.update((known, revision))
        yield pd.DataFrame(out, columns=["symbol", "interval", "window_start", "close", *VALUES, "revision"]).astype({c: "float64" for c in VALUES})

    def _insert(self, new: pd.DataFrame, span: int) -> dict[int, int]:
        """Put candles into their blocks, of each window the first published; the first changed window by block."""
        changed = {}
        for block, part in new.groupby(new["window_start"] // span):
            block = int(block)
            old = self.blocks.getValue((block,)) if self.blocks.containsKey((block,)) else None
            candles = {w: c for w, *c in zip(*old[:5], strict=True)} if old else {}
            before = old[5] if old else []
            touched = []
            for window, close, us, topic, offset in part[["window_start", "close", "us", "topic", "offset"]].itertuples(index=False):
                if window not in candles or (us, topic, offset) < tuple(candles[window][1:]):
                    if window not in candles or candles[window][0] != close:
                        touched.append(int(window))
                    candles[window] = [float(close), int(us), topic, int(offset)]
            if touched:
                changed[block] = min(touched)
            ordered = sorted(candles.items())
            self.blocks.updateValue((block,), ([int(w) for w, _ in ordered], *([c[k] for _, c in ordered] for k in range(4)), before))
        return changed

    def _state_after(self, block: int) -> Averages:
        _, closes, *_, before = self.blocks.getValue((block,))
        state = Averages(*before[:6], tuple(before[6:]))
        for close in closes:
            state, _ = state.add(close)
        return state

    def close(self) -> None:
        pass


def follow_indicators(messages: DataFrame) -> DataFrame:
    """Indicator rows for a stream of decoded candle records, with the rows that late candles change."""
    candles = messages.where(F.col("interval").isin(*STANDARD_INTERVALS)).select(
        "symbol", "interval", "window_start", "close", F.unix_micros("timestamp").alias("us"), "topic", "offset")
    return candles.groupBy("symbol", "interval").transformWithStateInPandas(IndicatorTracker(), ROWS, "append", "None")


def current_rows(rows: DataFrame) -> DataFrame:
    """The newest revision of every candle's indicators."""
    values = F.struct("close", *VALUES)
    newest = rows.groupBy("symbol", "interval", "window_start").agg(F.max_by(values, "revision").alias("_v"))
    return newest.select("symbol", "interval", "window_start", "_v.*")


def start_indicators(messages: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append indicator rows to the files in ``sink`` while candles arrive."""
    messages.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    writer = follow_indicators(messages).writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).format("parquet").start(sink)
