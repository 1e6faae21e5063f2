"""Indicators of short lengths over series that span several blocks."""

import math

import pytest

from wickline.operators import indicators as I

COUNT = 1100
CLOSES = [100 + 10 * math.sin(i / 7) + i % 5 for i in range(COUNT)]


@pytest.fixture(scope="module")
def candles(spark):
    return spark.createDataFrame([("AAA", "1s", i * 1000, c) for i, c in enumerate(CLOSES)],
                                 "symbol string, interval string, window_start long, close double")


def ema(values, n):
    out = values[:1]
    for v in values[1:]:
        out.append(out[-1] + 2 / (n + 1) * (v - out[-1]))
    return out


@pytest.mark.parametrize("lengths", [(3, 10, 16), (1, 2, 1)])
def test_macd_equals_a_sequential_calculation(candles, lengths):
    fast, slow, signal = lengths
    line = [a - b for a, b in zip(ema(CLOSES, fast), ema(CLOSES, slow))]
    rows = I.macd(candles, fast, slow, signal).orderBy("window_start").collect()
    assert [r.macd for r in rows] == pytest.approx(line, rel=1e-9, abs=1e-9)
    assert [r.signal for r in rows] == pytest.approx(ema(line, signal), rel=1e-9, abs=1e-9)


@pytest.mark.parametrize("n", [1, 2])
def test_rsi_equals_a_sequential_calculation(candles, n):
    changes = [b - a for a, b in zip(CLOSES, CLOSES[1:])]
    gain, loss = (sum(max(s * c, 0) for c in changes[:n]) / n for s in (1, -1))
    expected = [100 * gain / (gain + loss)]
    for c in changes[n:]:
        gain, loss = ((x * (n - 1) + max(s * c, 0)) / n for x, s in ((gain, 1), (loss, -1)))
        expected.append(100 * gain / (gain + loss))
    rows = I.rsi(candles, n).orderBy("window_start").collect()
    assert [r.rsi for r in rows[:n]] == [None] * n
    assert [r.rsi for r in rows[n:]] == pytest.approx(expected, rel=1e-9)
