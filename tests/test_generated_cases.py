"""Rules of decoding, candles and messages on rows generated at random, each compared with the rule in plain Python."""

import json
import random
import string

import pytest

from test_examples import candles_by_key, log_df
from wickline.operators import candles as C
from wickline.operators import decode as D
from wickline.operators import store as S
from wickline.sources.logs import select_topics


@pytest.fixture
def rng():
    return random.Random(11)


def symbol(rng):
    return "".join(rng.choices(string.ascii_uppercase, k=rng.randint(1, 9)))


def price(rng):
    return round(rng.uniform(0, 900), rng.randint(0, 6))


def trades(rng, n, name, first, last):
    """Made-up trade messages of one symbol between two event times."""
    return [{"s": name, "p": str(price(rng)), "q": str(price(rng)), "E": rng.randrange(first, last)} for _ in range(n)]


def test_each_trade_keeps_its_values_whatever_else_it_carries(spark, rng):
    sent = [trades(rng, 1, symbol(rng), 0, 10**12)[0] for _ in range(40)]
    extra = [{rng.choice("abcdefgh") * 2: rng.choice([None, 1, "x", [1, {"E": 2}], {"p": "7"}]) for _ in range(rng.randint(0, 4))} for _ in sent]
    log = log_df(spark, [("trades." + t["s"], 0, i, i, {**x, **t}) for i, (t, x) in enumerate(zip(sent, extra))])
    got = {r.offset: (r.symbol, r.price, r.size, r.event_ts) for r in D.valid_trades(log).collect()}
    assert got == {i: (t["s"], float(t["p"]), float(t["q"]), t["E"]) for i, t in enumerate(sent)}


def test_a_trade_without_one_of_its_members_is_rejected_and_can_stop_the_job(spark, rng):
    whole = trades(rng, 1, "Q", 0, 99)[0]
    log = log_df(spark, [("trades.Q", 0, i, i, {k: v for k, v in whole.items() if k != gone}) for i, gone in enumerate(whole)])
    assert [r.reason for r in D.trade_rejects(log).collect()] == ["missing_field"] * len(whole)
    with pytest.raises(Exception, match="missing_field"):
        D.fail_on_bad_trade(log).collect()


def test_only_topics_that_begin_with_the_prefix_are_selected(spark, rng):
    prefix = "trades."
    names = {prefix + symbol(rng) for _ in range(5)} | {rng.choice([prefix.upper(), prefix[:-1], " " + prefix, "x" + prefix, prefix[1:]]) + symbol(rng) for _ in range(20)}
    log = log_df(spark, [(name, 0, i, i, "-") for i, name in enumerate(sorted(names))])
    assert {r.topic for r in select_topics(log, prefix).collect()} == {n for n in names if n[: len(prefix)] == prefix}


def test_a_candle_sums_up_its_window_and_partial_ones_merge_to_it(spark, rng):
    minute = 60_000 * rng.randrange(1000)
    sent = trades(rng, 50, "Q", minute, minute + 60_000)
    decoded = D.valid_trades(log_df(spark, [("trades.Q", 0, i, i, t) for i, t in enumerate(sent)]))
    prices = [float(t["p"]) for t in sent]
    want = {("Q", "1m", minute): (minute + 60_000, prices[0], max(prices), min(prices), prices[-1], pytest.approx(sum(float(t["q"]) for t in sent)))}
    assert candles_by_key(C.ohlcv(decoded, ["1m"])) == want
    seconds = C.candle_partials(decoded, ["1s"])
    assert seconds.count() > 1
    merged = C.merge_partials(seconds.selectExpr("* except (interval, length_ms, window_start)", "'1m' interval", "60000L length_ms", f"{minute}L window_start"))
    assert candles_by_key(C.finish_candles(merged)) == want
    assert C.ohlcv(decoded.limit(0)).count() == 0


def candle_messages(rng, n, interval, length):
    out = []
    for k in range(n):
        values = sorted(price(rng) + 0.5 for _ in range(4))
        out.append({"symbol": "Q-" + symbol(rng)[:1], "interval": interval, "window_start": k * length, "window_end": (k + 1) * length,
                    "open": values[1], "high": values[3], "low": values[0], "close": values[2], "volume": price(rng) + 0.25})
    return out


def test_history_keeps_the_newest_messages_of_each_series(spark, rng):
    sent = candle_messages(rng, 60, "1m", 60_000)
    rng.shuffle(sent)
    decoded = D.valid_candles(log_df(spark, [("candles.1m", 0, i, i, m) for i, m in enumerate(sent)]), keep_text=True)
    series = {}
    for m in sent:
        series.setdefault(m["symbol"], []).append(m["window_start"])
    got = {}
    for r in S.candle_history(decoded, size=3).collect():
        got.setdefault(r.symbol, []).append(r.window_start)
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v)[-3:] for k, v in series.items()}


def test_encoded_candles_read_back_as_they_were(spark, rng):
    sent = candle_messages(rng, 20, "15m", 900_000)
    decoded = D.valid_candles(log_df(spark, [("candles.15m", 0, i, i, m) for i, m in enumerate(sent)]))
    encoded = {r.offset: json.loads(r.json) for r in S.encode_candles(decoded).collect()}
    assert {i: list(m.items()) for i, m in encoded.items()} == {i: list(m.items()) for i, m in enumerate(sent)}
    published = [(r.topic, bytes(r.key).decode(), json.loads(bytes(r.value))) for r in S.as_candle_messages(decoded).collect()]
    by_start = lambda x: x[2]["window_start"]
    assert sorted(published, key=by_start) == [("candles.15m", m["symbol"], m) for m in sent]
