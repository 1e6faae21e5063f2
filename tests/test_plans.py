"""Physical plans: pushed filters, pruned columns, hash aggregation, bounded
top-N, and no Python evaluation on the trade path."""

import datetime as dt
import re

import pytest
from conftest import data_dir
from wickline.operators import lateness as L
from wickline.operators.candles import candle_partials
from wickline.plans import pipeline_jobs, store_jobs, trade_jobs
from wickline.session import cut_lineage
from wickline.sources.logs import LOG_SCHEMA
from wickline.streaming.latest import STATE_COLUMNS, merge_newest


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def small_tables(spark, tmp_path):
    """A folder with one made-up candle message, trade and chart view, small enough for any broadcast."""
    at = dt.datetime(2030, 1, 1)
    candle = b'{"symbol":"AAA","interval":"1s","window_start":0,"window_end":1000,"open":1,"high":1,"low":1,"close":1,"volume":1}'
    trade = b'{"s":"AAA","p":"1.5","q":"2","E":1000}'
    for name, topic, value in (("candle_log", "candles.1s", candle), ("trade_log", "trades.aaa", trade)):
        spark.createDataFrame([(topic, 0, 1, None, value, at, 0)], LOG_SCHEMA).write.parquet(str(tmp_path / f"{name}.parquet"))
    spark.createDataFrame([(1, at, None, "AAA", "1s", [0])], "view_id bigint, opened_at timestamp, closed_at timestamp, symbol string, interval string, hover_seconds array<bigint>").write.parquet(str(tmp_path / "chart_views.parquet"))
    return str(tmp_path)


def test_trade_scan_pushes_the_topic_filter_and_prunes_columns(spark):
    p = plan(trade_jobs.trades(spark, data_dir("sf0.001")))
    assert "StringStartsWith(topic,trades.)" in p
    scan = [line for line in p.splitlines() if "FileScan parquet" in line][0]
    assert "timestampType" not in scan and "key:" not in scan


def test_candle_path_is_hash_aggregated_without_python(spark):
    p = plan(trade_jobs.backfill_candles(spark, data_dir("sf0.001")))
    assert "HashAggregate" in p
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p and "FlatMapGroupsInPandas" not in p
    # Copies are removed by a hash aggregate on the row, not a sort.
    first_agg = [line for line in p.splitlines() if "Aggregate" in line][-1]
    assert "HashAggregate" in first_agg


@pytest.mark.parametrize("job", [trade_jobs.candles_event_time_order, trade_jobs.backfill_candles])
def test_candles_of_all_intervals_need_one_shuffle_in_small_parts(spark, small_tables, job):
    dealt = re.findall(r"Exchange hashpartitioning\((.*)\), REPARTITION_BY_NUM", plan(job(spark, small_tables)))
    assert len(dealt) == 1 and "ENSURE_REQUIREMENTS" not in plan(job(spark, small_tables))
    assert int(dealt[0].split(", ")[-1]) >= spark.sparkContext.defaultParallelism


def test_replayed_trades_are_shuffled_before_they_are_repeated_for_intervals(spark, small_tables):
    p = plan(trade_jobs.replay_candles(spark, small_tables))
    assert not re.search(r"hashpartitioning\(symbol#\d+, interval", p)


def test_snapshots_replay_the_log_once(spark, small_tables):
    requests = "request_id bigint, requested_at timestamp, symbols array<string>, count int"
    spark.createDataFrame([(1, dt.datetime(2030, 1, 1), ["AAA"], None)], requests).write.parquet(f"{small_tables}/snapshot_requests.parquet")
    assert "event_ts" not in plan(pipeline_jobs.trades_to_snapshot(spark, small_tables))


def test_late_trades_are_found_without_a_window_over_the_whole_log(spark):
    p = plan(trade_jobs.late_trade_counts(spark, data_dir("sf0.001")))
    windows = [line for line in p.splitlines() if "Window [" in line]
    # Each window is over parts of an interval, or over one row for each part.
    assert len(windows) == 2
    assert all("_block" in line for line in windows)
    assert "SinglePartition" not in p


def test_store_reads_only_the_log_columns_it_needs(spark):
    p = plan(store_jobs.keep_first_write(spark, data_dir("sf0.001")))
    scan = [line for line in p.splitlines() if "FileScan parquet" in line][0]
    assert "StringStartsWith(topic,candles.)" in scan
    assert "timestampType" not in scan


def test_newest_candles_are_found_without_a_join(spark, small_tables):
    parts = candle_partials(trade_jobs.trades(spark, small_tables)).select(*STATE_COLUMNS)
    assert "Join" not in plan(merge_newest(parts, parts))


def test_trades_are_looked_up_once_for_all_intervals(spark, small_tables):
    above_the_joins = plan(L.mark_late(trade_jobs.trades(spark, small_tables))).split("Join")[0]
    assert "Generate inline" in above_the_joins


def test_corrected_candles_come_from_one_pass_over_the_trades(spark, small_tables):
    trades = cut_lineage(trade_jobs.trades(spark, small_tables))
    p = plan(L.corrected_candles(trades, thr=cut_lineage(L.thresholds(trades))))
    # The thresholds are joined to units of time, and these to the trades.
    assert p.count("Join") == 2


def test_logs_are_read_and_shuffled_in_small_parts(spark, small_tables):
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes")
    for name in names:
        spark.conf.set(name, "64m")
    trade_jobs.trades(spark, small_tables)
    assert [spark.conf.get(name) for name in names] == ["16m", "16m"]
