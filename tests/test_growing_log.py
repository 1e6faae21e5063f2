"""Jobs see records that other processes add between two runs of one session."""

import shutil

from conftest import data_dir

from pyspark.sql import functions as F

from wickline.functions import json as J
from wickline.plans import store_jobs


def test_retention_sees_files_added_outside_spark(spark, tmp_path):
    base = data_dir("sf0.001")
    folder = tmp_path / "candle_log.parquet"
    spark.read.parquet(f"{base}/candle_log.parquet").limit(0).coalesce(1).write.parquet(str(folder))
    assert store_jobs.apply_retention(spark, str(tmp_path)).count() == 0
    shutil.copy(f"{base}/candle_log.parquet", folder / "more.parquet")
    assert store_jobs.apply_retention(spark, str(tmp_path)).count() == store_jobs.apply_retention(spark, base).count() > 0


def test_only_one_strict_json_object_is_accepted(spark):
    # Made-up messages.
    cases = [('{"s":"A"}', True), (' {"s":"A"}\n', True), ("{'s':'A'}", False), ('{"s":"A"} {"s":"B"}', False),
             ('{"s":"A"},{"s":"B"}', False), ('{"s":"A"} junk }', False), ('{"s":"} x"}', True), ('{"s":{"t":1},"u":2}', True)]
    df = spark.createDataFrame(cases, "value string, fine boolean")
    parsed = F.from_json("value", f"s variant, {J.CORRUPT} string", J.json_options())
    rows = df.select("value", "fine", J.is_json_object_text(F.col("value"), parsed[J.CORRUPT]).alias("got")).collect()
    assert [r.value for r in rows if r.got != r.fine] == []


def test_digits_end_with_the_text(spark):
    row = spark.createDataFrame([("5\n", "5")], "a string, b string").select(F.col("a").rlike(J.DIGIT_STRING), F.col("b").rlike(J.DIGIT_STRING),
                                                                            F.col("a").rlike(J.DECIMAL_STRING), F.col("b").rlike(J.DECIMAL_STRING)).first()
    assert tuple(row) == (False, True, False, True)
