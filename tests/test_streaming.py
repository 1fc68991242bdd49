"""Streams stopped and restarted between file arrivals give the batch result, with no row
lost or counted twice."""

from __future__ import annotations

import os
from decimal import Decimal

from pelikan.streaming.charging import daily_region_totals, run_charging_totals
from pelikan.streaming.feedback import run_feedback_cleaning

CHARGING = "event_date string, pre_post_flag tinyint, region_sales string, rev_per_usage decimal(38,15), call_duration int"


def _run_in_two_arrivals(spark, tmp_path, schema, first, second, run):
    src = str(tmp_path / "src")
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(os.path.join(src, "part=1"))
    stream = spark.readStream.schema(spark.createDataFrame([], schema).schema).option("recursiveFileLookup", "true")
    run(stream.parquet(src))
    # second arrival, late rows for an older day included; the stream resumes from its checkpoint
    spark.createDataFrame(second, schema).coalesce(1).write.parquet(os.path.join(src, "part=2"))
    run(stream.parquet(src))


def test_charging_totals_survive_restart(spark, tmp_path):
    first = [
        ("2024-06-01", 1, "East", Decimal("1.5"), 10),
        ("2024-06-01", 1, None, Decimal("2"), 1),
        ("2024-06-01", 2, "East", Decimal("100"), 1),
    ]
    second = [
        ("2024-06-01", 1, "East", Decimal("1.5"), 10),  # a repeated row counts again
        ("2024-06-02", 1, "", None, 3),
        ("2024-06-01", 1, "UNKNOWN", Decimal("0.25"), None),
    ]
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    _run_in_two_arrivals(spark, tmp_path, CHARGING, first, second, lambda s: run_charging_totals(spark, s, sink, ckpt))
    got = sorted(tuple(r) for r in spark.read.parquet(sink).collect())
    want = sorted(tuple(r) for r in daily_region_totals(spark.createDataFrame(first + second, CHARGING)).collect())
    assert got == want
    assert ("2024-06-01", "UNKNOWN", Decimal("2.250000000000000"), 1, 2) in got


FEEDBACK = "feedback_id string, kind string, channel string, text string, event_date string"


def test_feedback_ids_pass_once_across_restarts(spark, tmp_path):
    # made-up feedback rows for the test
    first = [("a", "kip", None, "sinyal hilang", "2024-06-01"), ("b", "review", None, "bagus", "2024-06-01")]
    second = [("a", "kip", None, "sinyal hilang", "2024-06-01"), ("c", "kip", None, "123", "2024-06-02"),
              ("d", "kip", None, "lambat", "2024-06-02"), ("d", "kip", None, "lambat", "2024-06-02")]
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    _run_in_two_arrivals(spark, tmp_path, FEEDBACK, first, second, lambda s: run_feedback_cleaning(s, sink, ckpt))
    ids = sorted(r["feedback_id"] for r in spark.read.parquet(sink).collect())
    assert ids == ["a", "b", "d"]
