"""The written ledger holds each (event_date, source) slice once, whatever reruns happen."""

from __future__ import annotations

from pyspark.sql import functions as F

from pelikan.plans import revenue
from pelikan.session import tables_dir


def _slices(spark, path):
    led = revenue.read_ledger(spark, path)
    return {
        (r["load_date"], r["event_date"], r["source"]): r["n"]
        for r in led.groupBy("load_date", "event_date", "source").agg(F.count(F.lit(1)).alias("n")).collect()
    }


def test_reruns_leave_one_copy(spark, small):
    spark.conf.set("pelikan.tables.dir", f"{spark.sparkContext.getCheckpointDir() or '/tmp'}/ledger-reruns")
    try:
        path = f"{tables_dir(spark, small)}/ledger-under-test"
        revenue.write_daily_ledger(spark, small, "2024-06-05", path)
        first = _slices(spark, path)
        revenue.write_daily_ledger(spark, small, "2024-06-06", path)
        revenue.write_daily_ledger(spark, small, "2024-06-05", path)
        after = _slices(spark, path)
        assert {k: v for k, v in after.items() if k[1] == "2024-06-03"} == first
        assert all(k[0] == "2024-06-05" for k in after if k[1] == "2024-06-03")
        assert any(k[1] == "2024-06-04" for k in after)
        # the slices equal what the sources return for that day
        direct = revenue.revenue_charging_job(spark, small, "2024-06-05").count()
        assert first[("2024-06-05", "2024-06-03", "CHG")] == direct
    finally:
        spark.conf.unset("pelikan.tables.dir")
