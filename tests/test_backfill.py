"""A backfill that stops goes on with the first unfinished month and gives the figures of single months."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pelikan.functions.calendar import month_label_of
from pelikan.plans import runs


def test_stopped_backfill_goes_on(spark, small, tmp_path, monkeypatch):
    months, written, write = [], [], runs.write_tourism_facts

    def stops_at_the_second(spark, tables, trips, month, name):
        months.append(month)
        if len(months) == 2:
            raise RuntimeError("stopped")
        written.append(month)
        return write(spark, tables, trips, month, name)

    monkeypatch.setattr(runs, "write_tourism_facts", stops_at_the_second)
    spark.conf.set("pelikan.tables.dir", str(tmp_path))
    try:
        with pytest.raises(RuntimeError, match="stopped"):
            runs.mobility_backfill_job(spark, small, "2024-04", "2024-05")
        found = {r["month"]: r for r in runs.mobility_backfill_job(spark, small, "2024-04", "2024-05").collect()}
        assert written == ["2024-04", "2024-05"] and months == ["2024-04", "2024-05", "2024-05"]
        facts = runs.monthly_mobility_run_job(spark, small, "2024-05").where(F.col("event_month") == month_label_of("2024-05")).collect()
    finally:
        spark.conf.unset("pelikan.tables.dir")
    assert set(found) == {"2024-04", "2024-05"}
    may = found["2024-05"]
    assert may["visit_rows"] == len(facts) > 0
    assert may["visits"] == len({(r["msisdn"], r["move_trip"], r["move_visit"]) for r in facts})
    assert may["visit_trips"] == len({(r["msisdn"], r["move_trip"]) for r in facts}) <= may["trips"] <= may["trip_rows"]
    assert may["visit_subscribers"] == len({r["msisdn"] for r in facts}) <= may["trip_subscribers"]
