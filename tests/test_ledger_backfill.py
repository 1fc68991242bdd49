"""Days of a ledger backfill are written side by side; finished ones are not redone after a stop."""

from __future__ import annotations

import threading

import pytest

from pelikan.plans import revenue


def test_days_overlap_and_finished_ones_stay(spark, small, tmp_path, monkeypatch):
    together, begun = threading.Barrier(2, timeout=60), []

    def write(spark, tables, day, path):
        begun.append(day)
        if len(begun) <= 2:
            together.wait()  # passes only if another day is being written
            if day == "2024-06-04":
                raise RuntimeError("stopped")

    monkeypatch.setattr(revenue, "write_daily_ledger", write)
    spark.conf.set("pelikan.tables.dir", str(tmp_path))
    try:
        with pytest.raises(RuntimeError, match="stopped"):
            revenue.revenue_backfill_job(spark, small, "2024-06-03", "2024-06-04")
        assert sorted(begun) == ["2024-06-03", "2024-06-04"]
        revenue.revenue_backfill_job(spark, small, "2024-06-03", "2024-06-04")
        assert begun[2:] == ["2024-06-04"]
    finally:
        spark.conf.unset("pelikan.tables.dir")
