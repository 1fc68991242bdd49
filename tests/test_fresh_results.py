"""Written tables never answer for other parameters, other input or another caller's model."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pelikan.plans import runs
from pelikan.sources.writers import ResumableRun, input_state


@pytest.fixture
def folders(spark, tmp_path):
    """Sets the folder of written tables for a call, and puts the setting back."""
    before = spark.conf.get("pelikan.tables.dir", None)

    def use(name: str) -> None:
        spark.conf.set("pelikan.tables.dir", str(tmp_path / name))

    yield use
    spark.conf.unset("pelikan.tables.dir") if before is None else spark.conf.set("pelikan.tables.dir", before)


def _rows(df):
    return sorted(map(str, df.collect()))


def test_other_end_and_new_pings_give_what_a_fresh_folder_gives(spark, small, tmp_path, folders):
    tables = tmp_path / "tables"
    pings = spark.read.parquet(f"{small}/pings.parquet")
    for name in ("resident_stays", "cell_map"):
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(str(tables / f"{name}.parquet"))
    early = F.pmod(F.xxhash64("hash_msisdn", "datetime"), F.lit(3)) > 0
    pings.where(early).write.parquet(str(tables / "pings.parquet"))
    folders("used")
    assert runs.mobility_trips_job(spark, str(tables), end="2024-06-10").count()
    few_anchors = _rows(runs.monthly_home_work_job(spark, str(tables)))
    pings.where(~early).write.mode("append").parquet(str(tables / "pings.parquet"))
    trips = _rows(runs.mobility_trips_job(spark, str(tables), end="2024-06-30"))
    anchors = _rows(runs.monthly_home_work_job(spark, str(tables)))
    folders("fresh")
    assert trips == _rows(runs.mobility_trips_job(spark, str(tables), end="2024-06-30"))
    assert anchors == _rows(runs.monthly_home_work_job(spark, str(tables)))
    assert few_anchors != anchors


def test_only_a_stopped_run_is_gone_on_with(spark, tmp_path):
    path = str(tmp_path / "table")
    run = ResumableRun(spark, path, "june", "input 1")
    run.finish("day 1")
    assert ResumableRun(spark, path, "june", "input 1").done("day 1")
    assert not ResumableRun(spark, path, "june", "input 2").done("day 1")
    again = ResumableRun(spark, path, "june", "input 2")
    again.finish("day 1")
    again.end()
    assert not ResumableRun(spark, path, "june", "input 2").done("day 1")


def test_input_state_follows_files(spark, tmp_path):
    path = str(tmp_path / "t.parquet")
    spark.range(3).write.parquet(path)
    before = input_state(spark.read.parquet(path))
    assert before == input_state(spark.read.parquet(path))
    spark.range(3).write.mode("append").parquet(path)
    assert before != input_state(spark.read.parquet(path))
