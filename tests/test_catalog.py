"""Slices of a catalog table: appended, loaded again in any order, shrunk, and found by a new catalog."""

from __future__ import annotations

import datetime as dt

import pytest

from pelikan.plans.ping_table import ingest_pings_job
from pelikan.sources.catalog import recent_partitions

# made-up fixes: one arrives a day late, one row is there twice, one has no place
ROWS = [(1, "2024-01-01", 1, "6.1"), (1, "2024-01-02", 1, "6.2"), (2, "2024-01-02", 2, None), (2, "2024-01-02", 2, None), (3, "2024-01-03", 3, "6.3")]


@pytest.fixture
def tables(spark, tmp_path):
    spark.conf.set("pelikan.tables.dir", str(tmp_path / "written"))
    write(spark, tmp_path, ROWS)
    yield tmp_path
    for table in spark.catalog.listTables():
        if table.name.startswith("pings_tables_"):
            spark.sql(f"DROP TABLE {table.name}")
    spark.conf.unset("pelikan.tables.dir")


def write(spark, folder, rows):
    pings = [(i, day, dt.datetime(2024, 1, d, 12), lat) for i, day, d, lat in rows]
    spark.createDataFrame(pings, "hash_msisdn long, calling_date string, datetime timestamp_ntz, latitude string").write.mode("overwrite").parquet(f"{folder}/tables/pings.parquet")


def load(spark, folder, *days):
    return sorted(tuple(r) for r in ingest_pings_job(spark, f"{folder}/tables", *days).collect())


def test_parts_in_any_order_and_again(spark, tables):
    files = lambda: len(list((tables / "written").glob("*/pings_by_fix_date/event_date=2024-01-01/*/*.parquet")))
    assert load(spark, tables, "2024-01-02", "2024-01-02") == [("2024-01-01", 1, 1, "2024-01-02"), ("2024-01-02", 2, 0, "2024-01-02")]
    assert files() == 1
    whole = [("2024-01-01", 2, 1, "2024-01-02"), ("2024-01-02", 2, 0, "2024-01-02"), ("2024-01-03", 1, 0, "2024-01-03")]
    load(spark, tables, "2024-01-01", "2024-01-01")
    assert files() == 2  # the late row's file stays, the other day adds one
    assert load(spark, tables, "2024-01-03", "2024-01-03") == whole
    assert load(spark, tables, "2024-01-02", "2024-01-02") == whole and load(spark, tables) == whole and files() == 2
    name = next(t.name for t in spark.catalog.listTables() if t.name.startswith("pings_tables_"))
    assert recent_partitions(spark, name, 2) == ["2024-01-03", "2024-01-02"]
    spark.sql(f"DROP TABLE {name}")  # the files of a table that has a place of its own stay
    write(spark, tables, [r for r in ROWS if r[2] != 1 or r[1] == "2024-01-01"])
    assert load(spark, tables, "2024-01-02", "2024-01-02") == [("2024-01-01", 1, 0, "2024-01-01"), *whole[1:]]
