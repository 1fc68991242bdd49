"""Newly arrived pings, added to a catalog table by the date of their fix.

Pings arrive up to some days late, so a day's arrivals belong to several dates.
The table is partitioned by date of fix, which queries filter by, and below it
by day of arrival, which is what a load brings.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pelikan.session import tables_dir
from pelikan.sources.catalog import add_slices, ensure_table
from pelikan.sources.tables import read_table, scan_period

PARTITIONS = ["event_date", "calling_date"]


def arrivals_by_fix(pings: DataFrame, first: str, last: str) -> DataFrame:
    """Pings that arrived from ``first`` to ``last``, with the date of their fix; partition columns stand last."""
    arrived = scan_period(pings, "calling_date", first, last).withColumn("event_date", F.date_format("datetime", "yyyy-MM-dd"))
    return arrived.select(*[c for c in arrived.columns if c not in PARTITIONS], *PARTITIONS)


def partition_report(table: DataFrame) -> DataFrame:
    """Rows of each date of fix, how many of them arrived late, and the last day of arrival."""
    return table.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("calling_date") > F.col("event_date"), 1)).alias("late_rows"),
        F.max("calling_date").alias("last_arrival"),
    )


def ingest_pings_job(spark: SparkSession, tables: str, first: str | None = None, last: str | None = None) -> DataFrame:
    """Loads the arrivals of a range of days (all days by default) and reports the table's dates.

    Days can be loaded in any order, in parts and again: each day's arrivals are in the table once.
    """
    pings = read_table(spark, tables, "pings")
    if first is None or last is None:
        least, greatest = pings.agg(F.min("calling_date"), F.max("calling_date")).first()
        first, last = first or least or "", last or greatest or ""
    path = f"{tables_dir(spark, tables)}/pings_by_fix_date"
    name = "pings_" + re.sub(r"\W", "_", path.rstrip("/").split("/")[-2])
    arrived = arrivals_by_fix(pings, first, last)
    ensure_table(spark, name, arrived, PARTITIONS, path)
    days = [r[0] for r in arrived.select("calling_date").distinct().collect()]
    add_slices(arrived, name, path, PARTITIONS, days)
    return partition_report(spark.table(name))
