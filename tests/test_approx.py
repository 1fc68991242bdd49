"""Approximate distinct counts stay within 5% (or 2 below 40) of the exact counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from pelikan.plans.mobility import approx_monthly_coverage, cell_daily_visitors_approx, parse_coordinate
from pelikan.functions.grid import cell_of
from pelikan.sources.tables import read_table


def _close(approx: int, exact: int) -> bool:
    return abs(approx - exact) <= (2 if exact < 40 else 0.05 * exact)


def test_monthly_coverage_counts(spark, medium):
    pings = read_table(spark, medium, "pings")
    got = {r["month"]: r for r in approx_monthly_coverage(pings).collect()}
    exact = pings.groupBy(F.substring("calling_date", 1, 7).alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("hash_msisdn").alias("subs"),
        F.count_distinct(F.when(F.col("country").isNotNull(), F.col("hash_msisdn"))).alias("roam"),
    ).collect()
    assert set(got) == {r["month"] for r in exact}
    for r in exact:
        g = got[r["month"]]
        assert g["rows"] == r["rows"]
        assert _close(g["subscribers"], r["subs"]) and _close(g["roamers"], r["roam"])


def test_cell_visitors(spark, medium):
    pings = read_table(spark, medium, "pings")
    got = {(r["date"], r["h3_8"]): r for r in cell_daily_visitors_approx(pings).collect()}
    lat, lon = parse_coordinate(F.col("latitude")), parse_coordinate(F.col("longitude"))
    exact = (
        pings.where(lat.isNotNull() & lon.isNotNull())
        .groupBy(F.to_date("datetime").alias("date"), cell_of(lat, lon, 8).alias("h3_8"))
        .agg(F.count(F.lit(1)).alias("pings"), F.count_distinct("hash_msisdn").alias("v"))
        .collect()
    )
    assert len(got) == len(exact)
    for r in exact:
        g = got[(r["date"], r["h3_8"])]
        assert g["pings"] == r["pings"] and _close(g["visitors"], r["v"])
