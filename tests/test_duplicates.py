"""Several matches of a lookup: all of them, the smallest, or an error, in the joins that need it."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pelikan.operators.relational import matches_of
from pelikan.plans import revenue


def test_choices(spark):
    lookup = spark.createDataFrame([(1, "b", 1), (1, "a", 9), (2, "c", 3), (None, "x", 0), (None, "y", 0)], "k int, v string, w int")
    picked = sorted(map(tuple, matches_of(lookup, ["k"], "pick").collect()), key=str)
    assert picked == [(1, "a", 9), (2, "c", 3), (None, "x", 0)]
    assert matches_of(lookup, ["k"]).count() == 5
    assert matches_of(lookup.where("NOT k <=> 1"), ["k"], "error").count() == 2
    with pytest.raises(Exception, match="several matches for"):
        matches_of(lookup, ["k"], "error").collect()
    with pytest.raises(ValueError, match="'first'"):
        matches_of(lookup, ["k"], "first")


def test_two_plans_of_one_subscriber(spark, medium):
    staged = revenue.stage_non_usage_job(spark, medium)
    one = staged.where("lower(brand) <> 'nusapasca'").select("msisdn").limit(1).withColumn("event_date", F.lit("2024-06-03"))
    plans = one.withColumn("provider_id", F.explode(F.array(F.lit("7"), F.lit("5"))))
    own = staged.join(one.select("msisdn"), "msisdn", "left_semi")
    total = lambda choice: revenue.revenue_non_usage(own, plans, None, on_duplicate=choice).groupBy("price_plan_id").agg(F.sum("rev_per_usage")).collect()
    fanout, pick = dict(map(tuple, total("fanout"))), dict(map(tuple, total("pick")))
    assert set(fanout) == {5, 7} and set(pick) == {5} and fanout[5] == fanout[7] == pick[5]
    with pytest.raises(Exception, match="several matches for"):
        total("error")


def test_two_cells_of_one_rank(spark):
    row = {c: None for c in revenue.LOCATION_COLUMNS} | {"msisdn": "1", "lacci_id": "77", "event_date": "2024-06-03"}
    kind = ", ".join(f"{c} string" for c in row)
    cells = spark.createDataFrame([tuple((row | {"branch": b}).values()) for b in ("south", "north")], kind)
    found = lambda choice: sorted(r["branch"] for r in revenue.subscriber_location(cells, on_duplicate=choice).collect())
    assert found("fanout") == ["north", "south"] and found("pick") == ["north"]
    with pytest.raises(Exception, match="several matches for"):
        found("error")
