"""Price plans of non-usage purchases, and that repeated plan rows leave revenue as it is."""

from __future__ import annotations

import os
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from pelikan.plans import revenue


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_price_plans_equal_sql(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    db = duckdb.connect()
    db.register("staged", revenue.stage_non_usage_job(spark, tables).toArrow())
    db.register("price_plans", pq.read_table(os.path.join(tables, "price_plans.parquet")))
    sql = Path(revenue.__file__).with_name("non_usage_price_plans.sql").read_text()
    expected = Counter(db.sql(sql).fetchall())
    assert Counter(map(tuple, revenue.non_usage_price_plans_job(spark, tables).collect())) == expected and expected


def test_repeated_plans_do_not_double_revenue(spark, medium):
    staged = revenue.stage_non_usage_job(spark, medium)
    plans = staged.select("msisdn").distinct().select("msisdn", F.lit("7").alias("provider_id"), F.lit("2024-06-03").alias("event_date"))
    total = lambda p: revenue.revenue_non_usage(staged, p, None).agg(F.sum("rev_per_usage"), F.min("price_plan_id")).first()
    assert total(plans) == total(plans.union(plans).union(plans)) and total(plans)[1] == 7


def test_feeds_by_hand(spark, medium):
    """Sums of the remaining prepaid and postpaid sources, taken from the feeds with plain conditions."""
    db = duckdb.connect()
    for t in ("seizures", "balances", "accruals"):
        db.register(t, pq.read_table(os.path.join(medium, f"{t}.parquet")))
    cases = {
        revenue.revenue_seized_job: ("rev_seized", "SELECT sum(rev_seized) FROM seizures WHERE event_date = '2024-06-03' AND pre_post_flag = 1 AND rev_seized < 100000000000"),
        revenue.revenue_expiry_job: ("rev_per_usage", "SELECT sum(pi_value_final) FROM balances WHERE CAST(expiry_date AS VARCHAR) = '2024-06-03'"),
        revenue.revenue_overusage_job: ("rev_per_usage", "SELECT sum(pi_value_final) FROM balances WHERE load_date = '2024-06-03' AND expiry_month > '2024-06' AND flag = 'alloc_<_rev'"),
        revenue.revenue_accrual_job: ("rev_per_usage", "SELECT sum(rev) FROM accruals WHERE event_date = '2024-06-04' AND amdd_charge_code = 'SFEE'"),
    }
    for job, (column, sql) in cases.items():
        found = job(spark, medium).agg(F.sum(column)).first()[0]
        assert float(found) == pytest.approx(float(db.sql(sql).fetchall()[0][0]), rel=1e-9), job.__name__
