"""What the feeds hold for each source is what the source's own ledger rows and stages sum up to."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pelikan.plans import reconciliation, revenue
from pelikan.plans.reconciliation import FEEDS, feed_reconciliation_job
from pelikan.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feeds_add_up_to_the_ledger(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    if not os.path.isdir(root):
        pytest.skip(f"no {folder} tables")
    t = {name: read_table(spark, root, name) for name in FEEDS}
    found = {(r["feed"], r["source"]): (r["rows"], r["amount"]) for r in feed_reconciliation_job(spark, root).collect()}
    ledgers = {
        "charging": revenue.revenue_charging(t["charging"]), "data_usage": revenue.revenue_data_usage(t["data_usage"]),
        "billed_revenue": revenue.revenue_pay_per_use(t["billed_revenue"], t["product_catalog"]), "seizures": revenue.revenue_seized(t["seizures"]),
        "accruals": revenue.revenue_accrual(t["accruals"]), "balances": revenue.revenue_expiry(t["balances"]).union(revenue.revenue_overusage(t["balances"])),
    }
    for feed, ledger in ledgers.items():
        for r in ledger.groupBy("source").agg(F.sum("rev_per_usage").alias("a"), F.sum("rev_seized").alias("b")).collect():
            assert found[feed, r["source"]][1] == (r["a"] or Decimal(0)) + (r["b"] or Decimal(0)), (feed, r["source"])
    # every row is somewhere, and only allocations can be in two sources
    for feed, day in {"charging": "2024-06-03", "data_usage": "2024-06-03", "seizures": "2024-06-03", "billed_revenue": "2024-06-03", "accruals": "2024-06-04"}.items():
        assert sum(n for (f, _), (n, _) in found.items() if f == feed) == t[feed].where(F.col("event_date") == day).count()


def test_allocations_by_source(spark, medium):
    """Allocations one by one: numbered rows that reach a stage, however often its lookups multiply them."""
    t = {name: read_table(spark, medium, name) for name in FEEDS}
    numbered = t["allocations"].where("event_date = '2024-06-03'").toPandas().reset_index(names="n")
    rows = spark.createDataFrame(numbered.astype({"n": int}), f"n long, {', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in t['allocations'].schema)}")
    tagged = rows.withColumn("quota_name", F.col("n").cast("string"))
    priced = revenue.stage_breakage(tagged.drop("n"), t["subscriber_profile"], t["subscriber_cells"], t["breakage_rates"])
    bundles = revenue.stage_non_usage(tagged.drop("n"), t["subscriber_profile"], t["subscriber_cells"]).where("lower(brand) is distinct from 'nusapasca'")
    reached = {source: {int(r[0]) for r in df.select("quota_name").distinct().collect()} for source, df in (("BREAKAGE", priced), ("WISDOM", bundles))}
    reached["none"] = set(numbered["n"]) - reached["BREAKAGE"] - reached["WISDOM"]
    value = dict(zip(numbered["n"], numbered["alloc_tp"]))
    found = {r["source"]: (r["rows"], r["amount"]) for r in reconciliation.feed_reconciliation(t).where("feed = 'allocations'").collect()}
    assert found == {s: (len(ns), sum((value[n] or Decimal(0) for n in ns), Decimal(0))) for s, ns in reached.items() if ns}
