"""Digital-service revenue by hand: net of tax, catalogued, and not booked by a usage source."""

from __future__ import annotations

import os
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from pelikan.plans import revenue

SQL = """
WITH active AS (
    SELECT DISTINCT lpad(business_id, 8, '0') AS product FROM '{d}/product_catalog.parquet'
    WHERE event_date = '2024-06-03' AND status_flag = 'Y' AND lower(ifrs_flag) = 'true'
), billed AS (
    SELECT *, substr(pack_id, 1, 8) AS product FROM '{d}/billed_revenue.parquet'
    WHERE event_date = '2024-06-03' AND pre_post_flag = '1' AND NOT lower(l3_name) LIKE 'phonebook%backup'
), booked AS (
    SELECT sigma_business_id AS product FROM '{d}/charging.parquet' WHERE event_date = '2024-06-03' AND pre_post_flag = 1
    UNION SELECT sigma_business_id FROM '{d}/data_usage.parquet'
    WHERE event_date = '2024-06-03' AND pre_post_flag = 1 AND substr(quota_extended_attribute, 19, 2) = '00'
      AND trigger_type IN (2, 3, 18, 100, 111, 116, 119, 136, 138)
    UNION SELECT content_id FROM billed
    WHERE source NOT IN ('LOENA_GOOD_ACT', 'LOENA_GOOD_PAY', 'LOENA_REJECT_ACT', 'LOENA_REJECT_PAY')
      AND (product IS NULL OR product NOT IN (FROM active))
)
SELECT msisdn, sum(round(rev / 1.11, 6)), sum(trx) FROM billed
WHERE l1_name = 'Digital Services' AND source IN ('CHG_GOOD', 'CHG_REJECT') AND product IN (FROM active)
  AND product NOT IN (SELECT product FROM booked WHERE product IS NOT NULL)
GROUP BY msisdn
"""


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_net_revenue_of_each_subscriber(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    found = revenue.revenue_digital_net_job(spark, tables).groupBy("msisdn").agg(F.sum("rev_per_usage"), F.sum("trx"))
    got = {r[0]: (r[1].quantize(Decimal("0.01")), r[2]) for r in found.collect()}
    want = {m: (Decimal(str(rev)).quantize(Decimal("0.01")), trx) for m, rev, trx in duckdb.sql(SQL.format(d=tables)).fetchall()}
    assert got.keys() == want.keys() and got
    assert all(abs(got[m][0] - want[m][0]) <= Decimal("0.02") and got[m][1] == want[m][1] for m in want)


def test_accrual_columns(spark, medium):
    """Every column that the accrual feed brings to the ledger, for one charge at a time."""
    feed = spark.read.parquet(f"{medium}/accruals.parquet").where("event_date = '2024-06-04' AND amdd_charge_code = 'SFEE'")
    pairs = {"customer_sub_segment": "customer_group", "profile_name": "charge_code", "quota_name": "amdd_charge_code", "service_filter": "proration_ind"}
    found = revenue.revenue_accrual_job(spark, medium)
    rows = lambda df, columns: {tuple(r) for r in df.select("transaction_id", "msisdn", *columns).collect()}
    assert rows(found, list(pairs)) == rows(feed, list(pairs.values())) and found.count()
