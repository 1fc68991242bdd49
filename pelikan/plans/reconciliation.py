"""Accounting for every row of a day's revenue feeds: which ledger source recognises it, or none."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pelikan.functions.revenue_fields import allowance_class
from pelikan.operators.relational import union_feeds
from pelikan.plans import dates, revenue
from pelikan.sources.tables import read_table

NO_SOURCE = "none"
FEEDS = (
    "charging", "data_usage", "seizures", "billed_revenue", "product_catalog", "allocations", "subscriber_profile",
    "subscriber_cells", "breakage_rates", "accruals", "balances",
)


def _account(feed: str, rows: DataFrame, amounts: list[str], sources: list[Column]) -> DataFrame:
    """Rows and amount by source; ``sources`` are NULL where a row does not enter them."""
    entered = F.array_compact(F.array(*sources))
    each = rows.select(F.explode(F.when(F.size(entered) > 0, entered).otherwise(F.array(F.lit(NO_SOURCE)))).alias("source"), *amounts)
    # one digit less in each sum leaves room for their addition, which keeps all decimals
    sums = [F.coalesce(F.sum(F.col(a).cast("decimal(38,15)")).cast("decimal(37,15)"), F.lit(0).cast("decimal(37,15)")) for a in amounts]
    amount = reduce(lambda a, b: a + b, sums).cast("decimal(38,15)")
    return each.groupBy("source").agg(F.count(F.lit(1)).alias("rows"), amount.alias("amount")).select(F.lit(feed).alias("feed"), "source", "rows", "amount")


def _marked(rows: DataFrame, keys: DataFrame, on: dict[str, Column], mark: str) -> DataFrame:
    """Adds whether ``keys`` holds a row's key; keys are made distinct, so that no row is multiplied."""
    found = keys.select(*[F.col(k).alias(f"_{k}") for k in on]).distinct().withColumn(mark, F.lit(True))
    same = reduce(lambda a, b: a & b, [value == F.col(f"_{k}") for k, value in on.items()])
    return rows.join(found, same, "left").withColumn(mark, F.col(mark).isNotNull()).drop(*[f"_{k}" for k in on])


def feed_reconciliation(tables: dict[str, DataFrame], run_date: str = revenue.DEFAULT_RUN_DATE) -> DataFrame:
    """``feed, source, rows, amount`` of the revenue feeds that a run on ``run_date`` reads.

    A row counts once under each ledger source that it enters, or under
    ``none``.  Repeated rows count each; amounts are gross and exact, NULL
    as 0.  ``tables`` holds the tables named in ``FEEDS``.
    """
    e = dates.event_date(run_date)
    of_day = {name: tables[name].where(F.col("event_date") == e) for name in ("charging", "data_usage", "seizures", "billed_revenue", "allocations")}
    name = lambda condition, source: F.when(condition, F.lit(source))

    product = F.substring("pack_id", 1, 8)
    catalog = revenue.active_catalog_keys(tables["product_catalog"], e)
    booked = revenue.booked_products(tables["charging"], tables["data_usage"], tables["billed_revenue"], tables["product_catalog"], run_date)
    billed = _marked(of_day["billed_revenue"], catalog, {"product_key": product}, "listed")
    billed = _marked(billed, booked, {"sigma_business_id": product}, "booked")

    # an allocation counts if any of its subscriber's profiles and locations lets it pass
    profiles = tables["subscriber_profile"].where(F.col("event_date") == e)
    postpaid = F.lower("brand").eqNullSafe(revenue.POSTPAID_BRAND)
    only_postpaid = profiles.groupBy("msisdn").agg(F.min(postpaid).alias("all")).where("all")
    rates = revenue.newest_rates(tables["breakage_rates"])
    places = revenue.subscriber_location(tables["subscriber_cells"], run_date).select("msisdn", "region_sales")
    priced = places.join(rates, F.col("region_sales") == F.col("region")).select("msisdn", "allowance_type")
    given = _marked(of_day["allocations"], only_postpaid, {"msisdn": F.col("msisdn")}, "postpaid")
    given = _marked(given, priced, {"msisdn": F.col("msisdn"), "allowance_type": allowance_class(F.col("allowance_sub_type"))}, "priced")
    good = (F.col("status") == "OK00") & ~F.col("postpaid")

    expires, outstanding = F.col("expiry_date").cast("string") == e, F.col("load_date").cast("string") == e
    below = outstanding & (F.col("expiry_month") > e) & (F.col("flag") == "alloc_<_rev")
    return union_feeds(
        _account("charging", of_day["charging"], ["rev_per_usage"], [name(F.col("pre_post_flag") == 1, "CHG")]),
        _account("data_usage", of_day["data_usage"], ["rev_per_usage", "rev_seized"], [F.when(revenue.quota_recognised(), revenue.quota_source())]),
        _account("seizures", of_day["seizures"], ["rev_seized"], [name((F.col("pre_post_flag") == 1) & (F.col("rev_seized") < revenue.SEIZED_CAP), "SEIZED")]),
        _account("billed_revenue", billed, ["rev"], [
            name(revenue.billed_per_use() & ~F.col("listed"), "PAYU"), name(revenue.billed_digital() & F.col("listed") & ~F.col("booked"), "WISDOM-NBP"),
        ]),
        _account("allocations", given, ["alloc_tp"], [name(good & F.col("priced"), "BREAKAGE"), name(good & (F.col("non_usage_flag") == "1"), "WISDOM")]),
        _account("accruals", tables["accruals"].where(F.col("event_date") == dates.shift(run_date, -1)), ["rev"], [name(F.col("amdd_charge_code") == "SFEE", "ACCRUAL")]),
        _account("balances", tables["balances"].where(expires | outstanding), ["pi_value_final"], [name(expires, "PI"), name(below, "OVERUSAGE")]),
    )


def feed_reconciliation_job(spark: SparkSession, tables: str, run_date: str = revenue.DEFAULT_RUN_DATE) -> DataFrame:
    return feed_reconciliation({name: read_table(spark, tables, name) for name in FEEDS}, run_date)
