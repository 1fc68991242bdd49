"""Daily revenue recognition.

Every job takes the run date D (``yyyy-MM-dd``); its events are those of
E = D − 2 days, and D becomes the ledger's ``load_date``.  Each revenue source
maps its feed to the ledger's 57 columns and aggregates by all dimensions
(:func:`pelikan.operators.ledger.ledger_rows`).  Money stays decimal
throughout.

:func:`daily_revenue_ledger_job` runs all sources for one day and writes the
ledger as (load_date, event_date, source) slices that a rerun replaces;
:func:`revenue_backfill_job` repeats it over a range of days and resumes
after a stop.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor, as_completed
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pelikan.functions.revenue_fields import (
    PLACE_COLUMNS,
    allowance_class,
    compact_date,
    dollar_field,
    fill_unknown,
    leading_int,
    local_time_of_epoch,
    order_epoch_seconds,
)
from pelikan.operators.ledger import LEDGER_PARTITIONS, LEDGER_SCHEMA, ledger_rows
from pelikan.operators.relational import fallback_lookup, in_catalog, keep_greatest, matches_of, not_in_catalog, union_feeds
from pelikan.plans import dates
from pelikan.session import tables_dir
from pelikan.types import schema_of
from pelikan.sources.tables import latest_snapshot, read_table
from pelikan.sources.writers import (
    ResumableRun,
    clear_partition,
    existing_partitions,
    input_state,
    read_back,
    replace_partition,
    replace_slices,
)

DEFAULT_RUN_DATE = "2024-06-05"
BUSINESS_TZ = "Asia/Jakarta"
POSTPAID_BRAND = "nusapasca"  # lower-cased brand of postpaid subscribers
PHONEBOOK_BACKUP = "phonebook%backup"  # LIKE pattern of excluded backup products
EXCLUDED_PAYU_SOURCES = ["LOENA_GOOD_ACT", "LOENA_GOOD_PAY", "LOENA_REJECT_ACT", "LOENA_REJECT_PAY"]
DIGITAL_SOURCES = ["CHG_GOOD", "CHG_REJECT"]
DATA_TRIGGER_TYPES = [2, 3, 18, 100, 111, 116, 119, 136, 138]  # data-usage trigger types recognised
TAX_DIVISOR = Decimal("1.11")  # gross-to-net divisor of digital-service revenue
SEIZED_CAP = 10**11
DAYS_AT_ONCE = 4  # days of a backfill that are written side by side
USAGE_SOURCES = ["CHG", "UPCC-SEIZED", "UPCC_USAGE", "PAYU"]
LATER_SOURCES = ["WISDOM-NBP", "BREAKAGE", "BREAKAGE-SEIZED"]
DAILY_SOURCES = USAGE_SOURCES + LATER_SOURCES

LOCATION_COLUMNS = [
    "msisdn", "lacci_id", "area_sales", "region_sales", "branch", "subbranch", "cluster_sales",
    "provinsi", "kabupaten", "kecamatan", "kelurahan", "node_type",
]
PROFILE_COLUMNS = ["region_hlr", "brand", "cust_type_desc", "cust_subtype_desc", "customer_sub_segment"]


def _run_constants(run_date: str, source: str | None = None) -> dict[str, Column]:
    out = {"load_date": F.lit(run_date), "event_date": F.lit(dates.event_date(run_date))}
    if source is not None:
        out["source"] = F.lit(source)
    return out


def _by_name(cols: list[str]) -> dict[str, Column]:
    return {c: F.col(c) for c in cols}


def _places(suffixes: dict[str, str] | None = None, fill: bool = True) -> dict[str, Column]:
    suffixes = suffixes or {}
    return {c: (fill_unknown(F.col(suffixes.get(c, c))) if fill else F.col(suffixes.get(c, c))) for c in PLACE_COLUMNS}


def _not_phonebook_backup(l3_name: Column) -> Column:
    return ~F.lower(l3_name).like(PHONEBOOK_BACKUP)


def active_catalog_keys(catalog: DataFrame, event_date: str) -> DataFrame:
    """Zero-padded 8-character ids of the products active for recognition on ``event_date``."""
    return catalog.where(
        (F.col("event_date") == event_date)
        & (F.col("status_flag") == "Y")
        & (F.lower("ifrs_flag") == "true")
    ).select(F.lpad("business_id", 8, "0").alias("product_key"))


# --------------------------------------------------------------------------- usage sources


def _charging_feed(charging: DataFrame, run_date: str) -> DataFrame:
    return charging.where((F.col("event_date") == dates.event_date(run_date)) & (F.col("pre_post_flag") == 1))


def quota_recognised() -> Column:
    """Whether a data-usage record is revenue."""
    return (
        (F.col("pre_post_flag") == 1)
        & (F.substring("quota_extended_attribute", 19, 2) == "00")
        & F.col("trigger_type").isin(DATA_TRIGGER_TYPES)
    )


def quota_source() -> Column:
    """The ledger source of a data-usage record: seized or used quota."""
    return F.when(F.col("rev_seized") > 0, F.lit("UPCC-SEIZED")).otherwise(F.lit("UPCC_USAGE"))


def billed_per_use() -> Column:
    """Whether a billed row is pay-per-use revenue, if its product is not in the active catalog."""
    return (F.col("pre_post_flag") == "1") & _not_phonebook_backup(F.col("l3_name")) & ~F.col("source").isin(EXCLUDED_PAYU_SOURCES)


def billed_digital() -> Column:
    """Whether a billed row is a digital service, if its product is in the active catalog."""
    return (
        (F.col("pre_post_flag") == "1")
        & (F.col("l1_name") == "Digital Services")
        & _not_phonebook_backup(F.col("l3_name"))
        & F.col("source").isin(DIGITAL_SOURCES)
    )


def _quota_feed(data_usage: DataFrame, run_date: str) -> DataFrame:
    return data_usage.where((F.col("event_date") == dates.event_date(run_date)) & quota_recognised())


def _pay_per_use_feed(billed: DataFrame, catalog: DataFrame, run_date: str) -> DataFrame:
    e = dates.event_date(run_date)
    feed = billed.where((F.col("event_date") == e) & billed_per_use())
    return not_in_catalog(feed, F.substring("pack_id", 1, 8), active_catalog_keys(catalog, e), "product_key")


def revenue_charging(charging: DataFrame, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Prepaid usage-charging revenue of E as ledger rows with source CHG."""
    feed = _charging_feed(charging, run_date)
    dims = {
        **_by_name([
            "trx_date", "transaction_id", "subs_id", "msisdn", "price_plan_id", "brand", "cust_type_desc",
            "cust_subtype_desc", "customer_sub_segment", "lac", "ci", "node", "lacci_closing_flag",
            "sigma_business_id", "sigma_rules_id", "sku", "l1_payu", "l2_service_type", "l3_allowance_type",
            "l4_product_category", "l5_product", "commercial_name", "channel", "cust_id", "service_filter",
            "price_plan_name", "channel_id", "site_id", "site_name", "region_hlr", "city_hlr",
        ]),
        "purchase_date": compact_date(F.col("timestamp_ifrs")),
        "lacci_id": F.col("lacci_id_ifrs"),
        "pack_validity": F.col("validity"),
        "quota_name": F.col("item_id"),
        **_places(),
    }
    measures = {
        "rev_per_usage": F.sum("rev_per_usage"),
        "dur": F.sum("call_duration"),
        "trx": F.sum("event_allowance_consumed"),
        "vol": F.sum("total_volume"),
    }
    return ledger_rows(feed, dims, measures, {"pre_post_flag": F.lit(1), **_run_constants(run_date, "CHG")})


def revenue_data_usage(data_usage: DataFrame, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Prepaid data-quota revenue of E: each record is seized (UPCC-SEIZED) or used (UPCC_USAGE) quota."""
    feed = _quota_feed(data_usage, run_date)
    dims = {
        **_by_name([
            "trx_date", "subs_id", "msisdn", "price_plan_id", "brand", "cust_type_desc", "cust_subtype_desc",
            "customer_sub_segment", "lac", "ci", "sigma_business_id", "sigma_rules_id", "l1_payu",
            "l2_service_type", "l3_allowance_type", "l4_product_category", "l5_product", "commercial_name",
            "channel", "cust_id", "quota_name", "channel_id", "site_id", "site_name", "region_hlr", "city_hlr",
        ]),
        "purchase_date": compact_date(F.col("ts_ifrs")),
        "transaction_id": F.col("quota_extended_attribute"),
        "lacci_id": F.col("lacci_id_ifrs"),
        "node": F.col("node_type"),
        "lacci_closing_flag": F.col("lacci_closing_flag_ifrs"),
        "sku": F.col("package_id"),
        "pack_validity": F.col("validity"),
        "profile_name": F.col("service_name"),
        "service_filter": dollar_field(F.col("ifrs_param"), 10, "0"),
        "source": quota_source(),
        **_places({
            "area_sales": "area_sales_ifrs", "region_sales": "region_sales_ifrs", "branch": "branch_ifrs",
            "subbranch": "sub_branch_ifrs", "cluster_sales": "cluster_ifrs", "provinsi": "provinsi_ifrs",
            "kabupaten": "kabupaten_ifrs", "kecamatan": "kecamatan_ifrs", "kelurahan": "kelurahan_ifrs",
        }),
    }
    measures = {
        "rev_per_usage": F.sum("rev_per_usage"),
        "rev_seized": F.sum("rev_seized"),
        "trx": F.count(F.lit(1)),
        "vol": F.sum("quota_usage"),
    }
    return ledger_rows(feed, dims, measures, {"pre_post_flag": F.lit(1), **_run_constants(run_date)})


def _billed_dims() -> dict[str, Column]:
    """Mapping of billed-revenue rows to the ledger (pay-per-use and digital services)."""
    return {
        **_by_name([
            "trx_date", "subs_id", "msisdn", "brand", "cust_type_desc", "cust_subtype_desc", "lac", "ci",
            "lacci_id", "region_hlr", "city_hlr",
        ]),
        "purchase_date": F.col("trx_date"),
        "price_plan_id": leading_int(F.col("offer_id")),
        "node": F.col("node_type"),
        "lacci_closing_flag": F.col("lacci_closing_flag").try_cast("tinyint"),
        "sigma_business_id": F.col("content_id"),
        "l1_ias": F.col("l1_name"),
        "l2_ias": F.col("l2_name"),
        "l3_ias": F.col("l3_name"),
        "price_plan_name": F.col("offer"),
        "channel_id": F.col("activation_channel_id"),
        **_places(),
    }


def revenue_pay_per_use(billed: DataFrame, catalog: DataFrame, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Prepaid pay-per-use revenue of E: billed rows whose product is not in the active catalog (PAYU)."""
    feed = _pay_per_use_feed(billed, catalog, run_date)
    measures = {
        "rev_per_usage": F.sum("rev"),
        "dur": F.sum("dur"),
        "trx": F.sum("trx"),
        "vol": F.sum("vol"),
    }
    return ledger_rows(feed, _billed_dims(), measures, {"pre_post_flag": F.lit(1), **_run_constants(run_date, "PAYU")})


def revenue_digital_net(
    billed: DataFrame, catalog: DataFrame, booked: DataFrame, run_date: str = DEFAULT_RUN_DATE
) -> DataFrame:
    """Net revenue of catalogued digital services of E not booked by another source (WISDOM-NBP).

    ``booked`` has the ``sigma_business_id`` of what the usage sources (CHG,
    UPCC-SEIZED, UPCC_USAGE, PAYU) recognise on the same day, such as their
    ledger rows; these products are left out.
    """
    e = dates.event_date(run_date)
    feed = billed.where((F.col("event_date") == e) & billed_digital())
    product = F.substring("pack_id", 1, 8)
    feed = in_catalog(feed, product, active_catalog_keys(catalog, e), "product_key")
    feed = not_in_catalog(feed, product, booked.select("sigma_business_id"), "sigma_business_id")
    dims = {
        **_billed_dims(),
        "sigma_business_id": F.substring("content_id", 1, 8),
        "sigma_rules_id": F.substring("pack_id", 9, 5),
    }
    net = F.round(F.col("rev") / F.lit(TAX_DIVISOR), 6)
    measures = {
        "rev_per_usage": F.sum(net),
        "dur": F.sum("dur"),
        "trx": F.sum("trx"),
        "vol": F.sum("vol"),
    }
    return ledger_rows(feed, dims, measures, {"pre_post_flag": F.lit(1), **_run_constants(run_date, "WISDOM-NBP")})


# --------------------------------------------------------------------------- allocations


def decode_transactions(alloc: DataFrame, tz: str = BUSINESS_TZ) -> DataFrame:
    """Splits each order key into channel, purchase time and date (local ``tz``) and SKU."""
    tid = F.col("transaction_id")
    ts = local_time_of_epoch(order_epoch_seconds(tid), tz)
    return alloc.select(
        "transaction_id",
        "event_date",
        F.substring(tid, 1, 2).alias("channel"),
        F.substring(tid, 1, 32).alias("order_key"),
        F.substring(tid, 19, 13).alias("sku"),
        ts.alias("purchase_ts"),
        F.date_format(ts, "yyyy-MM-dd").alias("purchase_date"),
    )


def classify_allowance(alloc: DataFrame) -> DataFrame:
    """DATA, SMS, VOICE or NONUSAGE for each allocation's free-text allowance type."""
    return alloc.select(
        "transaction_id", "allowance_sub_type", allowance_class(F.col("allowance_sub_type")).alias("allowance")
    )


def subscriber_location(cells: DataFrame, run_date: str = DEFAULT_RUN_DATE, on_duplicate: str = "fanout") -> DataFrame:
    """Each subscriber's charging location for E, from E's snapshot, else the previous month's.

    In each snapshot the rows with the greatest ``lacci_id`` (text order)
    win; the two snapshots are merged column by column.  ``on_duplicate`` says
    what becomes of ties (see :func:`pelikan.operators.relational.matches_of`).
    """

    def snapshot(day: str) -> DataFrame:
        rows = cells.where(F.col("event_date") == day).select(*LOCATION_COLUMNS).distinct()
        return matches_of(keep_greatest(rows, ["msisdn"], "lacci_id"), ["msisdn"], on_duplicate)

    daily = snapshot(dates.event_date(run_date))
    monthly = snapshot(dates.previous_month_start(run_date))
    return fallback_lookup(daily, monthly, "msisdn", LOCATION_COLUMNS[1:])


def _enriched_allocations(
    alloc: DataFrame, profile: DataFrame, cells: DataFrame, run_date: str, non_usage_only: bool
) -> DataFrame:
    e = dates.event_date(run_date)
    cond = (F.col("event_date") == e) & (F.col("status") == "OK00")
    if non_usage_only:
        cond = cond & (F.col("non_usage_flag") == "1")
    a = alloc.where(cond)
    p = profile.where(F.col("event_date") == e).select("msisdn", *PROFILE_COLUMNS)
    loc = subscriber_location(cells, run_date)
    return a.join(p, "msisdn", "left").join(loc, "msisdn", "left")


STAGE_NON_USAGE_COLUMNS = [
    "trx_date", "transaction_id", "sku", "business_id", "rules_id", "msisdn", "brand", "region_hlr",
    "non_usage_flag", "allowance_subtype", "allowances_descriptions", "quota_name", "bonus_apps_id",
    "profile_name", "cust_type_desc", "cust_subtype_desc", "customer_sub_segment", "lacci_id", *PLACE_COLUMNS,
    "node_type", "charge", "rev", "event_date",
]


def stage_non_usage(
    alloc: DataFrame, profile: DataFrame, cells: DataFrame, run_date: str = DEFAULT_RUN_DATE
) -> DataFrame:
    """Non-usage bundle allocations of E with profile and location; rev = Σ alloc_tp (decimal(18,6))."""
    j = _enriched_allocations(alloc, profile, cells, run_date, non_usage_only=True)
    j = j.withColumn("allowance_subtype", F.col("allowance_sub_type")).withColumn(
        "charge", F.col("charge").cast("decimal(18,6)")
    )
    keys = [c for c in STAGE_NON_USAGE_COLUMNS if c != "rev"]
    out = j.groupBy(*keys).agg(F.sum("alloc_tp").cast("decimal(18,6)").alias("rev"))
    return out.select(*STAGE_NON_USAGE_COLUMNS)


STAGE_BREAKAGE_COLUMNS = [
    "trx_date", "transaction_id", "sku", "business_id", "rules_id", "msisdn", "brand", "region_hlr",
    "non_usage_flag", "allowance", "allowance_sub_type", "allowances_descriptions", "quota_name", "bonus_apps_id",
    "profile_name", "cust_type_desc", "cust_subtype_desc", "customer_sub_segment", "lacci_id", *PLACE_COLUMNS,
    "node_type", "breakage", "event_date",
]


def newest_rates(rates: DataFrame, as_of: str | None = None) -> DataFrame:
    """Rates of the newest version in the whole table (or the newest up to ``as_of``)."""
    return latest_snapshot(rates, "event_date", as_of).select(
        "allowance_type", "region", "seized_rate", "allocation_rate"
    )


def stage_breakage(
    alloc: DataFrame,
    profile: DataFrame,
    cells: DataFrame,
    rates: DataFrame,
    run_date: str = DEFAULT_RUN_DATE,
    rates_as_of: str | None = None,
) -> DataFrame:
    """Expected unused quota of all good allocations of E, priced by the newest seized rates."""
    j = _enriched_allocations(alloc, profile, cells, run_date, non_usage_only=False)
    j = j.where(~F.lower("brand").eqNullSafe(POSTPAID_BRAND))
    j = j.withColumn("allowance", allowance_class(F.col("allowance_sub_type")))
    r = newest_rates(rates, rates_as_of)
    j = j.join(r, (j["allowance"] == r["allowance_type"]) & (j["region_sales"] == r["region"]), "inner")
    keys = [c for c in STAGE_BREAKAGE_COLUMNS if c != "breakage"]
    out = j.groupBy(*keys).agg(
        F.round(F.sum(F.col("alloc_tp") * F.col("seized_rate")), 2).cast("decimal(38,2)").alias("breakage")
    )
    return out.select(*STAGE_BREAKAGE_COLUMNS)


_ARM_COLUMNS = [
    "trx_date", "transaction_id", "msisdn", "brand", "cust_type_desc", "cust_subtype_desc", "customer_sub_segment",
    "lacci_id", *PLACE_COLUMNS, "business_id", "rules_id", "sku", "allowance_sub_type", "allowance",
    "profile_name", "quota_name", "region_hlr", "event_date",
]


def revenue_breakage(
    staged: DataFrame,
    usage_ledger: DataFrame,
    billed: DataFrame,
    rates: DataFrame,
    run_date: str = DEFAULT_RUN_DATE,
    rates_as_of: str | None = None,
    on_duplicate: str = "fanout",
) -> DataFrame:
    """Breakage revenue of E: staged breakage (BREAKAGE) plus reversed seized quota bought this
    month (BREAKAGE-SEIZED), both scaled by the allocation rate, as separate ledger rows.

    ``staged`` holds :func:`stage_breakage` rows; ``usage_ledger`` holds the
    day's seized-quota ledger rows (UPCC-SEIZED, and SEIZED where present).
    ``on_duplicate`` says what becomes of subscribers with several plans.
    """
    e = dates.event_date(run_date)
    amount_type = "decimal(28,15)"
    arm_break = staged.where(F.col("event_date") == e).select(
        *_ARM_COLUMNS, F.col("breakage").cast(amount_type).alias("amount"), F.lit("BREAKAGE").alias("source")
    )
    seized = usage_ledger.where(
        (F.col("event_date") == e)
        & F.col("source").isin("SEIZED", "UPCC-SEIZED")
        & F.col("purchase_date").startswith(dates.month(run_date))
        & (F.col("pre_post_flag") == 1)
    )
    arm_seized = seized.select(
        *[
            F.col(c)
            for c in _ARM_COLUMNS
            if c not in ("business_id", "rules_id", "allowance_sub_type", "allowance")
        ],
        F.col("sigma_business_id").alias("business_id"),
        F.col("sigma_rules_id").alias("rules_id"),
        F.col("l3_allowance_type").alias("allowance_sub_type"),
        allowance_class(F.col("l3_allowance_type")).alias("allowance"),
        (-F.col("rev_seized")).cast(amount_type).alias("amount"),
        F.lit("BREAKAGE-SEIZED").alias("source"),
    ).select(*_ARM_COLUMNS, "amount", "source")
    arms = arm_break.unionByName(arm_seized)

    r = newest_rates(rates, rates_as_of)
    arms = arms.join(r, (arms["allowance"] == r["allowance_type"]) & (arms["region_sales"] == r["region"]), "inner")
    offers = (
        billed.where((F.col("event_date") == e) & (F.col("pre_post_flag") == "1"))
        .select("msisdn", "offer_id")
        .distinct()
    )
    arms = arms.join(matches_of(offers, ["msisdn"], on_duplicate), "msisdn", "left")
    dims = {
        **_by_name([
            "trx_date", "transaction_id", "msisdn", "brand", "cust_type_desc", "cust_subtype_desc",
            "customer_sub_segment", "lacci_id", "sku", "profile_name", "quota_name", "region_hlr", "source",
        ]),
        "purchase_date": F.col("trx_date"),
        "price_plan_id": leading_int(F.col("offer_id")),
        "sigma_business_id": F.col("business_id"),
        "sigma_rules_id": F.col("rules_id"),
        "l3_allowance_type": F.col("allowance_sub_type"),
        **_places(fill=False),
    }
    measures = {"rev_per_usage": F.sum(F.col("amount") * F.col("allocation_rate"))}
    return ledger_rows(arms, dims, measures, {"pre_post_flag": F.lit(1), **_run_constants(run_date)})


# --------------------------------------------------------------------------- seized quota, balances and accruals


def revenue_seized(seizures: DataFrame, run_date: str = DEFAULT_RUN_DATE, cap: int = SEIZED_CAP) -> DataFrame:
    """Prepaid revenue of forfeited bonus quota of E below ``cap`` (SEIZED).

    ``seizures`` has the bonus-seizure feed's columns (``rev_seized``,
    ``remaining_quota``, ``item_id``, ``timestamp_ifrs``, ``lacci_id_ifrs``,
    place columns, ...).
    """
    e = dates.event_date(run_date)
    feed = seizures.where(
        (F.col("event_date") == e) & (F.col("pre_post_flag") == 1) & (F.col("rev_seized") < F.lit(cap))
    )
    dims = {
        **_by_name([
            "trx_date", "transaction_id", "subs_id", "msisdn", "brand", "cust_type_desc",
            "cust_subtype_desc", "customer_sub_segment", "lac", "ci", "node", "lacci_closing_flag",
            "sigma_business_id", "sigma_rules_id", "sku", "l1_payu", "l2_service_type", "l3_allowance_type",
            "l4_product_category", "l5_product", "commercial_name", "channel", "cust_id", "channel_id",
            "region_hlr", "city_hlr",
        ]),
        "purchase_date": compact_date(F.col("timestamp_ifrs")),
        "lacci_id": F.col("lacci_id_ifrs"),
        "pack_validity": F.col("validity"),
        "quota_name": F.col("item_id"),
        "price_plan_id": leading_int(F.col("price_plan_id")),
        **_places(),
    }
    measures = {"rev_seized": F.sum("rev_seized"), "trx": F.sum("remaining_quota")}
    return ledger_rows(feed, dims, measures, {"pre_post_flag": F.lit(1), **_run_constants(run_date, "SEIZED")})


def _balance_rows(df: DataFrame, run_date: str, source: str, trx: Column) -> DataFrame:
    dims = {
        "transaction_id": F.col("transaction_id"),
        "msisdn": F.col("msisdn"),
        "price_plan_id": leading_int(F.col("price_plan")),
        "channel_id": F.substring("transaction_id", 1, 2),
        "trx_date": trx,
        "brand": F.col("brand"),
        "cust_type_desc": F.col("cust_type"),
        "cust_subtype_desc": F.col("cust_subtype"),
        "node": F.col("node_type"),
        "region_sales": fill_unknown(F.col("region")),
        "branch": fill_unknown(F.col("branch")),
        "cluster_sales": fill_unknown(F.col("cluster")),
        "sigma_business_id": F.col("bid"),
        "l1_ias": F.col("l1_ias"),
        "l2_ias": F.col("l2_ias"),
        "l3_ias": F.col("l3_ias"),
        "purchase_date": F.col("purchase_date"),
    }
    unknown = {c: F.lit("UNKNOWN") for c in PLACE_COLUMNS if c not in ("region_sales", "branch", "cluster_sales")}
    measures = {"rev_per_usage": F.sum("pi_value_final")}
    return ledger_rows(
        df, dims, measures,
        {"pre_post_flag": F.lit(1), **unknown, **_run_constants(run_date, source)},
    )


def revenue_expiry(balances: DataFrame, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Revenue recognised when prepaid balances expire on E (PI); E is also the transaction date.

    Only region, branch and cluster are known; the other places are 'UNKNOWN'.
    """
    e = dates.event_date(run_date)
    feed = balances.where(F.col("expiry_date").cast("string") == e)
    return _balance_rows(feed, run_date, "PI", F.lit(e))


def revenue_overusage(outstanding: DataFrame, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Revenue where allocated value is below recognised revenue for balances unexpired on E (OVERUSAGE)."""
    e = dates.event_date(run_date)
    feed = outstanding.where(
        (F.col("load_date") == e) & (F.col("expiry_month") > F.lit(e[:7])) & (F.col("flag") == "alloc_<_rev")
    )
    return _balance_rows(feed, run_date, "OVERUSAGE", F.lit(e))


def revenue_accrual(accruals: DataFrame, run_date: str = DEFAULT_RUN_DATE, tz: str = BUSINESS_TZ) -> DataFrame:
    """Postpaid subscription-fee accruals (charge code SFEE) of partition D − 1, dated back a day (ACCRUAL).

    The transaction id is decoded for the purchase date; trx counts distinct transactions.
    The customer group stands as the customer's sub-segment, the two charge codes as profile
    and quota name, and the proration mark as service filter.
    """
    d1 = dates.shift(run_date, -1)
    feed = accruals.where((F.col("event_date") == d1) & (F.col("amdd_charge_code") == "SFEE"))
    purchase = F.date_format(local_time_of_epoch(order_epoch_seconds(F.col("transaction_id")), tz), "yyyy-MM-dd")
    dims = {
        "price_plan_id": leading_int(F.col("price_plan_id")),
        "sku": F.substring("transaction_id", 19, 13),
        "cust_id": F.col("customer_id"),
        **_by_name([
            "transaction_id", "msisdn", "lac", "ci", "lacci_id", "node", "lacci_closing_flag", "cust_type_desc",
            "cust_subtype_desc", "brand", "l1_payu", "l2_service_type", "l3_allowance_type", "l4_product_category",
            "l5_product", "commercial_name", "channel", "sigma_business_id", "sigma_rules_id", "region_hlr",
            "city_hlr", "channel_id",
        ]),
        "trx_date": F.date_format(F.date_sub(F.to_date("trx_date"), 1), "yyyy-MM-dd"),
        "purchase_date": purchase,
        "subs_id": F.col("subscriber_id"),
        "pack_validity": F.col("validity"),
        "price_plan_name": F.col("offer_name"),
        "customer_sub_segment": F.col("customer_group"),
        "profile_name": F.col("charge_code"),
        "quota_name": F.col("amdd_charge_code"),
        "service_filter": F.col("proration_ind"),
        **_places(),
    }
    measures = {"rev_per_usage": F.sum("rev"), "trx": F.count_distinct("transaction_id")}
    consts = {
        "pre_post_flag": F.lit(2),
        "load_date": F.lit(run_date),
        "event_date": F.lit(dates.shift(d1, -1)),
        "source": F.lit("ACCRUAL"),
    }
    return ledger_rows(feed, dims, measures, consts)


# Recharge processing codes (upper case) whose orders carry a bundle offer.
RECHARGE_PROCESSING_CODES = [
    "RESERVESTOCKPACKAGEWITHEMONEYTP",
    "RECHARGEREVERSAL",
    "RESERVESTOCKPACKAGEWITHEMONEY",
    "MODERNSTOCKRECHARGEPACKAGE",
    "STOCKRECHARGEPACKAGEFIXED",
    "STOCKRECHARGEPACKAGE",
]


def order_offers(feeds: dict[str, DataFrame], run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Order id → offer id from accepted and rejected charging, voucher and recharge feeds, month to date.

    ``feeds`` maps any of ``charging``, ``charging_reject``, ``voucher``,
    ``voucher_reject``, ``recharge`` and ``recharge_reject`` to DataFrames.
    Accepted feeds cover ``event_date`` from the start of D's month to E;
    rejected ones are read in D's partition with ``trx_date`` in that range.
    Each feed contributes its distinct (order, offer) pairs; an order found in
    several feeds keeps every pair.
    """
    e = dates.event_date(run_date)
    start = dates.month_start(run_date)

    def in_range(c: str) -> Column:
        return (F.col(c) >= start) & (F.col(c) <= e)

    def window(name: str, df: DataFrame) -> DataFrame:
        if name.endswith("_reject"):
            return df.where((F.col("event_date") == run_date) & in_range("trx_date"))
        return df.where(in_range("event_date"))

    def pairs(name: str, cond: Column, order_col: str, offer_col: str, source: str) -> DataFrame:
        return (
            window(name, feeds[name]).where(cond)
            .select(
                F.col(order_col).alias("order_id"),
                F.lit(source).alias("feed"),
                F.col(offer_col).cast("string").alias("offer_id"),
            )
            .distinct()
        )

    specs = {
        "charging": (F.col("pre_post_flag") == 1, "charging_id", "provider_id", "chg"),
        "voucher": (
            (F.col("status") == "3") & (F.col("redeem_state") == "3") & F.col("bid_flag").isNull(),
            "dc_order_id", "offer_id", "evoucher",
        ),
        "recharge": (F.upper("processing_code").isin(RECHARGE_PROCESSING_CODES), "dc_orderid", "offer_id", "ngrs"),
    }
    parts = []
    for base, (cond, order_col, offer_col, source) in specs.items():
        for name in (base, f"{base}_reject"):
            if name in feeds:
                parts.append(pairs(name, cond, order_col, offer_col, source))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(F.substring("order_id", 1, 32).alias("order_id"), "feed", "offer_id")


def revenue_non_usage(
    staged: DataFrame, plans: DataFrame | None, offers: DataFrame | None, run_date: str = DEFAULT_RUN_DATE,
    on_duplicate: str = "fanout",
) -> DataFrame:
    """Non-usage bundle revenue of E (WISDOM) from :func:`stage_non_usage` rows.

    Postpaid-brand rows are left out (a NULL brand stays).  The price plan
    comes from the plan snapshot (msisdn → provider_id) and otherwise from
    order offers matched on the first 32 characters of the transaction id.
    ``on_duplicate`` says what becomes of several matches.  trx counts distinct
    transactions.
    """
    e = dates.event_date(run_date)
    s = staged.where((F.col("event_date") == e) & ~F.lower("brand").eqNullSafe(POSTPAID_BRAND))
    s = s.withColumn("_order_key", F.substring("transaction_id", 1, 32))
    if plans is not None:
        p = plans.where(F.col("event_date") == e).select("msisdn", F.col("provider_id").cast("string").alias("_plan")).distinct()
        s = s.join(matches_of(p, ["msisdn"], on_duplicate), "msisdn", "left")
    else:
        s = s.withColumn("_plan", F.lit(None).cast("string"))
    if offers is not None:
        o = offers.select(F.col("order_id").alias("_order_key"), F.col("offer_id").alias("_offer")).distinct()
        s = s.join(matches_of(o, ["_order_key"], on_duplicate), "_order_key", "left")
    else:
        s = s.withColumn("_offer", F.lit(None).cast("string"))
    dims = {
        **_by_name([
            "trx_date", "transaction_id", "msisdn", "brand", "cust_type_desc", "cust_subtype_desc",
            "customer_sub_segment", "lacci_id", "sku", "profile_name", "quota_name", "region_hlr",
        ]),
        "purchase_date": F.col("trx_date"),
        "price_plan_id": leading_int(F.coalesce(F.col("_plan"), F.col("_offer"))),
        "node": F.col("node_type"),
        "sigma_business_id": F.col("business_id"),
        "sigma_rules_id": F.col("rules_id"),
        "l3_allowance_type": F.col("allowance_subtype"),
        **_places(),
    }
    measures = {"rev_per_usage": F.sum("rev"), "trx": F.count_distinct("transaction_id")}
    return ledger_rows(s, dims, measures, {"pre_post_flag": F.lit(1), **_run_constants(run_date, "WISDOM")})


# --------------------------------------------------------------------------- jobs over a folder of tables


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


#: Tables that the daily ledger is made from.
LEDGER_INPUTS = (
    "charging", "data_usage", "billed_revenue", "product_catalog", "allocations", "subscriber_profile", "subscriber_cells", "breakage_rates",
)


def ledger_path(spark: SparkSession, tables: str) -> str:
    return f"{tables_dir(spark, tables)}/revenue_ledger"


def revenue_charging_job(spark: SparkSession, tables: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    return revenue_charging(_t(spark, tables, "charging"), run_date)


def revenue_data_usage_job(spark: SparkSession, tables: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    return revenue_data_usage(_t(spark, tables, "data_usage"), run_date)


def revenue_pay_per_use_job(spark: SparkSession, tables: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    return revenue_pay_per_use(_t(spark, tables, "billed_revenue"), _t(spark, tables, "product_catalog"), run_date)


def booked_products(charging: DataFrame, data_usage: DataFrame, billed: DataFrame, catalog: DataFrame, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Ids of the products that the usage sources recognise on E (column ``sigma_business_id``), without their ledgers."""
    return union_feeds(
        _charging_feed(charging, run_date).select("sigma_business_id"),
        _quota_feed(data_usage, run_date).select("sigma_business_id"),
        _pay_per_use_feed(billed, catalog, run_date).select(F.col("content_id").alias("sigma_business_id")),
    )


def revenue_digital_net_job(spark: SparkSession, tables: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    billed, catalog = _t(spark, tables, "billed_revenue"), _t(spark, tables, "product_catalog")
    booked = booked_products(_t(spark, tables, "charging"), _t(spark, tables, "data_usage"), billed, catalog, run_date)
    return revenue_digital_net(billed, catalog, booked, run_date)


def subscriber_location_job(spark: SparkSession, tables: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    return subscriber_location(_t(spark, tables, "subscriber_cells"), run_date)


def decode_transactions_job(spark: SparkSession, tables: str) -> DataFrame:
    return decode_transactions(_t(spark, tables, "allocations"))


def classify_allowance_job(spark: SparkSession, tables: str) -> DataFrame:
    return classify_allowance(_t(spark, tables, "allocations"))


STAGE_NON_USAGE_SCHEMA = ", ".join(
    f"{c} {'decimal(18,6)' if c in ('charge', 'rev') else 'string'}" for c in STAGE_NON_USAGE_COLUMNS
)
STAGE_BREAKAGE_SCHEMA = ", ".join(
    f"{c} {'decimal(38,2)' if c == 'breakage' else 'string'}" for c in STAGE_BREAKAGE_COLUMNS
)


def _write_stage(spark: SparkSession, df: DataFrame, path: str, schema_ddl: str, e: str) -> DataFrame:
    replace_partition(df, path, {"event_date": e})
    schema = schema_of(schema_ddl)
    cols = [f.name for f in schema.fields]
    return read_back(spark, path, schema).where(F.col("event_date") == e).select(*cols)


def stage_non_usage_job(spark: SparkSession, tables: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Computes the non-usage stage of E, replaces its partition and returns it as written."""
    df = stage_non_usage(
        _t(spark, tables, "allocations"), _t(spark, tables, "subscriber_profile"),
        _t(spark, tables, "subscriber_cells"), run_date,
    )
    path = f"{tables_dir(spark, tables)}/stage_non_usage"
    return _write_stage(spark, df, path, STAGE_NON_USAGE_SCHEMA, dates.event_date(run_date))


def stage_breakage_job(spark: SparkSession, tables: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Computes the breakage stage of E, replaces its partition and returns it as written."""
    df = stage_breakage(
        _t(spark, tables, "allocations"), _t(spark, tables, "subscriber_profile"),
        _t(spark, tables, "subscriber_cells"), _t(spark, tables, "breakage_rates"), run_date,
    )
    path = f"{tables_dir(spark, tables)}/stage_breakage"
    return _write_stage(spark, df, path, STAGE_BREAKAGE_SCHEMA, dates.event_date(run_date))


def revenue_breakage_job(spark: SparkSession, tables: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    staged = stage_breakage_job(spark, tables, run_date)
    usage = revenue_data_usage_job(spark, tables, run_date)
    return revenue_breakage(
        staged, usage, _t(spark, tables, "billed_revenue"), _t(spark, tables, "breakage_rates"), run_date
    )


def revenue_non_usage_job(spark: SparkSession, tables: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Non-usage bundle revenue of E from the written non-usage stage, with price plans."""
    plans = _t(spark, tables, "price_plans")
    snapshot, offers = plans.where(F.col("feed") == "snapshot"), order_offers(plan_feeds(plans), run_date)
    return revenue_non_usage(stage_non_usage_job(spark, tables, run_date), snapshot, offers, run_date)


def plan_feeds(plans: DataFrame) -> dict[str, DataFrame]:
    """The order feeds inside the price-plan table, as :func:`order_offers` takes them."""
    flag = F.col("pre_post_flag").try_cast("int").alias("pre_post_flag")
    common = ["status", "redeem_state", "bid_flag", "processing_code", "trx_date", "event_date"]
    named = {"charging": ("chg", "charging_id", "provider_id"), "voucher": ("evoucher", "dc_order_id", "offer_id"), "recharge": ("ngrs", "dc_orderid", "offer_id")}
    return {
        name + suffix: plans.where((F.col("feed") == feed) & (F.col("rejected") == rejected)).select(
            F.col("order_id").alias(order), F.col("offer_id").alias(offer), flag, *common
        )
        for name, (feed, order, offer) in named.items()
        for suffix, rejected in (("", False), ("_reject", True))
    }


def order_offers_job(spark: SparkSession, tables: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """The offers of all package orders of the month to date."""
    return order_offers(plan_feeds(_t(spark, tables, "price_plans")), run_date)


def non_usage_price_plans(staged: DataFrame, snapshot: DataFrame, offers: DataFrame, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """The price plans of each prepaid non-usage purchase: the subscriber's on E, else those of its order."""
    e = dates.event_date(run_date)
    bought = staged.where(~F.lower("brand").eqNullSafe(POSTPAID_BRAND)).select("transaction_id", "msisdn").distinct()
    plans = snapshot.where(F.col("event_date") == e).select("msisdn", F.col("provider_id").alias("_plan")).distinct()
    orders = offers.select(F.col("order_id").alias("_order"), F.col("offer_id").alias("_offer")).distinct()
    met = bought.join(plans, "msisdn", "left").join(orders, F.substring("transaction_id", 1, 32) == F.col("_order"), "left")
    return met.select("transaction_id", "msisdn", leading_int(F.coalesce("_plan", "_offer")).alias("price_plan_id")).distinct()


def non_usage_price_plans_job(spark: SparkSession, tables: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    plans = _t(spark, tables, "price_plans")
    staged, snapshot = stage_non_usage_job(spark, tables, run_date), plans.where(F.col("feed") == "snapshot")
    return non_usage_price_plans(staged, snapshot, order_offers(plan_feeds(plans), run_date), run_date)


def revenue_seized_job(spark: SparkSession, tables: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    return revenue_seized(_t(spark, tables, "seizures"), run_date)


def revenue_expiry_job(spark: SparkSession, tables: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    return revenue_expiry(_t(spark, tables, "balances"), run_date)


def revenue_overusage_job(spark: SparkSession, tables: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    return revenue_overusage(_t(spark, tables, "balances"), run_date)


def revenue_accrual_job(spark: SparkSession, tables: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    return revenue_accrual(_t(spark, tables, "accruals"), run_date)


def _write_sources(df: DataFrame, path: str, run_date: str, *sources: str) -> None:
    """Replaces the day's slices of ``sources`` with the rows of ``df``, which is computed once."""
    day = {"load_date": run_date, "event_date": dates.event_date(run_date)}
    replace_slices(df, path, LEDGER_PARTITIONS, [day | {"source": s} for s in sources])


def write_daily_ledger(spark: SparkSession, tables: str, run_date: str, path: str) -> None:
    """Writes the day's ledger slices, each (event_date, source) replaced across all load dates.

    The usage sources are written first; the digital-net and breakage jobs
    then read those written slices, as a scheduler running the jobs
    separately would.  Slices of other load dates for the same event date are
    cleared, so the table holds one copy of each slice.
    """
    e = dates.event_date(run_date)
    _write_sources(revenue_charging_job(spark, tables, run_date), path, run_date, "CHG")
    _write_sources(revenue_data_usage_job(spark, tables, run_date), path, run_date, "UPCC-SEIZED", "UPCC_USAGE")
    _write_sources(revenue_pay_per_use_job(spark, tables, run_date), path, run_date, "PAYU")

    written = read_back(spark, path, LEDGER_SCHEMA).where(
        (F.col("load_date") == run_date) & (F.col("event_date") == e)
    )
    booked = written.where(F.col("source").isin(USAGE_SOURCES))
    nbp = revenue_digital_net(
        _t(spark, tables, "billed_revenue"), _t(spark, tables, "product_catalog"), booked, run_date
    )
    _write_sources(nbp, path, run_date, "WISDOM-NBP")

    staged = stage_breakage_job(spark, tables, run_date)
    seized = written.where(F.col("source") == "UPCC-SEIZED")
    brk = revenue_breakage(staged, seized, _t(spark, tables, "billed_revenue"), _t(spark, tables, "breakage_rates"), run_date)
    _write_sources(brk, path, run_date, "BREAKAGE", "BREAKAGE-SEIZED")

    stale = existing_partitions(
        spark, path, LEDGER_SCHEMA, ["load_date", "source"],
        (F.col("event_date") == e) & (F.col("load_date") != run_date) & F.col("source").isin(DAILY_SOURCES),
    )
    for load_date, source in stale:
        clear_partition(spark, path, {"load_date": load_date, "event_date": e, "source": source}, LEDGER_SCHEMA)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    return read_back(spark, path, LEDGER_SCHEMA).select(*[f.name for f in LEDGER_SCHEMA.fields])


def daily_revenue_ledger_job(spark: SparkSession, tables: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """One day's ledger from every recognised source, written and read back."""
    path = ledger_path(spark, tables)
    write_daily_ledger(spark, tables, run_date, path)
    e = dates.event_date(run_date)
    return read_ledger(spark, path).where((F.col("event_date") == e) & F.col("source").isin(DAILY_SOURCES))


def revenue_backfill_job(
    spark: SparkSession, tables: str, first: str = "2024-06-03", last: str = "2024-06-09"
) -> DataFrame:
    """Runs the daily ledger for each run date from ``first`` to ``last``.

    A run that was stopped goes on after its last finished day if its input is
    still the same.  A day is recorded only after all of its slices are
    written, so one interrupted half-way is redone and its slices are replaced,
    never doubled.  A run after one that ended does all days anew.

    A day's slices are many small jobs that leave most cores idle.  Days share
    no slice, so several are written at once.
    """
    path = ledger_path(spark, tables)
    run = ResumableRun(spark, path, f"{first} to {last}", input_state(*(_t(spark, tables, t) for t in LEDGER_INPUTS)))
    with ThreadPoolExecutor(DAYS_AT_ONCE) as pool:
        begun = {pool.submit(write_daily_ledger, spark, tables, d, path): d for d in dates.days(first, last) if not run.done(d)}
        failed = None
        for day in as_completed(begun):
            if day.cancelled():
                continue
            if day.exception() is None:
                run.finish(begun[day])
            elif failed is None:
                failed = day
                for waiting in begun:
                    waiting.cancel()  # days under way end and are recorded, no further one begins
    if failed is not None:
        failed.result()
    run.end()
    events = [dates.event_date(d) for d in dates.days(first, last)]
    return read_ledger(spark, path).where(F.col("event_date").isin(events) & F.col("source").isin(DAILY_SOURCES))


def daily_revenue_by_region(ledger: DataFrame) -> DataFrame:
    """Revenue per (event_date, region_sales, source) of a ledger, exact decimals."""
    return ledger.groupBy("event_date", "region_sales", "source").agg(
        F.sum("rev_per_usage").cast("decimal(38,15)").alias("rev"),
        F.sum("rev_seized").cast("decimal(38,15)").alias("seized"),
        F.sum(F.col("trx").cast("bigint")).alias("trx"),
        F.count(F.lit(1)).alias("rows"),
    )


def daily_revenue_by_region_job(spark: SparkSession, tables: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    return daily_revenue_by_region(daily_revenue_ledger_job(spark, tables, run_date))


LEDGER_PARTITION_COLUMNS = LEDGER_PARTITIONS


def revenue_share_by_source_job(spark: SparkSession, tables: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    """Share of the day's written ledger rows per source, as a quality report."""
    from pelikan.operators.relational import share_by

    return share_by(daily_revenue_ledger_job(spark, tables, run_date), "source").select("source", "rows", "pct")
