"""The revenue ledger: its declared schema and the grouped aggregation every
revenue source goes through."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pelikan.types import schema_of

# Ledger columns in table order: (name, Spark SQL type).
LEDGER_COLUMNS: list[tuple[str, str]] = [
    ("trx_date", "string"), ("purchase_date", "string"), ("transaction_id", "string"),
    ("subs_id", "string"), ("msisdn", "string"), ("price_plan_id", "int"), ("brand", "string"),
    ("pre_post_flag", "tinyint"), ("cust_type_desc", "string"), ("cust_subtype_desc", "string"),
    ("customer_sub_segment", "string"), ("lac", "string"), ("ci", "string"), ("lacci_id", "string"),
    ("node", "string"), ("area_sales", "string"), ("region_sales", "string"), ("branch", "string"),
    ("subbranch", "string"), ("cluster_sales", "string"), ("provinsi", "string"), ("kabupaten", "string"),
    ("kecamatan", "string"), ("kelurahan", "string"), ("lacci_closing_flag", "tinyint"),
    ("sigma_business_id", "string"), ("sigma_rules_id", "string"), ("sku", "string"),
    ("l1_payu", "string"), ("l2_service_type", "string"), ("l3_allowance_type", "string"),
    ("l4_product_category", "string"), ("l5_product", "string"), ("l1_ias", "string"),
    ("l2_ias", "string"), ("l3_ias", "string"), ("commercial_name", "string"), ("channel", "string"),
    ("pack_validity", "string"), ("rev_per_usage", "decimal(38,15)"), ("rev_seized", "decimal(38,15)"),
    ("dur", "int"), ("trx", "int"), ("vol", "bigint"), ("cust_id", "int"), ("profile_name", "string"),
    ("quota_name", "string"), ("service_filter", "string"), ("price_plan_name", "string"),
    ("channel_id", "string"), ("site_id", "string"), ("site_name", "string"), ("region_hlr", "string"),
    ("city_hlr", "string"), ("load_date", "string"), ("event_date", "string"), ("source", "string"),
]
LEDGER_TYPES = dict(LEDGER_COLUMNS)
MEASURES = ["rev_per_usage", "rev_seized", "dur", "trx", "vol"]
DIMENSIONS = [c for c, _ in LEDGER_COLUMNS if c not in MEASURES]
LEDGER_SCHEMA = schema_of(LEDGER_COLUMNS)
LEDGER_PARTITIONS = ["load_date", "event_date", "source"]


def ledger_rows(
    df: DataFrame,
    dims: Mapping[str, Column],
    measures: Mapping[str, Column],
    constants: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Aggregates a mapped feed into ledger rows.

    ``dims`` maps ledger dimensions to expressions over ``df``; ``constants``
    holds dimensions that are the same on every row (run dates, source, blank
    text), which are added after the aggregation so they never travel through
    the shuffle.  Dimensions in neither get ``''`` for text and NULL
    otherwise.  ``measures`` maps measure names to aggregate expressions;
    measures not given are 0.  Output columns have the ledger's order and types.
    """
    constants = dict(constants or {})
    grouped = [dims[c].alias(c) for c in DIMENSIONS if c in dims]
    agg = df.groupBy(*grouped).agg(*[m.alias(n) for n, m in measures.items()])
    out = []
    for c, t in LEDGER_COLUMNS:
        if c in dims or c in measures:
            expr = F.col(c)
        elif c in constants:
            expr = constants[c]
        elif c in MEASURES:
            expr = F.lit(0)
        elif t == "string":
            expr = F.lit("")
        else:
            expr = F.lit(None)
        out.append(expr.try_cast(t).alias(c) if c in ("dur", "trx", "vol") else expr.cast(t).alias(c))
    return agg.select(*out)


def empty_ledger(spark) -> DataFrame:
    return spark.createDataFrame([], LEDGER_SCHEMA)
