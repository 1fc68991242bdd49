"""Joins, lookups, top-per-group and shares.

Every join here is an equi-join.  Spark decides by size in bytes whether a side
is broadcast or both are shuffled, with adaptive skew splitting.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def enrich(fact: DataFrame, dim: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left lookup on one or more keys; several matches fan out, none gives NULLs."""
    return fact.join(dim, list(on), "left")


def in_catalog(df: DataFrame, key: Column, catalog_keys: DataFrame, catalog_key: str) -> DataFrame:
    """Rows whose ``key`` appears among ``catalog_keys[catalog_key]`` (semi-join)."""
    keys = catalog_keys.select(F.col(catalog_key).alias("_catalog_key")).distinct()
    return df.join(keys, key == F.col("_catalog_key"), "left_semi")


def not_in_catalog(df: DataFrame, key: Column, catalog_keys: DataFrame, catalog_key: str) -> DataFrame:
    """The complement of :func:`in_catalog`; a NULL key is kept (anti-join)."""
    keys = catalog_keys.select(F.col(catalog_key).alias("_catalog_key")).distinct()
    return df.join(keys, key == F.col("_catalog_key"), "left_anti")


def fallback_lookup(primary: DataFrame, fallback: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Full outer join on ``key``; each column takes the primary value, else the fallback one."""
    p = primary.select(F.col(key).alias("_k_p"), *[F.col(c).alias(f"_p_{c}") for c in cols])
    f = fallback.select(F.col(key).alias("_k_f"), *[F.col(c).alias(f"_f_{c}") for c in cols])
    j = p.join(f, F.col("_k_p") == F.col("_k_f"), "full")
    return j.select(
        F.coalesce("_k_p", "_k_f").alias(key),
        *[F.coalesce(f"_p_{c}", f"_f_{c}").alias(c) for c in cols],
    )


def matches_of(lookup: DataFrame, keys: Sequence[str], on_duplicate: str = "fanout") -> DataFrame:
    """A lookup of distinct rows, ready to be joined on ``keys``, with several rows of a key treated as asked.

    ``fanout`` keeps them all, so a joined row appears once for each; ``pick``
    keeps the smallest; ``error`` fails the query, naming the key.  Rows whose
    key is NULL never match and are never an error.
    """
    if on_duplicate == "fanout":
        return lookup
    if on_duplicate not in ("pick", "error"):
        raise ValueError(f"on_duplicate is 'fanout', 'pick' or 'error', not {on_duplicate!r}")
    rest = [c for c in lookup.columns if c not in keys]
    row = F.min(F.struct(*rest))
    if on_duplicate == "error":
        known = F.greatest(*[F.col(k).isNull() for k in keys], F.lit(False)) == F.lit(False)
        name = F.concat(F.lit("several matches for "), F.to_json(F.struct(*keys)))
        row = F.when((F.count(F.lit(1)) > 1) & known, F.raise_error(name)).otherwise(row)
    return lookup.groupBy(*keys).agg(row.alias("_row")).select(*[c if c in keys else F.col("_row")[c].alias(c) for c in lookup.columns])


def keep_greatest(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Rows whose ``col`` equals the greatest value of their group; ties all stay."""
    w = Window.partitionBy(*keys)
    return df.withColumn("_best", F.max(col).over(w)).where(F.col(col) == F.col("_best")).drop("_best")


def top_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The single best row per group under a total ``order`` (Spark limits each window group early)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def best_by(keys: Sequence[str], order: Sequence[Column], values: Sequence[str]) -> list[Column]:
    """Aggregate expressions picking ``values`` from the row that is least under ``order``.

    Used with ``groupBy(keys).agg(...)``: the choice is a ``min`` of a struct,
    so it aggregates partially before the shuffle and a hot group never has
    to sit in one task.  ``order`` entries are columns already arranged so
    that smaller is better (negate to prefer larger values).
    """
    s = F.min(F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(v).alias(v) for v in values]))
    return [s.getField(v).alias(v) for v in values]


def union_feeds(*dfs: DataFrame) -> DataFrame:
    """Stacks feeds by column name, keeping duplicates; missing columns become NULL."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def share_by(df: DataFrame, col: str) -> DataFrame:
    """Rows and percentage of all rows (2 decimals) per value of ``col``, most frequent first.

    The per-value counts aggregate partially before the shuffle; the total is
    one number derived from those counts, so the table is read once.
    """
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy()
    out = counts.withColumn(
        "pct", F.round(F.col("rows") * F.lit(100.0) / F.sum("rows").over(w), 2)
    )
    return out.orderBy(F.col("rows").desc(), F.col(col).asc_nulls_first())


def distinct_keys(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """The distinct key tuples of a feed."""
    return df.select(*cols).distinct()
