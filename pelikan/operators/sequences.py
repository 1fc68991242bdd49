"""Ordered scans over per-subscriber sequences that survive hot keys.

A plain ``Window.partitionBy(id).orderBy(ts)`` puts every row of one
subscriber in one task; a single very active subscriber (a tenth or a third of
all rows) then serialises the job.  The scans here split such a key's sequence
into *buckets* (for example the calendar day of the timestamp), do the work
inside ``(key, bucket)`` partitions, and stitch the buckets together through
a small per-bucket summary:

* :func:`with_buckets` — buckets for the keys that need them, NULL for all others;
* :func:`with_neighbours` — values of the previous and next row (lag / lead);
* :func:`running_count` — a running sum of a 0/1 flag (run and session ids);
* :func:`run_numbers` — the number of the run of equal values a row belongs to;
* :func:`run_bounds` — least start and greatest end per run;
* :func:`packed` and :func:`unpacked` — wide rows made cheap to sort and scan.

A key whose bucket is NULL stays whole and needs no summary; if all keys stay
whole, no plan holds a summary, so stacked scans read their input once.  Summaries are
broadcast, so the rows themselves are shuffled once for any number of scans
whose ``bucket`` names the same column.  The bucket must never decrease along the order
within a key.  Results equal those of the unsplit window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from pelikan.operators.lineage import cut_lineage

_B, _REST = "_bucket", "_rest"

#: A key with more rows than this is split into buckets.
WHOLE_KEY_ROWS = 200_000


def with_buckets(
    df: DataFrame, keys: Sequence[str], bucket: Column, name: str, most: int = WHOLE_KEY_ROWS,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Adds ``name``: the row's ``bucket`` if its key has more than ``most`` rows, else NULL.

    Rows are counted at once, in ``counted`` if given: rows with the same keys
    that are cheaper to read, such as those ``df`` is made from.  Few keys can
    have so many rows, so their list is broadcast.  Rows that have ``name``
    from an earlier step keep it.
    """
    if name in df.columns:
        return _all_whole(df, name, df.schema[name].dataType) if keys_whole(df, name) else df
    rows = df if counted is None else counted
    busy = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > most)
    found = busy.collect()
    if not found:
        return _all_whole(df, name, df.select(bucket).schema[0].dataType)
    d = df.join(F.broadcast(df.sparkSession.createDataFrame(found, busy.schema)), list(keys), "left")
    return d.withColumn(name, F.when(F.col("_rows").isNotNull(), bucket)).drop("_rows")


def _all_whole(df: DataFrame, name: str, kind: DataType) -> DataFrame:
    others = [F.col(f"`{c}`") for c in df.columns if c != name]
    return df.select(*others, F.lit(None).cast(kind).alias(name, metadata={"whole": True}))


def keys_whole(df: DataFrame, bucket: str) -> bool:
    """Whether :func:`with_buckets` found no key to split."""
    return df.schema[bucket].metadata.get("whole", False)


def cut_if_split(df: DataFrame, bucket: str) -> DataFrame:
    """Cuts the lineage between stacked scans if keys are split: only then does each repeat its input's plan."""
    return df if keys_whole(df, bucket) else cut_lineage(df)


def _bucketed(df: DataFrame, bucket: Column | str) -> tuple[DataFrame, str]:
    """The rows with their bucket, and the name of its column."""
    return (df, bucket) if isinstance(bucket, str) else (df.withColumn(_B, bucket), _B)


def packed(df: DataFrame, used: Sequence[str]) -> DataFrame:
    """``df`` with the columns that no scan has ``used`` in one struct, until :func:`unpacked`.

    Each sort and window copies its rows column by column; a struct is copied at once.
    """
    rest = [c for c in df.columns if c not in used]
    return df.select(*[c for c in df.columns if c in used], F.struct(*rest).alias(_REST)) if rest else df


def unpacked(df: DataFrame) -> DataFrame:
    """``df`` with the columns that :func:`packed` put away."""
    return df.select(*[c for c in df.columns if c != _REST], f"{_REST}.*") if _REST in df.columns else df


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column | str,
    prev: Sequence[str] = (),
    next: Sequence[str] = (),
    prefix_prev: str = "prev_",
    prefix_next: str = "next_",
) -> DataFrame:
    """Adds ``prev_<c>`` for ``c`` in ``prev`` and ``next_<c>`` for ``c`` in ``next``.

    ``order`` should be total within a key; the value columns are appended
    as final tie-breakers so the in-bucket order and the bucket edges agree.
    """
    keys, prev, next = list(keys), list(prev), list(next)
    ordcols = list(dict.fromkeys(list(order) + prev + next))
    d, b = _bucketed(df, bucket)

    edge = F.struct(*[F.col(c).alias(f"_e{i}") for i, c in enumerate(ordcols)])
    edges = d.where(F.col(b).isNotNull()).groupBy(*keys, b).agg(F.min(edge).alias("_first"), F.max(edge).alias("_last"))
    wb = Window.partitionBy(*keys).orderBy(b)
    edges = edges.select(
        *keys, b,
        F.lag("_last").over(wb).alias("_prev_last"),
        F.lead("_first").over(wb).alias("_next_first"),
    )

    w = Window.partitionBy(*keys, b).orderBy(*ordcols)
    cols = [F.lag(F.lit(True)).over(w).alias("_has_prev")] if prev else []
    cols += [F.lead(F.lit(True)).over(w).alias("_has_next")] if next else []
    cols += [F.lag(c).over(w).alias(f"_lag_{c}") for c in prev]
    cols += [F.lead(c).over(w).alias(f"_lead_{c}") for c in next]
    d = d.select("*", *cols).join(F.broadcast(edges), [*keys, b], "left")
    idx = {c: i for i, c in enumerate(ordcols)}
    out = [
        F.when(F.col("_has_prev").isNull(), F.col("_prev_last").getField(f"_e{idx[c]}"))
        .otherwise(F.col(f"_lag_{c}"))
        .alias(f"{prefix_prev}{c}")
        for c in prev
    ]
    out += [
        F.when(F.col("_has_next").isNull(), F.col("_next_first").getField(f"_e{idx[c]}"))
        .otherwise(F.col(f"_lead_{c}"))
        .alias(f"{prefix_next}{c}")
        for c in next
    ]
    helper = ["_has_prev", "_has_next", "_prev_last", "_next_first", _B]
    helper += [f"_lag_{c}" for c in prev] + [f"_lead_{c}" for c in next]
    return d.select("*", *out).drop(*helper)


def running_count(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column | str,
    flag: Column,
    name: str,
) -> DataFrame:
    """Adds ``name`` = running sum of the 0/1 ``flag`` along ``order``, this row included."""
    keys = list(keys)
    d, b = _bucketed(df, bucket)
    d = d.withColumn("_flag", flag.cast("bigint"))
    totals = d.where(F.col(b).isNotNull()).groupBy(*keys, b).agg(F.sum("_flag").alias("_total"))
    wb = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*keys, b, F.sum("_total").over(wb).alias("_offset"))
    w = Window.partitionBy(*keys, b).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn("_inside", F.sum("_flag").over(w)).join(F.broadcast(totals), [*keys, b], "left")
    count = F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_inside")
    return d.withColumn(name, count).drop("_flag", "_inside", "_offset", _B)


def run_bounds(
    df: DataFrame,
    run_keys: Sequence[str],
    start: str,
    end: str,
    first_name: str,
    last_name: str,
    where: Column | None = None,
    bucket: Column | str | None = None,
) -> DataFrame:
    """Adds the least ``start`` and greatest ``end`` of each run.

    With ``where``, only the rows it selects take part and get bounds.  Without
    ``bucket`` the bounds are grouped and joined back on the run key.  With it,
    rows stay where scans over the same bucket left them: bounds are taken
    inside each bucket, and only runs that go on over several buckets are
    looked up.  Each bucket edge is crossed by one run at most, so they are few.
    """
    run_keys = list(run_keys)
    s, e = F.col(start), F.col(end)
    if where is not None:
        s, e = F.when(where, s), F.when(where, e)
    bounds = [F.min(s).alias("_first"), F.max(e).alias("_last")]
    if bucket is None:
        d = df.join(df.groupBy(*run_keys).agg(*bounds), run_keys, "left")
        first, last = F.col("_first"), F.col("_last")
    else:
        d, b = _bucketed(df, bucket)
        split = d.where(F.col(b).isNotNull()).groupBy(*run_keys).agg(*bounds, F.min(b).alias("_b0"), F.max(b).alias("_b1"))
        split = split.where(F.col("_b0") != F.col("_b1")).drop("_b0", "_b1")
        w = Window.partitionBy(*run_keys, b)
        d = d.withColumns({"_s": F.min(s).over(w), "_e": F.max(e).over(w)}).join(F.broadcast(split), run_keys, "left")
        first, last = F.coalesce("_first", "_s"), F.coalesce("_last", "_e")
    if where is not None:
        first, last = F.when(where, first), F.when(where, last)
    return d.withColumns({first_name: first, last_name: last}).drop(_B, "_s", "_e", "_first", "_last")


def change_flag(current: Column, previous: Column, null_is_change: bool = False) -> Column:
    """1 where ``current`` differs from ``previous``; a NULL comparison is no change unless asked."""
    differs = current != previous
    if null_is_change:
        return F.when(~current.eqNullSafe(previous), 1).otherwise(0)
    return F.when(differs, 1).otherwise(0)


def run_numbers(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket: Column | str,
    value: Column,
    name: str,
) -> DataFrame:
    """Adds ``name``: the number of the run of equal ``value`` each row belongs to, from 0.

    A run starts wherever ``value`` differs from the previous row's (a NULL
    comparison is no change; the first row of a key starts run 0).  Same
    result as :func:`with_neighbours` followed by :func:`running_count`, in
    one pass: each (key, bucket) reports its first and last value and its
    inner changes, and one small per-key window over those summaries yields
    each bucket's offset.
    """
    keys = list(keys)
    d, b = _bucketed(df, bucket)
    d = d.withColumn("_rv", value)
    ordcols = list(dict.fromkeys(list(order) + ["_rv"]))
    w = Window.partitionBy(*keys, b).orderBy(*ordcols)
    changed = F.coalesce(F.col("_rv") != F.lag("_rv").over(w), F.lit(False)).cast("bigint")
    d = d.withColumn("_chg", changed)
    edge = F.struct(*[F.col(c).alias(f"_e{i}") for i, c in enumerate(ordcols)])
    last = len(ordcols) - 1
    summary = d.where(F.col(b).isNotNull()).groupBy(*keys, b).agg(
        F.min(edge).getField(f"_e{last}").alias("_first_v"),
        F.max(edge).getField(f"_e{last}").alias("_last_v"),
        F.sum("_chg").alias("_inner"),
    )
    wb = Window.partitionBy(*keys).orderBy(b)
    summary = summary.withColumn(
        "_edge_chg", F.coalesce(F.col("_first_v") != F.lag("_last_v").over(wb), F.lit(False)).cast("bigint")
    )
    before = wb.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        *keys, b,
        (F.coalesce(F.sum(F.col("_inner") + F.col("_edge_chg")).over(before), F.lit(0)) + F.col("_edge_chg")).alias(
            "_offset"
        ),
    )
    d = d.withColumn("_inside", F.sum("_chg").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    d = d.join(F.broadcast(summary), [*keys, b], "left")
    number = F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_inside")
    return d.withColumn(name, number).drop(_B, "_rv", "_chg", "_inside", "_offset")
