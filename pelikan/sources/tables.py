"""Scans over the operator's tables.

Each table is a Parquet file or folder named after the table.  Filters written
on plain columns reach the Parquet reader as pushed filters, so a one-day scan
reads only the row groups (or partitions) of that day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads table ``name`` under ``root``."""
    return spark.read.parquet(table_path(root, name))


def scan_period(df: DataFrame, col: str, start: str, end: str | None = None) -> DataFrame:
    """Rows whose ``col`` lies in the inclusive range [start, end] (one value if end is None)."""
    c = F.col(col)
    if end is None or end == start:
        return df.where(c == F.lit(start))
    return df.where((c >= F.lit(start)) & (c <= F.lit(end)))


def latest_snapshot(df: DataFrame, col: str, as_of: str | None = None) -> DataFrame:
    """Rows carrying the greatest ``col`` value of the whole table (or the greatest up to ``as_of``).

    The maximum is one row, so the semi-join broadcasts it without a shuffle of ``df``.
    """
    base = df if as_of is None else df.where(F.col(col) <= F.lit(as_of))
    newest = base.agg(F.max(col).alias("_newest"))
    return base.join(F.broadcast(newest), F.col(col) == F.col("_newest"), "left_semi")


def read_lookup_csv(spark: SparkSession, path: str, schema: StructType | str, sep: str = ",") -> DataFrame:
    """Loads a headed CSV lookup from a file, a folder of files or an object-store path.

    The schema is declared, never inferred, so a lookup reads the same way on
    every run and malformed values become NULL instead of changing types.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("sep", sep)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def conform_schema(df: DataFrame, schema: StructType, rename: dict[str, str] | None = None) -> DataFrame:
    """Selects, renames, casts and orders columns to ``schema``.

    Missing columns become NULL; values that do not convert become NULL
    (``try_cast``) rather than failing the load.
    """
    rename = rename or {}
    present = set(df.columns)
    source_of = {v: k for k, v in rename.items()}
    cols: list[Column] = []
    for field in schema.fields:
        src = source_of.get(field.name, field.name)
        if src in present:
            cols.append(F.col(src).try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)
