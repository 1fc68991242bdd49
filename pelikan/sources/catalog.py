"""Partitioned tables in the session's catalog: created once, added to by slices, listed by partition.

A slice is what one load brings, such as the rows that arrived on a day.  It is
the table's last partition column, below the columns that queries filter by, so
a load adds to partitions that are already there, and loading a slice again
replaces that slice in all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pelikan.sources.writers import append_partitions, clear_partition, overwrite_partitions

#: The partition of rows whose partition column is NULL.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def ensure_table(spark: SparkSession, name: str, like: DataFrame, by: Sequence[str], path: str) -> DataFrame:
    """The catalog table ``name`` over Parquet files at ``path``, with the columns of ``like``.

    A catalog that has lost the table, such as that of a new session, finds its partitions again.
    """
    if not spark.catalog.tableExists(name):
        like.limit(0).write.partitionBy(*by).mode("append").parquet(path)  # makes the folder of a new table
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in like.schema)
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY ({', '.join(by)}) LOCATION '{path}'")
    refresh(spark, name)
    return spark.table(name)


def refresh(spark: SparkSession, name: str) -> None:
    """Makes the catalog see partitions that writers have added."""
    spark.sql(f"MSCK REPAIR TABLE {name}")
    spark.catalog.refreshTable(name)


def partitions(spark: SparkSession, name: str) -> DataFrame:
    """The table's partitions as the catalog lists them, a column for each partition column; no data is read."""
    listed = spark.sql(f"SHOW PARTITIONS {name}")
    by = [c.name for c in spark.catalog.listColumns(name) if c.isPartition]
    parts = F.split("partition", "/")
    return listed.select(*[F.url_decode(F.substring_index(parts[i], "=", -1)).alias(c) for i, c in enumerate(by)])


def recent_partitions(spark: SparkSession, name: str, count: int = 10) -> list[str]:
    """The newest values of the first partition column."""
    listed = partitions(spark, name)
    first = listed.columns[0]
    return [r[0] for r in listed.select(first).distinct().orderBy(F.desc(first)).limit(count).collect()]


def add_slices(df: DataFrame, name: str, path: str, by: Sequence[str], slices: Sequence[str]) -> None:
    """Puts the rows of ``slices`` (values of the last column of ``by``) into the table, each slice once.

    New slices are appended to the partitions that are there.  If the table has
    one of them already, also from a load that was stopped, all are replaced,
    and partitions that have no row of them any more are emptied.  Each
    partition gets one file for each ``maxRecordsPerFile`` rows that the load
    brings to it, or a few if it is large enough to be written by several tasks.
    """
    spark = df.sparkSession
    before = partitions(spark, name).where(F.col(by[-1]).isin(list(slices)))
    if before.isEmpty():
        append_partitions(df, path, by)
    else:
        overwrite_partitions(df, path, by)
        now = df.select(*[F.coalesce(F.col(c).cast("string"), F.lit(NULL_PARTITION)).alias(c) for c in by]).distinct()
        for gone in before.join(now, list(by), "left_anti").collect():  # only where the input has shrunk
            clear_partition(spark, path, gone.asDict(), df.schema)
    refresh(spark, name)
