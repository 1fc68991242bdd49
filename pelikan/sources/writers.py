"""Writers that make reruns idempotent.

Tables are plain Parquet folders laid out by partition columns
(``k=v/`` directories).  A job owns one or more *slices*: the partitions it
computes in a run.  :func:`replace_partition` asks Spark to overwrite exactly
that slice, so a rerun leaves one copy and a run whose slice is now empty
still clears it.  Nothing here deletes files itself: all removal is Spark's
overwrite of the slice being written.

Progress of restartable jobs is kept as rows in a ``_progress`` table beside
the data (folders starting with ``_`` are invisible to partition discovery).
The last row of a unit tells what its data was made from; it is written only
after the data is committed, so a unit that failed half-way, or whose input or
parameters have changed, is redone.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException


def _slice_path(path: str, static: Mapping[str, str]) -> str:
    parts = [f"{k}={v}" for k, v in static.items()]
    return "/".join([path.rstrip("/"), *parts])


def replace_partition(
    df: DataFrame,
    path: str,
    static: Mapping[str, str],
    by: Iterable[str] = (),
    max_records_per_file: int = 5_000_000,
    near: Iterable[str] = (),
) -> None:
    """Overwrites the slice ``static`` (for example ``{"event_date": E}``) of the table at ``path``.

    ``df`` may still carry the static columns; they are dropped because the
    folder names hold them.  ``by`` partitions the slice further.  The
    ``rebalance`` hint lets adaptive execution split a hot partition value over
    several tasks and merge small ones, so file counts stay bounded.  Rows
    equal in ``near``, such as those of one subscriber, are written next to
    each other, where they compress well.
    """
    by, near = list(by), list(near)
    data = df.drop(*static.keys())
    if by or near:
        data = data.hint("rebalance", *by, *near)
    else:
        data = data.hint("rebalance")
    writer = data.write.mode("overwrite").option("maxRecordsPerFile", max_records_per_file)
    if by:
        writer = writer.partitionBy(*by)
    writer.parquet(_slice_path(path, static))


def overwrite_partitions(df: DataFrame, path: str, by: Iterable[str], max_records_per_file: int = 5_000_000) -> None:
    """Replaces only the partitions that ``df`` has rows for (dynamic partition overwrite)."""
    by = list(by)
    (
        df.hint("rebalance", *by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy(*by)
        .parquet(path)
    )


def replace_slices(df: DataFrame, path: str, by: Sequence[str], slices: Sequence[Mapping[str, str]]) -> None:
    """Replaces several partitions in one write; ``slices`` gives each one's values of the columns ``by``.

    ``df`` is computed once.  Its rows are counted on the way, so partitions
    that got none are emptied too; rows of other partitions are not written.
    """
    inside = [reduce(and_, [F.col(c) == F.lit(s[c]) for c in by]) for s in slices]
    counted = Observation()
    rows = df.where(reduce(or_, inside)).observe(counted, *[F.count_if(c).alias(str(i)) for i, c in enumerate(inside)])
    overwrite_partitions(rows, path, by)
    for i, static in enumerate(slices):
        if not counted.get[str(i)]:
            clear_partition(df.sparkSession, path, static, df.schema)


def append_partitions(df: DataFrame, path: str, by: Iterable[str], max_records_per_file: int = 5_000_000) -> None:
    """Appends partitioned, Snappy-compressed output with a bounded file count."""
    by = list(by)
    (
        df.hint("rebalance", *by)
        .write.mode("append")
        .option("compression", "snappy")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy(*by)
        .parquet(path)
    )


def clear_partition(spark: SparkSession, path: str, static: Mapping[str, str], schema: StructType) -> None:
    """Overwrites a slice with no rows, so reading the table no longer returns it."""
    keep = StructType([f for f in schema.fields if f.name not in static])
    spark.createDataFrame([], keep).write.mode("overwrite").parquet(_slice_path(path, static))


def read_back(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Reads a written table with its declared schema (partition values keep their text form)."""
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def existing_partitions(spark: SparkSession, path: str, schema: StructType, cols: list[str], where=None) -> list[tuple]:
    """Distinct partition values present in a written table (empty if it does not exist yet).

    Only partition columns are read, so this is a listing of folders and
    footers, not a scan of the data.
    """
    try:
        df = read_back(spark, path, schema)
    except AnalysisException:
        return []
    if where is not None:
        df = df.where(where)
    try:
        return [tuple(r) for r in df.select(*cols).distinct().collect()]
    except AnalysisException:
        return []


_PROGRESS = "unit string, state string, at timestamp"


def input_state(*tables: DataFrame) -> str:
    """A fingerprint of the files behind ``tables``; it changes when files arrive, go or are rewritten.

    Only the files' names, sizes and times are read, never their rows.
    """
    states = []
    for table in tables:
        files = table.inputFiles()
        listed = table.sparkSession.read.format("binaryFile").option("recursiveFileLookup", True).load(files) if files else None
        state = listed and listed.agg(F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)"))).first()[0]
        states.append(str(state))
    return "/".join(states)


def unit_states(spark: SparkSession, path: str) -> dict[str, str]:
    """The last recorded state of every unit of work on the table at ``path``."""
    try:
        df = spark.read.schema(_PROGRESS).parquet(f"{path.rstrip('/')}/_progress")
        return {r["unit"]: r["state"] for r in df.groupBy("unit").agg(F.max_by("state", "at").alias("state")).collect()}
    except AnalysisException:
        return {}


def mark(spark: SparkSession, path: str, units: Sequence[str], state: str) -> None:
    """Records the state of units: what their data was made from, once it is committed, or that it is being replaced."""
    row = spark.createDataFrame([(u,) for u in units], "unit string").select("unit", F.lit(state).alias("state"), F.current_timestamp().alias("at"))
    row.coalesce(1).write.mode("append").parquet(f"{path.rstrip('/')}/_progress")


class ResumableRun:
    """A run over several units that can be stopped: the next call goes on with it, but only if it is the same run.

    A run that has ended is never gone on with; calling it again does all of it anew.
    """

    def __init__(self, spark: SparkSession, path: str, name: str, made_from: str) -> None:
        self.spark, self.path, self.name = spark, path, name
        self.states = unit_states(spark, path)
        state = self.states.get(name, "")
        self.id = state if state.startswith(f"open {made_from} ") else f"open {made_from} {uuid.uuid4().hex}"
        if self.id != state:
            mark(spark, path, [name], self.id)

    def done(self, unit: str) -> bool:
        return self.states.get(f"{self.name}/{unit}") == self.id

    def finish(self, unit: str) -> None:
        mark(self.spark, self.path, [f"{self.name}/{unit}"], self.id)

    def end(self) -> None:
        mark(self.spark, self.path, [self.name], "ended")
