"""Shared pieces of the streaming jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pelikan.session import tables_dir
from pelikan.sources.tables import table_path


def stream_table(spark: SparkSession, tables: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table read as a stream of arriving Parquet files, with the schema of what is there now."""
    path = table_path(tables, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if "://" not in path and os.path.isfile(path):
        # a single-file table: watch its folder for that file name
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def stream_dir(spark: SparkSession, tables: str, name: str) -> str:
    """Folder of a stream's sink and checkpoint, beside the written tables."""
    return f"{tables_dir(spark, tables)}/streams/{name}"
