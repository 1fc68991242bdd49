"""Pings geocoded as they arrive and appended to a table partitioned by arrival date.

The Parquet file sink records committed batches in its metadata log, so a
restarted stream neither loses nor repeats rows; readers of the sink folder
see only committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pelikan.plans.mobility import geocode_pings
from pelikan.sources.tables import read_table
from pelikan.streaming.common import stream_dir, stream_table
from pelikan.types import schema_of

GEOCODED_SCHEMA = schema_of(
    "msisdn string, calling_date string, datetime timestamp_ntz, latitude double, longitude double, "
    "h3_10 string, h3_8 string, kab string, kec string"
)


def run_pings_geocode(stream: DataFrame, cell_map: DataFrame, sink: str, checkpoint: str) -> None:
    q = (
        geocode_pings(stream, cell_map).writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("calling_date")
        .outputMode("append")
        .trigger(availableNow=True)
        .start(sink)
    )
    q.awaitTermination()


def pings_stream_geocode_job(spark: SparkSession, tables: str) -> DataFrame:
    base = stream_dir(spark, tables, "pings_geocoded")
    sink, checkpoint = f"{base}/table", f"{base}/_checkpoint"
    run_pings_geocode(stream_table(spark, tables, "pings"), read_table(spark, tables, "cell_map"), sink, checkpoint)
    return spark.read.schema(GEOCODED_SCHEMA).parquet(sink).select(*[f.name for f in GEOCODED_SCHEMA.fields])
