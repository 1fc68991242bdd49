"""Feedback cleaned as it arrives, each feedback id passed on once.

Repeated deliveries are exact copies, so the stream keeps the ids it has seen
in its state store (checkpointed with the progress) and drops repeats, then
cleans the text exactly like the batch job.  For very long-running streams a
RocksDB state store keeps the id set off the JVM heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pelikan.plans.feedback import clean_text
from pelikan.streaming.common import stream_dir, stream_table
from pelikan.types import schema_of


def run_feedback_cleaning(stream: DataFrame, sink: str, checkpoint: str) -> None:
    cleaned = clean_text(stream.dropDuplicates(["feedback_id"]))
    q = (
        cleaned.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("event_date")
        .outputMode("append")
        .trigger(availableNow=True)
        .start(sink)
    )
    q.awaitTermination()


def feedback_stream_cleaning_job(spark: SparkSession, tables: str) -> DataFrame:
    base = stream_dir(spark, tables, "feedback_cleaned")
    sink, checkpoint = f"{base}/table", f"{base}/_checkpoint"
    run_feedback_cleaning(stream_table(spark, tables, "feedback"), sink, checkpoint)
    schema = schema_of("feedback_id string, kind string, clean_text string, event_date string")
    return spark.read.schema(schema).parquet(sink).select("feedback_id", "kind", "event_date", "clean_text")
