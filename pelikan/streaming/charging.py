"""Running prepaid charging revenue per event date and sales region.

The stream aggregates charging rows as files arrive.  No watermark is set:
rows arriving late for an old event date still count, and the state is one
row per (event date, region), which grows with days, not with rows.  Every
micro-batch rewrites the sink table with the full, updated totals
(``complete`` mode), so replaying a batch after a failure is harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pelikan.functions.revenue_fields import fill_unknown
from pelikan.streaming.common import stream_dir, stream_table


def daily_region_totals(charging: DataFrame) -> DataFrame:
    """Totals per (event_date, region_sales) of prepaid rows; NULL or '' region is 'UNKNOWN'."""
    c = charging.where(F.col("pre_post_flag") == 1).select(
        "event_date", fill_unknown(F.col("region_sales")).alias("region_sales"), "rev_per_usage", "call_duration"
    )
    return c.groupBy("event_date", "region_sales").agg(
        F.sum("rev_per_usage").cast("decimal(38,15)").alias("rev"),
        F.sum("call_duration").cast("bigint").alias("dur"),
        F.count(F.lit(1)).alias("rows"),
    )


def run_charging_totals(spark: SparkSession, stream: DataFrame, sink: str, checkpoint: str) -> None:
    """Runs the totals stream over everything available, then stops (restartable from ``checkpoint``)."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(sink)

    q = (
        daily_region_totals(stream).writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def charging_stream_daily_revenue_job(spark: SparkSession, tables: str) -> DataFrame:
    base = stream_dir(spark, tables, "charging_daily_revenue")
    sink, checkpoint = f"{base}/totals", f"{base}/_checkpoint"
    run_charging_totals(spark, stream_table(spark, tables, "charging"), sink, checkpoint)
    return spark.read.parquet(sink)
