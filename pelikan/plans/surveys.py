"""Survey scores by where the respondents are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pelikan.sources.tables import read_table

PROMOTER, DETRACTOR = 9, 6


def nps_by_region(feedback: DataFrame, cells: DataFrame) -> DataFrame:
    """Net promoter score of each day's survey answers by sales region.

    An answer belongs to the region of the newest location snapshot up to its
    day; of several cells in it the greatest ``lacci_id`` counts.  Without a
    location the region is 'UNKNOWN'.  Copies of an answer count once.
    """
    scored = feedback.where((F.col("kind") == "tnps") & F.col("tnps_score").between(0, 10))
    answers = scored.select("feedback_id", "event_date", "msisdn", "tnps_score").dropDuplicates(["feedback_id"])
    asked = answers.select("msisdn", "event_date").distinct()
    places = cells.groupBy("msisdn", F.col("event_date").alias("as_of"), "lacci_id").agg(F.min("region_sales").alias("region"))
    known = asked.join(places, "msisdn").where(F.col("as_of") <= F.col("event_date"))
    newest = known.groupBy("msisdn", "event_date").agg(F.max(F.struct("as_of", "lacci_id", "region"))["region"].alias("region"))
    region = F.when(F.col("region") != "", F.col("region")).otherwise(F.lit("UNKNOWN"))
    out = answers.join(newest, ["msisdn", "event_date"], "left").groupBy("event_date", region.alias("region")).agg(
        F.count(F.lit(1)).alias("surveys"),
        F.count_if(F.col("tnps_score") >= PROMOTER).alias("promoters"),
        F.count_if(F.col("tnps_score") <= DETRACTOR).alias("detractors"),
    )
    return out.withColumn("nps", 100.0 * (F.col("promoters") - F.col("detractors")) / F.col("surveys"))


def nps_by_region_job(spark: SparkSession, tables: str) -> DataFrame:
    return nps_by_region(read_table(spark, tables, "feedback"), read_table(spark, tables, "subscriber_cells"))
