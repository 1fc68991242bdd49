"""A very active subscriber does not make the pings be read twice."""

from __future__ import annotations

from pyspark.sql import functions as F

from pelikan.plans.mobility import geocode_pings, stationary_pings


def test_pings_of_a_busy_month_are_read_once(spark):
    n = 200_001  # made-up fixes of one subscriber, one every ten seconds from a Friday on
    pings = spark.range(n).select(
        F.lit(1).cast("long").alias("hash_msisdn"), F.lit("2024-03-01").alias("calling_date"),
        F.timestamp_seconds(F.lit(1709251200) + F.col("id") * 10).cast("timestamp_ntz").alias("datetime"),
        F.lit("-6.2").alias("latitude"), F.lit("106.8").alias("longitude"),
    )
    cells = spark.createDataFrame([], "h3_10 string, kab string, kec string")
    still = stationary_pings(geocode_pings(pings, cells), pings=pings)
    assert still._jdf.queryExecution().optimizedPlan().toString().count("Range (") == 1
    weekdays = pings.where(F.weekday("datetime") < 5).count()
    assert still.count() == weekdays - 1  # the first fix has no speed
