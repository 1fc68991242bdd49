"""Calendar functions on times with fractions of a second."""

from __future__ import annotations

from pyspark.sql import functions as F

from pelikan.functions.calendar import month_label, seconds_between


def test_seconds_are_whole_seconds_of_the_difference(spark):
    rows = [
        (0, "2024-06-01 10:00:00.9", "2024-06-01 10:00:01.1", 0),  # another second on the clock, a fifth of one apart
        (1, "2024-06-01 10:00:00.1", "2024-06-01 10:00:01.9", 1),
        (2, "2024-06-01 10:00:01.9", "2024-06-01 10:00:00.1", -1),
        (3, "2024-05-31 23:59:59.5", "2024-06-01 00:00:02.5", 3),
        (4, None, "2024-06-01 00:00:02.5", None),
    ]
    times = spark.createDataFrame(rows, "i int, a string, b string, want long")
    a, b = (F.col(c).cast("timestamp_ntz") for c in ("a", "b"))
    got = times.select("i", "want", seconds_between(a, b).alias("got")).collect()
    assert [r["got"] for r in got] == [r["want"] for r in got]


def test_month_labels_have_two_digits(spark):
    days = spark.createDataFrame([("2024-03-31 23:59:59",), ("2024-12-01 00:00:00",)], "t string").select(F.col("t").cast("timestamp_ntz").alias("t"))
    assert [r[0] for r in days.select(month_label(F.col("t"))).collect()] == ["2024-M03", "2024-M12"]
