"""Ledger field decoding on odd values, and the ledger aggregation's column contract."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from pelikan.functions.revenue_fields import (
    allowance_class,
    compact_date,
    dollar_field,
    fill_unknown,
    local_time_of_epoch,
    order_epoch_seconds,
)
from pelikan.operators.ledger import LEDGER_COLUMNS, ledger_rows


def test_text_fields(spark):
    rows = [("20240603123000", "a$b$c", " x", "sms_data"), ("", None, "", "Voice"), (None, "1$2$3$4$5$6$7$8$9$", None, None)]
    df = spark.createDataFrame(rows, "ts string, params string, place string, allowance string")
    out = df.select(
        compact_date(F.col("ts")).alias("d"),
        dollar_field(F.col("params"), 10).alias("f10"),
        dollar_field(F.col("params"), 2).alias("f2"),
        fill_unknown(F.col("place")).alias("p"),
        allowance_class(F.col("allowance")).alias("a"),
    ).collect()
    assert [tuple(r) for r in out] == [
        ("2024-06-03", "0", "b", " x", "DATA"),
        ("--", "0", "0", "UNKNOWN", "VOICE"),
        (None, "", "2", "UNKNOWN", "NONUSAGE"),
    ]


def test_order_key_times(spark):
    # order keys made up for the test: seconds form, milliseconds form, non-hex and too short
    secs = 1717400000
    ms = secs * 1000 + 999
    keys = [f"AB{secs:011x}", f"AB{ms:011X}", "ABzzzzzzzzzzz", "AB12"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = [r[0] for r in df.select(local_time_of_epoch(order_epoch_seconds(F.col("k")), "Asia/Jakarta")).collect()]
    local = dt.datetime(2024, 6, 3, 7, 33, 20) + dt.timedelta(hours=7)
    assert got == [local, local, None, None]


def test_ledger_rows_types_and_constants(spark):
    df = spark.createDataFrame([("m1", 2.5, 3), ("m1", 1.0, None), ("m2", None, 1)], "msisdn string, rev double, d int")
    out = ledger_rows(
        df, {"msisdn": F.col("msisdn")}, {"rev_per_usage": F.sum("rev"), "dur": F.sum("d")},
        {"source": F.lit("X"), "load_date": F.lit("2024-06-05")},
    )
    assert [(f.name, f.dataType.simpleString()) for f in out.schema.fields] == LEDGER_COLUMNS
    rows = {r["msisdn"]: r for r in out.collect()}
    assert float(rows["m1"]["rev_per_usage"]) == 3.5 and rows["m1"]["dur"] == 3
    assert rows["m2"]["rev_per_usage"] is None
    assert rows["m1"]["source"] == "X" and rows["m1"]["l1_ias"] == "" and rows["m1"]["price_plan_id"] is None
    assert float(rows["m1"]["rev_seized"]) == 0
