"""Bucketed ordered scans equal plain per-key windows, hot keys and ties included."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pelikan.operators.sequences import (
    keys_whole, packed, run_bounds, run_numbers, running_count, unpacked, with_buckets, with_neighbours,
)


@pytest.fixture(scope="module")
def seq(spark):
    rng = random.Random(7)
    rows = []
    # key 1 is hot: most rows, spread over many buckets; key 4 has one row; values repeat and include NULL
    for key, n in ((1, 400), (2, 30), (3, 12), (4, 1)):
        for i in range(n):
            t = rng.randint(0, 2000)
            v = rng.choice(["a", "a", "b", None, "c"])
            rows.append((key, t, i, v, rng.random() < 0.3))
    rows += rows[:5]  # repeated rows
    df = spark.createDataFrame(rows, "k int, t int, i int, v string, f boolean")
    return df


def _bucket():
    return F.floor(F.col("t") / 100)


def test_with_neighbours_matches_lag_and_lead(seq):
    got = with_neighbours(seq, ["k"], ["t", "i"], _bucket(), prev=["v", "i"], next=["v"])
    w = Window.partitionBy("k").orderBy("t", "i", "v")
    want = seq.select(
        "*", F.lag("v").over(w).alias("prev_v"), F.lag("i").over(w).alias("prev_i"),
        F.lead("v").over(w).alias("next_v"),
    )
    cols = ["k", "t", "i", "v", "prev_v", "prev_i", "next_v"]
    assert sorted(map(tuple, got.select(cols).collect()), key=str) == sorted(
        map(tuple, want.select(cols).collect()), key=str
    )


def test_running_count_matches_running_sum(seq):
    got = running_count(seq, ["k"], ["t", "i", "v", "f"], _bucket(), F.col("f"), "n")
    w = Window.partitionBy("k").orderBy("t", "i", "v", "f").rowsBetween(Window.unboundedPreceding, 0)
    want = seq.withColumn("n", F.sum(F.col("f").cast("bigint")).over(w))
    cols = ["k", "t", "i", "v", "f", "n"]
    assert sorted(map(tuple, got.select(cols).collect()), key=str) == sorted(
        map(tuple, want.select(cols).collect()), key=str
    )


def _brute_runs(rows):
    out = {}
    by_key = {}
    for r in rows:
        by_key.setdefault(r["k"], []).append(r)
    for k, rs in by_key.items():
        rs.sort(key=lambda r: (r["t"], r["i"], (r["v"] is not None, r["v"] or "")))
        n, prev = 0, None
        for j, r in enumerate(rs):
            if j > 0 and r["v"] is not None and prev is not None and r["v"] != prev:
                n += 1
            out.setdefault((k, r["t"], r["i"], r["v"]), set()).add(n)
            prev = r["v"]
    return out


def test_run_numbers_match_a_sequential_scan(seq):
    got = run_numbers(seq, ["k"], ["t", "i"], _bucket(), F.col("v"), "run")
    want = _brute_runs([r.asDict() for r in seq.collect()])
    seen = {}
    for r in got.collect():
        seen.setdefault((r["k"], r["t"], r["i"], r["v"]), set()).add(r["run"])
    assert seen == want


def test_run_numbers_do_not_depend_on_the_bucket(seq):
    a = run_numbers(seq, ["k"], ["t", "i"], _bucket(), F.col("v"), "run")
    b = run_numbers(seq, ["k"], ["t", "i"], F.lit(0), F.col("v"), "run")
    cols = ["k", "t", "i", "v", "run"]
    assert sorted(map(tuple, a.select(cols).collect()), key=str) == sorted(map(tuple, b.select(cols).collect()), key=str)


def test_run_bounds_only_for_selected_rows(spark):
    df = spark.createDataFrame(
        [(1, 0, 1, 5, True), (1, 0, 3, 9, True), (1, 0, 2, 20, False), (2, 1, 4, 4, True)],
        "k int, r int, s int, e int, keep boolean",
    )
    got = run_bounds(df, ["k", "r"], "s", "e", "first", "last", where=F.col("keep"))
    rows = {(x["k"], x["s"]): (x["first"], x["last"]) for x in got.collect()}
    assert rows == {(1, 1): (1, 9), (1, 3): (1, 9), (1, 2): (None, None), (2, 4): (4, 4)}


def test_scans_split_only_keys_of_many_rows(seq):
    order = ["t", "i", "v", "f"]
    d = with_buckets(seq, ["k"], _bucket(), "b", most=100)
    assert {(r["k"], r["b"] is None) for r in d.select("k", "b").collect()} == {(1, False), (2, True), (3, True), (4, True)}
    d = with_neighbours(d, ["k"], order, "b", prev=["v"], next=["i"])
    d = running_count(d, ["k"], order, "b", F.col("f"), "n")
    d = run_numbers(d, ["k"], order, "b", F.col("v"), "run")
    d = run_bounds(d, ["k", "n"], "t", "i", "first", "last", where=F.col("v").isNotNull(), bucket="b")
    w = Window.partitionBy("k").orderBy(*order)
    known, run = F.col("v").isNotNull(), Window.partitionBy("k", "n")
    want = run_numbers(seq, ["k"], order, F.lit(0), F.col("v"), "run").withColumns({
        "prev_v": F.lag("v").over(w), "next_i": F.lead("i").over(w), "n": F.sum(F.col("f").cast("bigint")).over(w.rowsBetween(Window.unboundedPreceding, 0)),
    })
    want = want.withColumns({
        "first": F.when(known, F.min(F.when(known, F.col("t"))).over(run)), "last": F.when(known, F.max(F.when(known, F.col("i"))).over(run)),
    })
    cols = ["k", *order, "prev_v", "next_i", "n", "run", "first", "last"]
    assert sorted(map(tuple, d.select(cols).collect()), key=str) == sorted(map(tuple, want.select(cols).collect()), key=str)


def test_stacked_scans_read_their_input_once_if_all_keys_stay_whole(seq):
    order = ["t", "i", "v", "f"]
    d = with_buckets(seq, ["k"], _bucket(), "b")
    d = running_count(with_neighbours(d, ["k"], order, "b", prev=["v"]), ["k"], order, "b", F.col("f"), "n")
    d = run_bounds(run_numbers(d, ["k"], order, "b", F.col("v"), "run"), ["k", "run"], "t", "i", "first", "last", bucket="b")
    assert "Join" not in d._jdf.queryExecution().optimizedPlan().toString()
    assert keys_whole(d, "b") and d.count() == seq.count()


def test_rows_keep_the_buckets_of_an_earlier_step(seq):
    split = with_buckets(seq, ["k"], _bucket(), "b", most=100)
    again = with_buckets(split, ["k"], F.lit(None).cast("int"), "b")
    assert not keys_whole(again, "b") and again.where("b IS NOT NULL").count() == seq.where("k = 1").count()


def test_packed_rows_keep_their_columns(spark):
    rows = [("a", i, i % 3, None if i % 2 else f"x{i}") for i in range(20)]
    wide = spark.createDataFrame(rows, "k string, t int, v int, note string")
    scan = lambda d: run_numbers(d, ["k"], ["t"], F.lit(None).cast("int"), F.col("v"), "run")
    got = unpacked(scan(packed(wide, ["k", "t", "v"])))
    columns = ["k", "t", "v", "note", "run"]
    assert sorted(got.select(*columns).collect(), key=lambda r: r["t"]) == sorted(scan(wide).select(*columns).collect(), key=lambda r: r["t"])
    assert packed(wide, wide.columns).columns == unpacked(wide).columns == wide.columns
