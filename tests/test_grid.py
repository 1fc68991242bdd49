"""Grid cells and parents agree with plain arithmetic."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from pelikan.functions.grid import cell_of, cell_side, parent_cell


def _cell(lat, lon, r):
    s = 0.0025 * 2 ** (10 - r)
    return f"{r}_{math.floor((lat + 90) / s)}_{math.floor((lon + 180) / s)}"


def test_cells_and_parents(spark):
    rng = random.Random(3)
    pts = [(rng.uniform(-8.5, -5.5), rng.uniform(105.0, 108.0)) for _ in range(300)]
    pts += [(0.0, 0.0), (-6.2, 106.8166666), (None, 106.8), (-6.2, None)]
    df = spark.createDataFrame(pts, "lat double, lon double")
    out = df.select(
        "lat", "lon",
        cell_of(F.col("lat"), F.col("lon"), 10).alias("c10"),
        cell_of(F.col("lat"), F.col("lon"), 7).alias("c7"),
        parent_cell(cell_of(F.col("lat"), F.col("lon"), 10), 7).alias("p7"),
        parent_cell(F.lit(None).cast("string"), 7).alias("none"),
    ).collect()
    for r in out:
        if r["lat"] is None or r["lon"] is None:
            assert r["c10"] is None and r["p7"] is None
            continue
        assert r["c10"] == _cell(r["lat"], r["lon"], 10)
        assert r["c7"] == _cell(r["lat"], r["lon"], 7)
        # the parent of the fine cell is the coarse cell of the same point
        assert r["p7"] == r["c7"]
        assert r["none"] is None


def test_cell_side():
    assert cell_side(10) == 0.0025
    assert cell_side(7) == 0.02
