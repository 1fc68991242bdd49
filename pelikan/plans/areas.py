"""The district of every cell at several resolutions, so that data of any of them can be placed."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pelikan.functions import h3
from pelikan.functions.grid import rollup_cells


def area_map(
    cells: DataFrame, resolutions: Sequence[int] = (10, 9, 8, 7), parent: Callable[[Column, int], Column] = h3.parent
) -> DataFrame:
    """One row for each cell at each of ``resolutions``: ``cell``, ``resolution``, ``kab``, ``kec`` and ``cells``.

    ``cells`` has a ``cell`` of the finest resolution and its district code
    ``kec`` in each row.  A coarser cell takes the district with most rows in
    it, the smallest on ties; ``cells`` counts its distinct finest cells.
    """
    names = [f"cell_{r}" for r in resolutions]
    levels = F.explode(F.array(*[F.struct(F.lit(r).alias("resolution"), F.col(n).alias("top")) for r, n in zip(resolutions, names)]))
    # one row for each finest cell and district before cells are spread over the levels
    counted = rollup_cells(cells.groupBy("cell", "kec").agg(F.count(F.lit(1)).alias("n")), "cell", resolutions, parent)
    spread = counted.select("cell", "kec", "n", levels.alias("level")).select("cell", "kec", "n", "level.*").where("top IS NOT NULL")
    districts = spread.groupBy("resolution", "top", "kec").agg(F.sum("n").alias("n"))
    most = districts.groupBy("resolution", "top").agg(F.min(F.struct((-F.col("n")).alias("n"), "kec")).alias("best"))
    sizes = spread.groupBy("resolution", "top").agg(F.count_distinct("cell").alias("cells"))
    joined = most.join(sizes, ["resolution", "top"])
    return joined.select(F.col("top").alias("cell"), "resolution", F.substring("best.kec", 1, 5).alias("kab"), F.col("best.kec").alias("kec"), "cells")
