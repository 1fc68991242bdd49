"""A nested square grid standing in for a hexagonal spatial index.

A point's cell at resolution r is ``"{r}_{row}_{col}"`` with side
``s = 0.0025 * 2**(10 - r)`` degrees, ``row = floor((lat + 90) / s)`` and
``col = floor((lon + 180) / s)`` in double arithmetic.  A parent cell at a
coarser resolution halves row and column once per level, rounding down, so
parents come from integer arithmetic on the id and need no geometry library.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BASE_SIDE_DEG = 0.0025  # side of a resolution-10 cell, degrees
FINEST = 10


def cell_side(res: int) -> float:
    return BASE_SIDE_DEG * 2 ** (FINEST - res)


def cell_of(lat: Column, lon: Column, res: int) -> Column:
    """Cell id of a point at ``res``; NULL if either coordinate is NULL."""
    s = F.lit(cell_side(res))
    row = F.floor((lat + F.lit(90.0)) / s)
    col = F.floor((lon + F.lit(180.0)) / s)
    return F.when(lat.isNotNull() & lon.isNotNull(), F.concat_ws("_", F.lit(str(res)), row, col))


def parent_cell(cell: Column, res: int) -> Column:
    """Parent of a cell id at coarser resolution ``res``; NULL stays NULL."""
    parts = F.split(cell, "_")
    r = F.get(parts, 0).cast("int")
    shift = r - F.lit(res)
    row = F.call_function("shiftright", F.get(parts, 1).cast("bigint"), shift)
    col = F.call_function("shiftright", F.get(parts, 2).cast("bigint"), shift)
    return F.when(cell.isNotNull() & (shift >= 0), F.concat_ws("_", F.lit(str(res)), row, col))


def rollup_cells(
    df: DataFrame, cell: str, resolutions: Sequence[int], parent: Callable[[Column, int], Column] = parent_cell
) -> DataFrame:
    """Adds the coarser cells of ``cell`` as ``{cell}_{resolution}``; NULL stays NULL.

    ``parent`` belongs to the grid of the ids, such as :func:`pelikan.functions.h3.parent`.
    """
    return df.withColumns({f"{cell}_{r}": parent(F.col(cell), r) for r in resolutions})
