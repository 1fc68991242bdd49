"""Cell ids of the H3 hexagonal grid, by bit arithmetic alone.

An id is a 64-bit number: the resolution stands in bits 52 to 55, and below it
fifteen digits of three bits, one for each resolution; digits that are finer
than the cell are all ones.  So a parent is its child with another resolution
and more ones, and no geometry library is needed.  Columns hold ids as numbers;
:func:`to_hex` and :func:`from_hex` change between these and their usual text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FINEST = 15
RESOLUTION_BIT, DIGIT_BITS = 52, 3


def from_hex(text: Column) -> Column:
    """The number of an id in hexadecimal; NULL if it is none."""
    return F.conv(F.when(text.rlike("^[0-9a-fA-F]{1,15}$"), text), 16, 10).cast("bigint")


def to_hex(cell: Column) -> Column:
    return F.lower(F.hex(cell))


def resolution(cell: Column) -> Column:
    return F.shiftright(cell, RESOLUTION_BIT).bitwiseAND(F.lit(15)).cast("int")


def parent(cell: Column, res: int) -> Column:
    """The cell at resolution ``res`` that holds ``cell``; NULL if ``cell`` is coarser than that."""
    finer = (1 << DIGIT_BITS * (FINEST - res)) - 1
    others = ~(15 << RESOLUTION_BIT)
    moved = cell.bitwiseAND(F.lit(others)).bitwiseOR(F.lit(res << RESOLUTION_BIT)).bitwiseOR(F.lit(finer))
    return F.when(resolution(cell) >= res, moved)
