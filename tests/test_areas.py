"""Parents of H3 cells by hand-made ids, and the districts of cells at several resolutions."""

from __future__ import annotations

from pyspark.sql import functions as F

from pelikan.functions import grid, h3
from pelikan.plans.areas import area_map


def test_parents_of_ids_worked_out_by_hand(spark):
    # resolution 10, base cell 70, digits 0 1 2 3 4 5 6 2 4 2, the other five unused
    rows = [("8a8c0a72e517fff",), ("878c0a72effffff",), (None,), ("no cell",)]
    cell = h3.from_hex(F.col("id"))
    found = spark.createDataFrame(rows, "id string").select(
        h3.resolution(cell), h3.to_hex(h3.parent(cell, 10)), h3.to_hex(h3.parent(cell, 9)), h3.to_hex(h3.parent(cell, 7)), h3.to_hex(h3.parent(cell, 0))
    )
    assert [tuple(r) for r in found.collect()] == [
        (10, "8a8c0a72e517fff", "898c0a72e53ffff", "878c0a72effffff", "808dfffffffffff"),
        (7, None, None, "878c0a72effffff", "808dfffffffffff"),
        (None,) * 5, (None,) * 5,
    ]


def test_most_frequent_district_of_each_level(spark):
    # two parents at resolution 9: the first has two cells in one district and one in another, the second a tie
    rows = [("10_0_0", "31|01|002"), ("10_0_1", "31|01|002"), ("10_1_1", "31|01|001"), ("10_2_0", "31|02|009"), ("10_3_0", "31|02|003"), ("10_3_0", "31|02|003"), ("10_2_0", "31|02|009")]
    found = area_map(spark.createDataFrame(rows, "cell string, kec string"), (9, 8), grid.parent_cell)
    assert {tuple(r) for r in found.collect()} == {
        ("9_0_0", 9, "31|01", "31|01|002", 3), ("9_1_0", 9, "31|02", "31|02|003", 2), ("8_0_0", 8, "31|01", "31|01|002", 5),
    }
