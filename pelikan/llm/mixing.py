"""Interleaving sources to target weights by proportionate-fair (Pfair) scheduling.

Each source is a task that receives blocks of documents at the rate of its
target weight.  Weights are turned into whole tickets out of the slots of a round.
Block i of a source with t of n tickets is released at slot floor(i * n / t) and
due by ceil((i + 1) * n / t); filling every slot with the released block that is due
first keeps each source within one block of its exact share at every point.
A round is as long as the weights need to be whole tickets, so the schedule
repeats exactly: one round is worked out and every block finds its place by
arithmetic, in parallel.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pelikan.sources.tables import read_table

#: Slots of a round of default weights, and thereby their resolution; with many sources, so many for each.
SLOTS, SLOTS_PER_SOURCE = 1000, 10
#: The longest round that given weights may ask for.
LONGEST_ROUND = 100_000
#: Documents in a block.
BLOCK = 4
#: Rows that one numbering task handles, about.
SHARE_ROWS = 5_000


def tickets(weights: Mapping[str, float], slots: int = SLOTS) -> dict[str, int]:
    """Whole tickets (one at least) in proportion to the weights, ``slots`` in all."""
    named = sorted((s, w) for s, w in weights.items() if w > 0)
    if len(named) > slots:
        raise ValueError(f"{len(named)} sources need a round of as many slots; it has {slots}")
    total = sum(w for _, w in named)
    exact = {s: w / total * slots for s, w in named}
    whole = {s: max(1, int(x)) for s, x in exact.items()}
    spare = slots - sum(whole.values())
    for s in sorted(exact, key=lambda s: whole[s] - exact[s])[: max(spare, 0)]:
        whole[s] += 1
    above = [(exact[s] - whole[s], -i, s) for i, (s, _) in enumerate(named) if whole[s] > 1]
    heapq.heapify(above)
    for _ in range(-spare):
        _, i, s = heapq.heappop(above)
        whole[s] -= 1
        if whole[s] > 1:
            heapq.heappush(above, (exact[s] - whole[s], i, s))
    return whole


def exact_tickets(weights: Mapping[str, float], longest: int = LONGEST_ROUND) -> dict[str, int]:
    """Tickets of the shortest round in which every weight is a whole number of them.

    Weights that would need more than ``longest`` slots are rounded to a round
    of that length, and may drift by about a block in each.
    """
    total = math.fsum(w for w in weights.values() if w > 0)
    share = {s: Fraction(w / total).limit_denominator(longest) for s, w in sorted(weights.items()) if w > 0}
    slots = math.lcm(*(x.denominator for x in share.values()))
    if slots <= longest and sum(share.values()) == 1 and all(share.values()):
        return {s: int(x * slots) for s, x in share.items()}
    return tickets(weights, max(longest, SLOTS_PER_SOURCE * len(share)))


def fair_round(share: Mapping[str, int]) -> list[tuple[str, int]]:
    """Earliest-deadline-first schedule of one round: the source and its block number for every slot.

    Ties between deadlines go to the block whose window overlaps the next one,
    then to the one whose following run of tight windows ends last.
    """
    slots = sum(share.values())
    waiting: list[tuple[int, str, int]] = [(0, s, 0) for s in sorted(share)]
    heapq.heapify(waiting)
    ready: list[tuple[int, int, int, str, int]] = []
    out = []
    for slot in range(slots):
        while waiting and waiting[0][0] <= slot:
            _, s, i = heapq.heappop(waiting)
            t = share[s]
            due = -(-(i + 1) * slots // t)
            overlaps = (i + 1) * slots % t > 0
            # heavy sources: the first later slot at which a delayed run of two-slot windows is over
            relief = -(-(-(-due * (slots - t) // slots)) * slots // (slots - t)) if 2 * t > slots > t else 0
            heapq.heappush(ready, (due, -overlaps, -relief, s, i))
        _, _, _, s, i = heapq.heappop(ready)
        out.append((s, i))
        if i + 1 < share[s]:
            heapq.heappush(waiting, (max(slot + 1, (i + 1) * slots // share[s]), s, i + 1))
    return out


def numbered(docs: DataFrame, group: Column, order: Column, rows: int, name: str) -> DataFrame:
    """Numbers the rows of each group from 0 without putting a group into one task.

    Rows are dealt into ``rows / SHARE_ROWS`` shares by the hash of ``order``;
    a row's number is its place in its share plus the sizes of the shares before.
    """
    shares = max(1, rows // SHARE_ROWS)
    dealt = docs.withColumns({"_group": group, "_order": order}).withColumn("_share", F.pmod(F.xxhash64("_order"), F.lit(shares)))
    before = Window.partitionBy("_group").orderBy("_share").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy("_group", "_share").agg(F.count(F.lit(1)).alias("_n"))
    starts = sizes.select(F.col("_group").alias("_g"), F.col("_share").alias("_s"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("_group", "_share").orderBy("_order"))
    return (
        dealt.withColumn("_place", place)
        .join(starts, F.col("_group").eqNullSafe(F.col("_g")) & (F.col("_share") == F.col("_s")))
        .withColumn(name, F.col("_start") + F.col("_place") - 1)
        .drop("_group", "_order", "_share", "_place", "_g", "_s", "_start")
    )


def mix_sources(docs: DataFrame, source: str = "source", order: str = "doc_id", weights: Mapping[str, float] | None = None, block: int = BLOCK, slots: int = SLOTS) -> DataFrame:
    """Adds ``mix_position``: reading by it interleaves the sources at their target weights.

    Weights default to the square root of each source's number of documents,
    which lifts small sources, in whole tickets of a round of ``slots`` slots (more
    if there are many sources); given weights are kept exactly.  Every row is kept: once a source has run out,
    the others go on in the proportions they have to each other; sources
    without a weight come last.  ``mix_position`` is a struct of the round, the
    slot in it and the place in the block, in reading order.  Rows with a null
    source are a source of their own; equal rows get neighbouring places.
    """
    name = F.coalesce(F.col(source).cast("string"), F.lit(""))
    counts = {r["s"]: r["n"] for r in docs.groupBy(name.alias("s")).agg(F.count(F.lit(1)).alias("n")).collect()}
    if weights is None:
        share = tickets({s: n**0.5 for s, n in counts.items()}, max(slots, SLOTS_PER_SOURCE * len(counts)))
    else:
        share = exact_tickets({s or "": w for s, w in weights.items() if (s or "") in counts})
    plan = [(s, i, slot, share[s]) for slot, (s, i) in enumerate(fair_round(share))]
    spark = docs.sparkSession
    table = spark.createDataFrame(plan, "_source string, _turn long, _slot long, _tickets long")
    own = [F.col(c) for c in docs.columns if c != "mix_position"]
    rows = numbered(docs.select(*own), name, F.struct(F.col(order), F.xxhash64(*own)), sum(counts.values()), "_row")
    held = table.where("_turn = 0").select(F.col("_source").alias("_held"), F.col("_tickets").alias("_t"))
    placed = (
        rows.join(F.broadcast(held), name == F.col("_held"), "left")
        .withColumns({"_block": F.floor(F.col("_row") / block), "_t": F.coalesce("_t", F.lit(1))})
    )
    joined = placed.join(F.broadcast(table), (name == F.col("_source")) & (F.col("_block") % F.col("_t") == F.col("_turn")), "left")
    position = F.struct(
        F.when(F.col("_slot").isNotNull(), F.floor(F.col("_block") / F.col("_t"))).otherwise(F.lit(2**62)).alias("round"),
        F.coalesce(F.col("_slot"), F.col("_block")).alias("slot"),
        (F.col("_row") % block).alias("place"),
    )
    return joined.select(*own, position.alias("mix_position"))


def mixed_order_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reading order of all documents, interleaved by source."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source")
    return mix_sources(docs).select("doc_id", "source", "mix_position.*")
