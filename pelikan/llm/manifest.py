"""A Merkle manifest of a table: one root for all rows, and for each row the siblings that lead to it.

Rows are the leaves of one tree for each group; the groups' roots are the leaves
of a last tree.  Runs of ``ARITY`` nodes have one parent.  Trees are worked out
by time-forward processing.  Nodes are labelled by the last leaf below them and
their height, so children come before their parents.  A priority queue in the
order of labels hands every digest to the node that needs it.  A second sweep,
in reversed order, hands every node the siblings on its way to the root.

Blocks of ``ARITY ** HEIGHT`` leaves are swept in one task each; Spark's sorted
shuffles carry what passes between blocks.  Each pass leaves one node for a
block, so even a tree over all rows takes three passes for 10^10 rows.
"""

from __future__ import annotations

import heapq
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pelikan.operators.lineage import cut_lineage

ARITY, HEIGHT = 8, 4
BLOCK = ARITY**HEIGHT
PROOF = "array<struct<left string, right string>>"
_PROOF_TYPE = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))

#: Digests to the left and right of a node's way, and those of the node above.
Siblings = tuple[str, str, "Siblings"] | None


def row_digest(*fields: str) -> Column:
    """SHA-256 over the fields, each ``-`` if null, else its length in bytes, a colon and its text."""
    text = [F.col(f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def _label(height: int, node: int, leaves: int) -> tuple[int, int]:
    """The last leaf below a node, and its height: children sort before parents."""
    return min((node + 1) * ARITY**height, leaves) - 1, height


def rise(first: int, digests: list[str], leaves: int) -> tuple[str, dict[tuple[int, int], list[str]]]:
    """The top digest over a block that begins at leaf ``first`` of a tree, and the children of every node below it.

    The top is the tree's root, or else the node at ``HEIGHT``.
    """
    queue = [(*_label(0, first + i, leaves), first + i, d) for i, d in enumerate(digests)]
    heapq.heapify(queue)
    children: dict[tuple[int, int], list[str]] = {}
    while True:
        _, height, node, digest = heapq.heappop(queue)
        if height:
            digest = sha256("".join(children[height, node]).encode()).hexdigest()
        if height == HEIGHT or leaves <= ARITY**height:
            return digest, children
        parent = height + 1, node // ARITY
        if parent not in children:
            children[parent] = []
            heapq.heappush(queue, (*_label(*parent, leaves), parent[1], ""))
        children[parent].append(digest)


def descend(first: int, count: int, leaves: int, children: dict[tuple[int, int], list[str]], above: Siblings) -> list[Siblings]:
    """The siblings of each leaf of a block on its way to the root, given those of the block's top."""
    top = max(children, default=(0, first))
    queue = [(*(-x for x in _label(*top, leaves)), top[1], above)]
    out: list[Siblings] = [None] * count
    while queue:
        _, height, node, siblings = heapq.heappop(queue)
        if not height:
            out[node - first] = siblings
            continue
        run = children[-height, node]
        for i in range(len(run)):
            child = -height - 1, node * ARITY + i
            heapq.heappush(queue, (*(-x for x in _label(*child, leaves)), child[1], ("".join(run[:i]), "".join(run[i + 1 :]), siblings)))
    return out


def _block_top(block: pa.Table) -> pa.Table:
    block = block.sort_by("_pos")
    tree, first, leaves = (block.column(c)[0].as_py() for c in ("_tree", "_pos", "_leaves"))
    top, _ = rise(first, block.column("_digest").to_pylist(), leaves)
    return pa.table({"_tree": pa.array([tree], block.schema.field("_tree").type), "_pos": [first // BLOCK], "_leaves": [-(-leaves // BLOCK)], "_digest": [top]})


def _proofs(chains: list[Siblings]) -> pa.Array:
    offsets, left, right = [0], [], []
    for chain in chains:
        while chain:
            before, after, chain = chain
            left.append(before)
            right.append(after)
        offsets.append(len(left))
    steps = pa.StructArray.from_arrays([pa.array(left, pa.string()), pa.array(right, pa.string())], ["left", "right"])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), steps).cast(_PROOF_TYPE)


def _block_proofs(block: pa.Table, top: pa.Table) -> pa.Table:
    block = block.drop_columns("_block").sort_by("_pos")
    first, leaves = (block.column(c)[0].as_py() for c in ("_pos", "_leaves"))
    above: Siblings = None
    for step in reversed(top.column("_proof")[0].as_py()):
        above = step["left"], step["right"], above
    _, children = rise(first, block.column("_digest").to_pylist(), leaves)
    block = block.append_column("_proof", _proofs(descend(first, len(block), leaves, children, above)))
    return block.append_column("_tops", pa.array(top.column("_tops").to_pylist() * len(block), pa.list_(pa.string())))


def _placed(rows: DataFrame, order: list[Column]) -> DataFrame:
    """``rows`` with their place in their tree (``_pos``) and its size (``_leaves``), no tree being in one task.

    Sorted partitions are written; a row's place is its place in its partition plus the sizes of the ones before.
    """
    held = cut_lineage(rows.orderBy(F.col("_tree").asc_nulls_first(), *order, "_digest"))
    held = held.withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()})
    parts = held.groupBy("_tree", "_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    tree = Window.partitionBy("_tree")
    before = F.sum("_n").over(tree.orderBy("_part")) - F.col("_n")
    starts = parts.select(F.col("_tree").alias("_t"), F.col("_part").alias("_p"), (before - F.col("_first")).alias("_shift"), F.sum("_n").over(tree).alias("_leaves"))
    joined = held.join(starts, F.col("_tree").eqNullSafe(F.col("_t")) & (F.col("_part") == F.col("_p")))
    return joined.withColumn("_pos", F.col("_row") + F.col("_shift")).drop("_part", "_row", "_t", "_p", "_shift")


def _in_blocks(nodes: DataFrame):
    return nodes.withColumn("_block", F.floor(F.col("_pos") / BLOCK)).groupBy("_tree", "_block")


def _sweep_up(nodes: DataFrame) -> list[DataFrame]:
    """The nodes that each pass begins with; the last ones are the trees' roots."""
    kind = nodes.select("_tree", "_pos", "_leaves", "_digest").schema
    levels = [nodes]
    longest = nodes.agg(F.max("_leaves")).first()[0] or 0
    while len(levels) == 1 or longest > 1:
        levels.append(cut_lineage(_in_blocks(levels[-1].select(*kind.names)).applyInArrow(_block_top, kind)))
        longest = -(-longest // BLOCK)
    return levels


def _sweep_down(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The lowest nodes with ``_proof`` and ``_tops``; ``above`` has both for each tree's root."""
    for nodes in reversed(levels[:-1]):
        kind = StructType([*nodes.schema.fields, *above.select("_proof", "_tops").schema.fields])
        blocks = nodes.withColumn("_block", F.floor(F.col("_pos") / BLOCK))
        told = above.select("_tree", F.col("_pos").alias("_block"), "_proof", "_tops")
        above = blocks.groupBy("_tree", "_block").cogroup(told.groupBy("_tree", "_block")).applyInArrow(_block_proofs, kind)
    return above


def manifest(rows: DataFrame, digest: str = "leaf", group: str = "lang", order: str = "doc_id") -> DataFrame:
    """Adds ``subroot``, ``root`` and ``proof`` to rows that have a digest each.

    Rows of a group are leaves in the order of ``order`` (nulls first), equal
    ones in the order of their digests, so repeated rows have a place each and
    the root doesn't depend on how the table is stored.  A null group is a group
    of its own and the first one; groups go by the bytes of their names.
    ``proof`` lists, from the row up to the root, the digests to the left and to
    the right of its way; :func:`folded` gives the root back.  Columns that have
    one of the new names are replaced.  No rows have no root.
    """
    own = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    given = rows.select(F.struct(*[F.col(c) for c in own]).alias("_given"), F.col(group).alias("_tree"), F.col(digest).alias("_digest"))
    leaves = _sweep_up(_placed(given, [F.col(f"_given.{order}").asc_nulls_first()]))
    groups = leaves[-1].select(F.lit(0).alias("_tree"), F.struct(F.col("_tree").alias("group")).alias("_given"), "_digest")
    upper = _sweep_up(_placed(groups, [F.col("_given.group").asc_nulls_first()]))
    root = upper[-1].select("_tree", "_pos", F.array().cast(PROOF).alias("_proof"), F.array("_digest").alias("_tops"))
    subroots = _sweep_down(upper, root).select(
        F.col("_given.group").alias("_tree"), F.lit(0).cast("long").alias("_pos"), "_proof", F.concat(F.array("_digest"), "_tops").alias("_tops")
    )
    proven = _sweep_down(leaves, cut_lineage(subroots))
    return proven.select("_given.*", F.col("_tops")[0].alias("subroot"), F.col("_tops")[1].alias("root"), F.col("_proof").alias("proof"))


def folded(digest: Column, proof: Column) -> Column:
    """The root that a row's digest and its siblings lead to."""
    return F.aggregate(proof, digest, lambda below, step: F.sha2(F.concat(step["left"], below, step["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 over all siblings, level by level from the row up, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)
