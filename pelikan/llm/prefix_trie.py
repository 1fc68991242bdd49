"""A trie of conversations over their turns, from union-find on sorted neighbours.

Conversations that are equal count as one, and are sorted by their turns.  The
number of first turns that two neighbours share is an edge between them.  Taking
edges from the deepest up, union-find merges components; each merge is a node
at which conversations part.  A component rises to the depth of its merge and
leaves the nodes that it passes.

A task doesn't know its neighbours, so its outermost components wait, and with
them all that may first have to merge with them.  What is left of a task is a
short forest; forests are merged ``FORESTS`` at a time until one root is left.
Where a forest named a parent that later turned out to have a smaller member,
the name is mended by a join with the few nodes that were renamed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from hashlib import sha256
from math import inf

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from pelikan.operators.lineage import cut_lineage

#: Forests that are merged in one task.
FORESTS = 64
#: Characters of a turn's digest in a path.
TURN = 32
WORD = r"[^\x20\x09-\x0D]+"
NODE, RENAMED, OPEN = 0, 1, 2
COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]


def conversation_paths(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """``conv_id``, ``path`` (digests of the turns in order) and ``words`` (of each turn) of every conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; null turns come
    first, equal ones in the order of their digests; a null role or text counts
    as empty, rows without a conversation are left out.  ``ids`` may name
    conversations that have no turn.  Only digests of a conversation's turns
    come together in one row, never its texts.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, TURN)
    rows = turns.select("conv_id", F.struct("turn", digest.alias("digest"), F.regexp_count(text, F.lit(WORD)).alias("words")).alias("t"))
    if ids is not None:
        rows = rows.unionByName(ids.select("conv_id"), allowMissingColumns=True)
    held = rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return held.select("conv_id", F.array_join("t.digest", "").alias("path"), F.col("t.words").alias("words"))


@dataclass
class Component:
    """Neighbouring conversations that share ``depth`` turns, as a node that may still get members."""

    conv_id: object
    depth: int
    path: str
    words: list[int]
    n_convs: int
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    #: Smallest of the conversations that end here.
    ended: object = None
    #: Finished children that don't know the final name of this node, and names that were given to others.
    children: list[list] = field(default_factory=list)
    names: list = field(default_factory=list)
    #: Depths of the edges to the left and right that have to wait.
    before: float = -1
    after: float = -1


def shared_turns(a: str, b: str) -> int:
    low, high = 0, min(len(a), len(b)) // TURN
    while low < high:
        middle = (low + high + 1) // 2
        if a[low * TURN : middle * TURN] == b[low * TURN : middle * TURN]:
            low = middle
        else:
            high = middle - 1
    return low


class Forest:
    """Merges components in order; ``rows`` collects finished and renamed nodes."""

    def __init__(self) -> None:
        self.rows: list[list] = []

    def _name(self, c: Component) -> None:
        """Tells the children of a node its name as it now is."""
        for child in c.children:
            child[3] = c.conv_id
        self.rows += [[RENAMED, old, c.depth, c.conv_id] + [None] * 5 for old in c.names if old != c.conv_id]
        c.names = [c.conv_id] if c.children or c.names else []
        c.children = []

    def rise(self, c: Component, depth: int) -> None:
        """Finishes the nodes of a component that lie deeper than ``depth``."""
        if c.depth == depth:
            return
        self._name(c)
        c.n_leaves = c.n_leaves or 1
        for at in range(c.depth, depth, -1):
            c.saved_tokens += (c.n_convs - 1) * c.words[at - 1] if at else 0
            self.rows.append([NODE, c.conv_id, at, c.conv_id, c.n_convs, c.n_children, c.n_leaves, c.saved_tokens, c.ended])
            c.n_children, c.ended = 1, None
        c.depth, c.children, c.names = depth, [self.rows[-1]], []

    def merge(self, found: list[Component], edge: float) -> list[Component]:
        """What is left of components once all edges are taken that don't have to wait; ``edge`` is that to the outside."""
        if not found:
            return []
        for c in found:
            c.before = c.after = -1
        found[0].before = found[-1].after = edge
        top = list(range(len(found)))

        def find(i: int) -> int:
            while top[i] != i:
                top[i] = top[top[i]]
                i = top[i]
            return i

        edges = [shared_turns(a.path, b.path) for a, b in zip(found, found[1:])]
        for i in sorted(range(len(edges)), key=lambda i: -edges[i]):
            depth, left, right = edges[i], find(i), find(i + 1)
            a, b = found[left], found[right]
            if a.before > depth or b.after > depth:
                a.after = b.before = depth
                continue
            self.rise(a, depth)
            self.rise(b, depth)
            if len(a.children) + len(a.names) < len(b.children) + len(b.names):
                a, b, left, right = b, a, right, left
            before, after = found[min(left, right)].before, found[max(left, right)].after
            a.conv_id = min(a.conv_id, b.conv_id)
            a.ended = a.ended if b.ended is None else b.ended if a.ended is None else min(a.ended, b.ended)
            for count in COUNTS:
                setattr(a, count, getattr(a, count) + getattr(b, count))
            a.children += b.children
            a.names += b.names
            a.before, a.after = before, after
            top[right] = left
        return [c for i, c in enumerate(found) if top[i] == i]

    def leave(self, waiting: list[Component]) -> list[list]:
        """All rows so far; afterwards, waiting components are known to finished rows by their present names."""
        for c in waiting:
            for child in c.children:
                child[3] = c.conv_id
            if c.children and c.conv_id not in c.names:
                c.names.append(c.conv_id)
            c.children = []
        rows, self.rows = self.rows, []
        return rows


def _schema(conv_id) -> StructType:
    ids, long = (lambda n: StructField(n, conv_id)), (lambda n: StructField(n, LongType()))
    return StructType([
        StructField("kind", IntegerType()), ids("conv_id"), long("depth"), ids("parent_conv_id"), *map(long, COUNTS), ids("ended_conv_id"),
        long("forest"), long("place"), StructField("path", StringType()), StructField("words", ArrayType(IntegerType())), StructField("named", IntegerType()),
    ])


def _as_arrow(rows: list[list], waiting: list[Component], forest: int, conv_id: pa.DataType) -> pa.Table:
    """Finished rows, then the components that go on to the next pass."""
    full = [[*r, None, None, None, None, None] for r in rows]
    for i, c in enumerate(waiting):
        counts = [getattr(c, count) for count in COUNTS]
        full.append([OPEN, c.conv_id, c.depth, None, *counts, c.ended, forest, i, c.path[: c.depth * TURN], c.words[: c.depth], int(bool(c.names))])
    long, names = pa.int64(), ["kind", "conv_id", "depth", "parent_conv_id", *COUNTS, "ended_conv_id", "forest", "place", "path", "words", "named"]
    types = [pa.int32(), conv_id, long, conv_id, *[long] * 4, conv_id, long, long, pa.string(), pa.list_(pa.int32()), pa.int32()]
    columns = zip(*full) if full else [[]] * len(names)
    return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names)


def _first_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One forest for each sorted partition, holding one batch of conversations and the forest so far."""
    forest, waiting, kind = Forest(), [], None
    for batch in batches:
        kind = batch.schema.field("conv_id").type
        for conv, path, words, n in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "path", "words", "n"))):
            waiting.append(Component(conv, len(path) // TURN, path, words, n, ended=conv))
        waiting = forest.merge(waiting, inf)
        yield from _as_arrow(forest.leave(waiting), [], 0, kind).to_batches()
    if waiting:
        for c in waiting:
            forest._name(c)
        yield from _as_arrow(forest.leave(waiting), waiting, TaskContext.get().partitionId(), kind).to_batches()


def _merge_forests(edge: float, together: int):
    """Merges neighbouring forests; with no edge to the outside, everything merges into the root."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("forest", "ascending"), ("place", "ascending")])
        waiting = []
        for r in table.to_pylist():
            names = [r["conv_id"]] if r["named"] else []
            waiting.append(Component(r["conv_id"], r["depth"], r["path"], r["words"], *[r[c] for c in COUNTS], ended=r["ended_conv_id"], names=names))
        forest = Forest()
        waiting = forest.merge(waiting, edge)
        if edge < 0:
            forest.rise(waiting[0], -1)
            forest.rows[-1][3] = None
            waiting = []
        for c in waiting:
            forest._name(c)
        number = table.column("forest")[0].as_py() // together
        return _as_arrow(forest.leave(waiting), waiting, number, table.schema.field("conv_id").type)

    return run


def prefix_trie(paths: DataFrame, together: int = FORESTS) -> DataFrame:
    """The nodes of the trie over ``paths`` (see :func:`conversation_paths`).

    A node is a sequence of first turns; its members are the conversations that
    begin with it.  Columns: ``conv_id`` (the smallest member, which names the
    node together with ``depth``), ``depth``, ``parent_conv_id`` (null at the
    root), ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes in its
    subtree), ``saved_tokens`` (words that needn't be read again if each node
    of its subtree is read once) and ``ended_conv_id``, the smallest
    conversation that ends here (null: none).  No conversations have no node.
    ``together`` forests are merged in one task.
    """
    kind = _schema(paths.schema["conv_id"].dataType)
    distinct = paths.groupBy("path").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n"), F.first("words").alias("words"))
    left = cut_lineage(distinct.orderBy("path").mapInArrow(_first_forests, kind))
    nodes = _renamed(left.where(F.col("kind") == NODE), left)
    forests = left.agg(F.max("forest")).first()[0]
    while forests is not None:
        forests = forests // together or None
        merge = _merge_forests(-1 if forests is None else inf, together)
        left = cut_lineage(left.where(F.col("kind") == OPEN).groupBy(F.floor(F.col("forest") / together)).applyInArrow(merge, kind))
        nodes = _renamed(nodes.unionByName(left.where(F.col("kind") == NODE)), left)
    return nodes.select("conv_id", "depth", "parent_conv_id", *COUNTS, "ended_conv_id")


def _renamed(nodes: DataFrame, left: DataFrame) -> DataFrame:
    """Nodes with the names that their parents now have; few nodes of each pass are renamed."""
    new = left.where(F.col("kind") == RENAMED).select(F.col("conv_id").alias("_old"), F.col("depth").alias("_at"), F.col("parent_conv_id").alias("_new"))
    joined = nodes.join(new, (F.col("parent_conv_id") == F.col("_old")) & (F.col("depth") - 1 == F.col("_at")), "left")
    return joined.withColumn("parent_conv_id", F.coalesce("_new", "parent_conv_id")).drop("_old", "_at", "_new")


def _id_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins the ids of neighbouring rows with one key."""
    for batch in batches:
        runs: list[list] = []
        for key, conv in zip(batch.column("key").to_pylist(), batch.column("conv_id").to_pylist()):
            if not runs or runs[-1][0] != key:
                runs.append([key, conv, []])
            runs[-1][2].append(str(conv))
        keys, first, ids = zip(*runs) if runs else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(first, batch.schema.field("conv_id").type), pa.array([",".join(i) for i in ids])], ["key", "conv_id", "ids"])


def _run_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each key from its runs in order; a key's ids are never held together."""
    current, first, digest, kind = None, None, None, None
    for batch in batches:
        kind = batch.schema.field("conv_id").type
        done = []
        for key, conv, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if digest is not None and key == current:
                digest.update(f",{ids}".encode())
                continue
            if digest is not None:
                done.append((first, digest.hexdigest()))
            current, first, digest = key, conv, sha256(ids.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array([f for f, _ in done], kind), pa.array([d for _, d in done])], ["ended_conv_id", "ends_sha256"])
    if digest is not None:
        yield pa.RecordBatch.from_arrays([pa.array([first], kind), pa.array([digest.hexdigest()])], ["ended_conv_id", "ends_sha256"])


def ended_digests(paths: DataFrame) -> DataFrame:
    """``ended_conv_id`` and ``ends_sha256``: a digest of all conversations that are equal, in the order of their ids."""
    ids = StructField("conv_id", paths.schema["conv_id"].dataType)
    keyed = paths.select(F.sha2("path", 256).alias("key"), "conv_id").orderBy("key", "conv_id")
    runs = keyed.mapInArrow(_id_runs, StructType([StructField("key", StringType()), ids, StructField("ids", StringType())]))
    kind = StructType([StructField("ended_conv_id", ids.dataType), StructField("ends_sha256", StringType())])
    return runs.repartition("key").sortWithinPartitions("key", "conv_id").mapInArrow(_run_digests, kind)
