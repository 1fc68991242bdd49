"""Near-duplicate documents by word-shingle similarity, with a MinHash LSH forest.

1. Texts with equal words are one text; each text gets a MinHash signature.
2. The signature is cut into trees.  In each tree the signatures are sorted as
   a prefix trie, and texts that share a prefix are candidates.  The prefix is
   as long as possible: it is shortened only until pairs at the threshold are
   met in some tree with the target recall.
3. Within a prefix texts are linked to a centre, if their signatures are close
   enough to be of one group, so a group of n texts costs n links.  Texts that
   the centre does not take get centres of their own, until any two that may be
   at the threshold hang together.
4. Inside each connected candidate group all pairs are verified exactly on the
   shingles themselves, block by block, and only counts and one link per text
   leave a block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pelikan.llm.components import connected_components
from pelikan.llm.tokens import ALNUM, map_chunks, mix, prefix_hash, span_hash, split_words, text_bytes, windows
from pelikan.operators.lineage import cut_lineage
from pelikan.sources.tables import read_table

SHINGLE = 5
THRESHOLD = 0.8
RECALL = 0.9995
TREES, LABELS = 20, 6
#: Signature agreement from which two texts may be of one group: two texts that are both at the
#: threshold to a third are at 0.6 at least, less three standard errors of the estimate.
MAYBE = 0.45
#: Signature agreement that two texts at the threshold have at least, less four standard errors.
NEAR = 0.65
#: Agreement with a centre from which all near texts of a text are linked to that centre too: labels
#: in which two texts differ are a distance, so theirs is at most the sum of the other two.
TAKEN = MAYBE + 1 - NEAR
#: Texts that look for further centres in one task, about.
PACK_ROWS = 20_000
#: Texts of a candidate group that are compared at a time.
BLOCK = 512

_FACTORS = mix(np.arange(1, TREES * LABELS + 1, dtype=np.uint64)) | np.uint64(1)


def prefix_length(threshold: float = THRESHOLD, recall: float = RECALL, trees: int = TREES, labels: int = LABELS) -> int:
    """The longest prefix at which a pair at the threshold shares one in some tree with the target recall."""
    for length in range(labels, 0, -1):
        if 1 - (1 - threshold**length) ** trees >= recall:
            return length
    raise ValueError(f"{trees} trees can't reach a recall of {recall}")


def _signatures(chunk: pa.RecordBatch) -> pa.RecordBatch:
    data, offsets = text_bytes(pc.utf8_lower(pc.fill_null(chunk.column("text"), "")))
    words = split_words(data, offsets, ALNUM[data])
    first, shingle = windows(words, SHINGLE)
    begin = np.searchsorted(first, words.bounds[:-1])
    some = np.diff(words.bounds) > 0
    labels = np.zeros((len(chunk), len(_FACTORS)), np.uint32)
    low = (shingle >> np.uint64(32)).astype(np.uint32)
    if some.any():
        for i, factor in enumerate(_FACTORS):
            labels[some, i] = np.minimum.reduceat(low * np.uint32(factor >> np.uint64(32) | np.uint64(1)) ^ np.uint32(factor & np.uint64(0xFFFFFFFF)), begin[some])
    sums = prefix_hash(words.key)
    same = span_hash(sums, words.bounds[:-1], words.bounds[1:])
    width = labels.shape[1]
    values = pa.array(labels.view(np.int32).ravel())
    return pa.RecordBatch.from_arrays(
        [
            chunk.column("id"), pa.array(same.view(np.int64)), pa.array(np.diff(words.bounds)),
            pa.ListArray.from_arrays(pa.array(np.arange(len(chunk) + 1) * width, pa.int32()), values),
        ],
        ["id", "same", "words", "labels"],
    )


def _further_links(pack: pa.Table) -> pa.Table:
    """Links of the texts in each prefix of ``pack`` to further centres; those ``linked`` hang together already."""
    pack = pack.sort_by([("prefix", "ascending"), ("tree", "ascending"), ("id", "ascending")])
    ids, tree, prefix, linked = (pack.column(c).to_numpy() for c in ("id", "tree", "prefix", "linked"))
    marks = np.frombuffer(b"".join(pack.column("marks").to_pylist()), np.uint8).reshape(len(ids), -1)
    edges = np.flatnonzero(np.concatenate([[True], (np.diff(prefix) != 0) | (np.diff(tree) != 0), [True]]))
    found = [np.empty((2, 0), np.int64)]
    for a, b in zip(edges[:-1], edges[1:]):
        left = np.arange(a, b)
        while len(left) > 1 and not linked[left].all():
            centre = left[np.argmin(linked[left])]
            agreeing = (marks[left] == marks[centre]).sum(axis=1)
            near = left[(agreeing >= MAYBE * TREES * LABELS) & (left != centre)]
            found.append(np.stack([ids[near], np.full(len(near), ids[centre])]))
            left = left[(agreeing < TAKEN * TREES * LABELS) & (left != centre)]
    a, b = np.unique(np.concatenate(found, axis=1), axis=1)
    return pa.table({"a": a, "b": b})


def _shingle_sets(chunk: pa.RecordBatch) -> pa.RecordBatch:
    data, offsets = text_bytes(pc.utf8_lower(pc.fill_null(chunk.column("text"), "")))
    words = split_words(data, offsets, ALNUM[data])
    first, shingle = windows(words, SHINGLE)
    at = np.searchsorted(first, words.bounds)
    sets = [np.unique(shingle[a:b]).tobytes() for a, b in zip(at[:-1], at[1:])]
    return pa.RecordBatch.from_arrays([*(chunk.column(c) for c in ("id", "component", "copies", "blocks")), pa.array(sets, pa.large_binary())], ["id", "component", "copies", "blocks", "shingles"])


def _overlaps(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """Sizes of all pairwise intersections, by products of slices of the text-by-shingle matrix."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    shingle, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    renumbered = np.cumsum(shared) - 1
    keep = shared[column]
    owner, column = owner[keep], renumbered[column[keep]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    out = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, int(shared.sum()), columns):
        a, b = np.searchsorted(column, [at, at + columns])
        part = np.zeros((len(sets), columns), np.float32)
        part[owner[a:b], column[a:b] - at] = 1
        out += part @ part.T
    return out


def _links(ids: np.ndarray, block: np.ndarray, copies: np.ndarray, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts with a link, the smallest text that each hangs together with, and the documents it is linked to."""
    sizes = np.array([len(s) for s in sets], np.float32)
    common = _overlaps(sets)
    linked = common >= THRESHOLD * (sizes[:, None] + sizes[None, :] - common) - 1e-3
    np.fill_diagonal(linked, False)
    if block.min() != block.max():  # links inside a block are found where it meets itself
        linked &= block[:, None] != block[None, :]
    label, before = ids, None
    while before is None or (label != before).any():
        label, before = np.minimum(label, np.where(linked, label[None, :], np.iinfo(np.int64).max).min(axis=1)), label
    some = linked.any(axis=1)
    return ids[some], label[some], (linked @ copies)[some]


def _verify(pack: pa.Table) -> pa.Table:
    """Verifies all pairs of each candidate group, or pair of blocks of one, in ``pack``."""
    pack = pack.sort_by("component")
    ids, component, block, copies = (pack.column(c).to_numpy() for c in ("id", "component", "block", "copies"))
    sets = [np.frombuffer(x, np.uint64) for x in pack.column("shingles").to_pylist()]
    edges = np.flatnonzero(np.diff(component, prepend=component[0] - 1, append=component[-1] + 1))
    found = [_links(ids[a:b], block[a:b], copies[a:b], sets[a:b]) for a, b in zip(edges[:-1], edges[1:])]
    return pa.table(dict(zip(("id", "partner", "links"), (np.concatenate(x).astype(np.int64) for x in zip(*found)))))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, class_id, links``: one row per document id.

    Two documents are linked if their sets of five-word shingles (lower case,
    letters and digits only) have a Jaccard similarity of 0.8 or more; a text
    of fewer words has one shingle.  ``class_id`` is the smallest id that a
    document is linked to directly or through others, ``links`` the number of
    documents it is linked to, copies included.  A document without words
    (null or empty text) has no links and its own class.  Rows without an id
    are left out; of rows with the same id and different texts the smallest text
    key counts.
    """
    named = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("long").alias("id"), F.col(text).cast("string").alias("text"))
    signed = cut_lineage(named.mapInArrow(map_chunks("text", _signatures), "id long, same long, words long, labels array<int>"))
    own = signed.groupBy("id").agg(F.min("same").alias("same"), F.max("words").alias("words"))
    copies = own.where("words > 0").groupBy("same").agg(F.min("id").alias("text_id"), F.count(F.lit(1)).alias("copies"))
    texts = signed.join(copies, (signed["id"] == copies["text_id"]) & (signed["same"] == copies["same"])).select("id", "copies", "labels").dropDuplicates(["id"])
    texts = cut_lineage(texts)

    depth = prefix_length()
    trees = texts.select("id", F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), lambda t: F.xxhash64(F.slice("labels", t * LABELS + 1, depth)))).alias("tree", "prefix"))
    centre = trees.groupBy("tree", "prefix").agg(F.min("id").alias("centre"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    shared = cut_lineage(trees.join(centre, ["tree", "prefix"]).where("id <> centre"))
    agreeing = F.aggregate(F.zip_with("labels", "other", lambda a, b: (a == b).cast("int")), F.lit(0), lambda x, y: x + y)
    compared = cut_lineage(
        shared.select("id", "centre").distinct().join(texts.select("id", "labels"), "id")
        .join(texts.select(F.col("id").alias("centre"), F.col("labels").alias("other")), "centre")
        .select("id", "centre", agreeing.alias("agreeing"))
    )
    linked = F.col("agreeing") >= MAYBE * TREES * LABELS
    loose = shared.join(compared.where(F.col("agreeing") < TAKEN * TREES * LABELS), ["id", "centre"]).select("tree", "prefix", "id", linked.alias("linked"))
    split = loose.groupBy("tree", "prefix").agg(F.count(F.lit(1)).alias("n"), F.min("linked").alias("all")).where("n > 1 and not all")
    loose = cut_lineage(loose.join(split.select("tree", "prefix"), ["tree", "prefix"]))
    marks = texts.select("id", F.unhex(F.array_join(F.transform("labels", lambda x: F.lpad(F.hex(x.bitwiseAND(255)), 2, "0")), "")).alias("marks"))
    pack = F.pmod(F.xxhash64("tree", "prefix"), F.lit(loose.count() // PACK_ROWS + 1))
    further = loose.join(marks, "id").groupBy(pack.alias("pack")).applyInArrow(_further_links, "a long, b long")
    close = compared.where(linked).select(F.col("id").alias("a"), F.col("centre").alias("b")).union(further)
    groups = cut_lineage(connected_components(close))

    sizes = groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    members = cut_lineage(groups.join(sizes, "component").join(texts.select(F.col("id").alias("node"), "copies"), "node").select(F.col("node").alias("id"), "component", "copies", "blocks"))
    bodies = named.join(members, "id").dropDuplicates(["id"])
    sets = bodies.mapInArrow(map_chunks("text", _shingle_sets), "id long, component long, copies long, blocks long, shingles binary")
    block = F.pmod(F.xxhash64("id"), F.col("blocks"))
    others = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    packs = members.count() // BLOCK + 1
    pack = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(packs))).otherwise(F.col("component"))
    dealt = (
        sets.withColumn("block", block)
        .select("*", F.explode(others).alias("other"))
        .select("*", pack.alias("pack"), F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), (F.col("blocks") == 1).alias("whole"))
    )
    found = cut_lineage(dealt.groupBy("whole", "pack", "low", "high").applyInArrow(_verify, "id long, partner long, links long"))

    classes = connected_components(found.select(F.col("id").alias("a"), F.col("partner").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("near"))
    per_text = (
        copies.join(classes.withColumnRenamed("node", "text_id"), "text_id", "left")
        .join(links.withColumnRenamed("id", "text_id"), "text_id", "left")
        .select("same", F.coalesce("component", "text_id").alias("class_id"), (F.coalesce("near", F.lit(0)) + F.col("copies") - 1).alias("links"))
    )
    return own.join(per_text, "same", "left").select(
        F.col("id").alias("doc_id"),
        F.when(F.col("words") > 0, F.col("class_id")).otherwise(F.col("id")).alias("class_id"),
        F.when(F.col("words") > 0, F.col("links")).otherwise(F.lit(0)).alias("links"),
    )


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class and number of links of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
