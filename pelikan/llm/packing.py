"""Packing token ids into windows of one length by Karmarkar and Karp's multiway differencing.

Texts are encoded and packed in one pass, where they are read, so no token is
shuffled.  A text longer than the capacity first fills windows of its own.  The
rests are gathered until they fill ``GROUP`` windows and are dealt to them by
differencing: partial partitions are merged, the fullest window of one with the
emptiest of the other, the least balanced first.  That leaves near-equal
windows.  What stands out above the capacity is cut off and fills the windows
below it; if all are full, another window is opened.  Ids that are left over
wait for the next group, so only the last windows of a task have room left.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from pelikan.llm.tokens import chunks
from pelikan.llm.word_ids import word_ids
from pelikan.sources.tables import read_table

#: Ids in a window, and the id that closes every document.
CAPACITY, END_ID = 2048, 1
#: Windows that are balanced together.
GROUP = 128
#: Room for fewer ids than this is left as padding rather than cutting another document for it.
SLACK = 8
#: Bytes of text that are encoded together.
TEXT_BYTES = 8 << 20


@dataclass
class Piece:
    """Ids ``start:start + length`` of row ``row``."""

    row: int
    start: int
    length: int

    def cut(self, length: int) -> Piece:
        """Takes ``length`` ids off the end."""
        self.length -= length
        return Piece(self.row, self.start + self.length, length)


def balanced(sizes: list[int], windows: int) -> np.ndarray:
    """The window of every item, so that the windows' sums are near-equal (largest differencing method).

    A partial partition is its sums in falling order, less the smallest.
    """
    if not sizes:
        return np.empty(0, np.int64)
    sums: list[np.ndarray] = []
    for size in sizes:
        alone = np.zeros(windows, np.int64)
        alone[0] = size
        sums.append(alone)
    heap = [(-size if windows > 1 else 0, i) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        both = sums[a] + sums[b][::-1]
        order = np.argsort(-both, kind="stable")
        both = both[order]
        merges.append((a, b, order))
        sums[a] = sums[b] = None
        heapq.heappush(heap, (int(both[-1] - both[0]), len(sums)))
        sums.append(both - both[-1])
    place: list[np.ndarray | None] = [None] * len(sums)  # the window of each of a partition's sums
    place[-1] = np.arange(windows)
    for merged, (a, b, order) in zip(range(len(sums) - 1, len(sizes) - 1, -1), reversed(merges)):
        place[a] = np.empty(windows, np.int64)
        place[a][order] = place[merged]
        place[b] = place[a][::-1]
        place[merged] = None
    return np.array([place[i][0] for i in range(len(sizes))])


def fill(pieces: list[Piece], windows: int, capacity: int, slack: int = 0) -> tuple[list[list[Piece]], list[Piece]]:
    """Windows of at most ``capacity`` ids, and the pieces that all of them have no room for."""
    out: list[list[Piece]] = [[] for _ in range(windows)]
    for piece, window in zip(pieces, balanced([p.length for p in pieces], windows)):
        out[window].append(piece)
    room = [capacity - sum(p.length for p in window) for window in out]
    loose = []
    for i, window in enumerate(out):
        while room[i] < 0:
            last = window[-1]
            part = last.cut(-room[i]) if last.length > -room[i] else window.pop()
            loose.append(part)
            room[i] += part.length
    for i, window in enumerate(out):
        while room[i] > slack and loose:
            part = loose.pop()
            if part.length > room[i]:
                loose.append(part.cut(part.length - room[i]))
            window.append(part)
            room[i] -= part.length
    return out, loose


class Packer:
    """Deals the rows of one task to windows; ``close`` is given every window once it is done."""

    def __init__(self, capacity: int, group: int, slack: int) -> None:
        self.capacity, self.group, self.slack = capacity, group, slack
        self.rests: list[Piece] = []
        self.waiting = 0

    def add(self, row: int, length: int) -> Iterator[list[Piece]]:
        whole = length - length % self.capacity
        for start in range(0, whole, self.capacity):
            yield [Piece(row, start, self.capacity)]
        if length > whole:
            self.rests.append(Piece(row, whole, length - whole))
            self.waiting += length - whole
        if self.waiting >= self.group * self.capacity:
            yield from self._pack(self.waiting // self.capacity)

    def _pack(self, windows: int) -> Iterator[list[Piece]]:
        full, self.rests = fill(self.rests, windows, self.capacity, self.slack)
        self.waiting = sum(p.length for p in self.rests)
        yield from full

    def finish(self) -> Iterator[list[Piece]]:
        while self.rests:
            yield from self._pack(-(-self.waiting // self.capacity))


def pack_texts(
    docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", capacity: int = CAPACITY, end_id: int = END_ID,
    group: int = GROUP, slack: int = SLACK,
) -> DataFrame:
    """Packs whole texts into windows; a row for every piece of a text.

    ``tokenizer`` is the path of a tokenizer's JSON file, read once where the
    job is started.  Columns: the document's id, ``start`` (its ids before the
    piece), ``length``, ``ids`` (little-endian unsigned 32-bit, as loaders map
    them), ``doc_tokens`` (with the closing id), ``sequence_id`` and ``offset``
    of the piece in its window, ``sequence_tokens`` and ``padded_tokens``: a
    window is padded to the capacity, unless it holds a power of two of ids.

    A null or empty text has its closing id only.  Rows with a null or repeated
    id are packed each on its own; their pieces are told apart by their places
    only.  Other columns are not read.  Windows are numbered inside each
    partition, so a task that is run again gives the same numbers.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    names = ["start", "length", "ids", "doc_tokens", "sequence_id", "offset", "sequence_tokens"]
    id_field = StructField("_id", docs.schema[doc_id].dataType)
    schema = StructType([id_field, *[StructField(n, BinaryType() if n == "ids" else LongType()) for n in names]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = word_ids(definition), Packer(capacity, group, slack)
        sequence = TaskContext.get().partitionId() << 33
        rows: dict[int, tuple[object, np.ndarray]] = {}  # of the pieces that wait: id and ids
        number = 0
        out: list[tuple] = []

        def put(windows: Iterator[list[Piece]]) -> None:
            nonlocal sequence
            for window in windows:
                offset, total = 0, sum(p.length for p in window)
                for p in window:
                    key, ids = rows[p.row]
                    out.append((key, p.start, p.length, ids[p.start : p.start + p.length].tobytes(), len(ids), sequence, offset, total))
                    offset += p.length
                sequence += 1

        def flush() -> pa.RecordBatch:
            columns = [pa.array(c, f.type) for c, f in zip(zip(*out), arrow)]
            out.clear()
            return pa.RecordBatch.from_arrays(columns, arrow.names)

        for batch in batches:
            arrow = pa.schema([pa.field("_id", batch.schema.field("_id").type), *[pa.field(n, pa.binary() if n == "ids" else pa.int64()) for n in names]])
            for chunk in chunks(batch, "_text", TEXT_BYTES):
                ids, at = encode.of(chunk.column("_text"))
                for i, key in enumerate(chunk.column("_id").to_pylist()):
                    rows[number] = key, np.append(ids[at[i] : at[i + 1]], np.uint32(end_id)).astype("<u4")
                    put(packer.add(number, len(rows[number][1])))
                    number += 1
                waiting = {p.row for p in packer.rests}
                rows = {row: kept for row, kept in rows.items() if row in waiting}
                if out:
                    yield flush()
        put(packer.finish())
        if out:
            yield flush()

    packed = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text")).mapInArrow(run, schema)
    used = F.col("sequence_tokens")
    padded = F.when(used.bitwiseAND(used - 1) == 0, used).otherwise(F.lit(capacity))
    return packed.select(F.col("_id").alias(doc_id), *names, padded.alias("padded_tokens"))


def packed_documents_job(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Packs all documents; each piece with a checksum of its ids in their place.

    The tokenizer is ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names, unless a path is given.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_texts(read_table(spark, tables_dir, "documents"), path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
