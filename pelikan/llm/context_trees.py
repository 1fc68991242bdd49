"""Language-model scores from context-tree weighting over the bytes of texts.

A text is its lower-case words with one blank between them, closed by an end
sign.  Every byte is coded as eight binary decisions.  Each decision has a tree
of contexts, the none to five bytes before it, which run on over blanks into the
words before.  Each node estimates the decision by Krichevsky and Trofimov's
rule, and weighting mixes the estimates of all depths by how well each has coded
the corpus.

Texts are counted as distinct pieces of six bytes, and predictions go back the
same way.  The trees are grown in groups of pieces with the same two bytes
before the last; the two upper levels, which all groups share, have a fixed size
and are added up from them.  Tables of words and pieces grow with the corpus and
are shuffled.  Only the most frequent entries, never more than ``SENT``, go to
all tasks, so that the rare ones alone are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pelikan.llm.tokens import NON_SPACE, Words, chunks, lower_ascii, map_chunks, split_words, text_bytes
from pelikan.operators.lineage import cut_lineage
from pelikan.sources.tables import read_table

DEPTH = 5
#: Context bytes that all pieces of a group have in common.
COMMON = 2
#: Words and pieces sent to all tasks, at most.
SENT = 1 << 21
#: Distinct pieces whose trees are grown in one task, about.
PACK_PIECES = 200_000

#: Signs that no word can hold: before a text, its end, and between words.
START, END, BETWEEN = 0x09, 0x0A, 0x20


def _words(chunk: pa.RecordBatch) -> Words:
    data, offsets = text_bytes(chunk.column("text"))
    data = lower_ascii(data)
    return split_words(data, offsets, NON_SPACE[data])


def pieces(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Every sign of every text, in the lowest byte, with the ``DEPTH`` signs before it; and the text it is of."""
    length, text_of = words.end - words.start, words.text_of
    empty = np.diff(words.bounds) == 0
    after = np.cumsum(length + 1) - 1 + np.cumsum(empty)[text_of]  # where the sign after each word goes
    size = np.bincount(text_of, weights=length + 1, minlength=len(empty)).astype(np.int64) + empty
    signs = np.full(int(size.sum()), END, np.uint64)
    skipped = np.cumsum(length) - length
    letter = np.arange(int(length.sum()))
    signs[np.repeat(after - length - skipped, length) + letter] = words.data[np.repeat(words.start - skipped, length) + letter]
    followed = np.ones(len(after), bool)
    followed[words.bounds[1:][~empty] - 1] = False
    signs[after[followed]] = BETWEEN
    text = np.repeat(np.arange(len(size)), size)
    place = np.arange(len(signs)) - (np.cumsum(size) - size)[text]
    piece = signs.copy()
    for d in range(1, DEPTH + 1):
        before = np.full(len(signs), START, np.uint64)
        before[d:] = signs[:-d]
        before[place < d] = START
        piece |= before << np.uint64(8 * d)
    return piece, text


def _keys(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Keys of all words (63 bits) and pieces (48 bits), each with the text it is of."""
    return words.key >> np.uint64(1), words.text_of, *pieces(words)


def _count(chunk: pa.RecordBatch) -> pa.RecordBatch:
    """Distinct words (negative keys) and pieces of a chunk: occurrences in all texts and in learned ones."""
    learned = chunk.column("learn").to_numpy(zero_copy_only=False).astype(np.uint64)
    word, text_of, piece, text = _keys(_words(chunk))
    parts = []
    for key, of, sign in ((word, text_of, -1), (piece, text, 1)):
        marked, n = np.unique(key << np.uint64(1) | learned[of], return_counts=True)
        key = (marked >> np.uint64(1)).view(np.int64)
        parts.append([key if sign > 0 else ~key, n, n * (marked & np.uint64(1)).astype(np.int64)])
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*parts)], ["key", "seen", "n"])


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series after a shift by seven."""
    shift = np.log(x * (x + 1) * (x + 2)) + np.log((x + 3) * (x + 4) * (x + 5) * (x + 6))
    y = x + 7
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5) - shift


def _weigh(ones: np.ndarray, total: np.ndarray, below: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """How well nodes have coded their decisions (log likelihood), and the weight of their own estimate in it."""
    own = _log_gamma(ones + 0.5) + _log_gamma(total - ones + 0.5) - _log_gamma(total + 1) - np.log(np.pi)
    if below is None:
        return own, np.ones(len(own))
    both = np.logaddexp(own, below)
    return both - np.log(2), np.exp(own - both)


class Mixture:
    """The prediction of one decision, from the deepest context up; contexts that learning never met have no say."""

    def __init__(self, size: int):
        self.one, self.deeper = np.full(size, 0.5), np.zeros(size, bool)

    def add(self, weight: np.ndarray, ones: np.ndarray, total: np.ndarray) -> None:
        own = (ones + 0.5) / (total + 1)
        self.one = np.where(total > 0, np.where(self.deeper, weight * own + (1 - weight) * self.one, own), self.one)
        self.deeper |= total > 0


def _grow(piece: np.ndarray, count: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, Mixture, tuple[np.ndarray, ...]]]:
    """For each of the eight decisions of all (distinct) pieces: the bits before it, the bit, the mixture of
    the contexts from ``DEPTH`` up to ``COMMON`` bytes, and those last nodes: key, ones, total, log likelihood."""
    context, byte = piece >> np.uint64(8), (piece & np.uint64(255)).astype(np.int64)
    for bit in range(8):
        prefix, one = (1 << bit) | (byte >> (8 - bit)), (byte >> (7 - bit)) & 1
        mixture, node, coded = Mixture(len(piece)), None, None
        for depth in range(DEPTH, COMMON - 1, -1):
            key = (context & np.uint64((1 << 8 * depth) - 1)) << np.uint64(8) | prefix.astype(np.uint64)
            if node is None:
                keys, node = np.unique(key, return_inverse=True)
                ones, total = (np.bincount(node, weights=w, minlength=len(keys)) for w in (count * one, count))
            else:  # nodes are sums of those below, each of which has one parent
                first = np.empty(len(ones), np.int64)
                first[node] = np.arange(len(piece))
                keys, parent = np.unique(key[first], return_inverse=True)
                ones, total, coded = (np.bincount(parent, weights=w, minlength=len(keys)) for w in (ones, total, coded))
                node = parent[node]
            coded, weight = _weigh(ones, total, coded)
            mixture.add(weight[node], ones[node], total[node])
        yield prefix, one, mixture, (keys, ones, total, coded)


def _common_nodes(group: pa.Table) -> pa.Table:
    """What a group adds to the nodes of one context byte: ``node`` is that byte and the bits before the decision."""
    piece, count = group.column("key").to_numpy().view(np.uint64), group.column("n").to_numpy().astype(float)
    sums = np.zeros((3, 1 << 16))
    for _, _, _, (keys, *values) in _grow(piece, count):
        node = (keys & np.uint64(0xFFFF)).astype(np.int64)
        sums += [np.bincount(node, weights=v, minlength=1 << 16) for v in values]
    some = np.flatnonzero(sums[1])
    return pa.table({"node": some, **dict(zip(("ones", "total", "coded"), sums[:, some]))})


def upper_levels(sums: np.ndarray) -> list[np.ndarray]:
    """Weight, ones and total of the nodes of one context byte and of none, from the sums of the nodes below."""
    levels = []
    for _ in range(COMMON):
        ones, total, below = sums
        coded, weight = _weigh(ones, total, below)
        levels.append(np.stack([weight, ones, total]))
        sums = np.tile(np.stack([ones, total, coded]).reshape(3, 256, 256).sum(axis=1), 256)
    return levels


def predict(piece: np.ndarray, count: np.ndarray, upper: list[np.ndarray]) -> np.ndarray:
    """log10 probability of the last byte of every piece after the others, learned from the counts.

    Pieces must be distinct and hold all counted ones with the same ``COMMON`` bytes before the last.
    """
    out = np.zeros(len(piece))
    last = (piece >> np.uint64(8) & np.uint64(255)).astype(np.int64) << 8
    for prefix, one, mixture, _ in _grow(piece, count):
        for level in upper:
            mixture.add(*level[:, last | prefix])
        out += np.log10(np.where(one == 1, mixture.one, 1 - mixture.one))
    return out


def _look_up(batches: Iterator[pa.RecordBatch], sent: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """A row per text with the sums over its frequent words and pieces, and a row for each rare one."""
    row = TaskContext.get().partitionId() << 40
    keys = sent["key"]
    for batch in batches:
        for chunk in chunks(batch, "text"):
            words, n = _words(chunk), len(chunk)
            word, text_of, piece, text = _keys(words)
            sums, rare, rare_text = {}, [], []
            for name, key, of in (("base", ~word.view(np.int64), text_of), ("score", piece.view(np.int64), text)):
                distinct, which = np.unique(key, return_inverse=True)
                at = np.minimum(np.searchsorted(keys, distinct), max(len(keys) - 1, 0))
                found = keys[at] == distinct if len(keys) else np.zeros(len(distinct), bool)
                take = lambda c: np.bincount(of, weights=(np.where(found, sent[c][at], 0) if len(keys) else np.zeros(len(distinct)))[which], minlength=n)
                sums[name] = take("value")
                if name == "base":
                    sums["known"] = take("known")
                missing = np.flatnonzero(~found[which])
                rare.append(key[missing])
                rare_text.append(of[missing])
            rare, rare_text = np.concatenate(rare), np.concatenate(rare_text)
            owner, none = np.concatenate([np.arange(n), rare_text]), np.zeros(len(rare))
            fill = lambda values, kind=float: pa.array(np.concatenate([values, none]).astype(kind))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(row + owner), chunk.column("id").take(pa.array(owner)), chunk.column("learn").take(pa.array(owner)),
                    pa.array(np.concatenate([row + np.arange(n), rare])), pa.array(np.arange(len(owner)) >= n),
                    fill(np.diff(words.bounds), np.int64), fill(np.diff(words.offsets), np.int64), *(fill(sums[c]) for c in ("known", "base", "score")),
                ],
                ["row", "id", "learn", "key", "rare", "words", "bytes", "known", "base", "score"],
            )
            row += n


def _most_frequent(valued: DataFrame) -> DataFrame:
    """The entries above the lowest power of two of occurrences that no more than ``SENT`` entries reach."""
    power = F.floor(F.log2("seen"))
    left, least = SENT, 64
    for r in valued.groupBy(power.alias("power")).agg(F.count(F.lit(1)).alias("n")).sort(F.desc("power")).collect():  # 64 rows at most
        left -= r["n"]
        if left < 0:
            break
        least = r["power"]
    return valued.where(power >= least)


def score_texts(docs: DataFrame, learn: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The model's score of every text, learned from the rows where ``learn`` holds.

    Returns for each row its id and whether it was held out, ``n_tokens``,
    ``n_known`` (tokens met in learning), ``train_tokens``, ``base_score``
    (log10 probability under smoothed token frequencies), ``score`` (log10
    probability under the context trees) and ``bits_per_byte``, the code length.
    Null text counts as empty: an end sign only.  Equal rows and rows without an
    id are scored each.  With nothing to learn from, ``score`` is null.
    """
    marked = docs.select(
        F.col(doc_id).cast("long").alias("id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"),
        F.coalesce(learn, F.lit(False)).alias("learn"),
    )
    counted = marked.select("text", "learn").mapInArrow(map_chunks("text", _count), "key long, seen long, n long")
    counted = cut_lineage(counted.groupBy("key").agg(F.sum("seen").alias("seen"), F.sum("n").alias("n")))
    word = F.col("key") < 0
    totals = counted.agg(
        F.count_if(word & (F.col("n") > 0)).alias("distinct"), F.count_if(~word).alias("pieces"), F.sum(F.when(word, F.col("n"))).alias("words"),
        F.sum(F.when(~word & (F.col("key").bitwiseAND(F.lit(255)) == END), F.col("n"))).alias("ends"),
    ).first()
    ends = totals["ends"] or 0
    tokens, distinct = (totals["words"] or 0) + ends, totals["distinct"] + (ends > 0)

    common = F.shiftright("key", 8).bitwiseAND(F.lit((1 << 8 * COMMON) - 1))
    pack = F.pmod(F.xxhash64(common), F.lit(totals["pieces"] // PACK_PIECES + 1))
    packs = counted.where(~word).select("key", "seen", "n", pack.alias("pack")).groupBy("pack")
    nodes = packs.applyInArrow(_common_nodes, "node long, ones double, total double, coded double")
    nodes = nodes.groupBy("node").agg(*(F.sum(c).alias(c) for c in ("ones", "total", "coded"))).toArrow()  # 65,536 rows at most
    sums = np.zeros((3, 1 << 16))
    sums[:, nodes.column("node").to_numpy()] = [nodes.column(c).to_numpy() for c in ("ones", "total", "coded")]
    upper = upper_levels(sums)

    def predicted(group: pa.Table) -> pa.Table:
        key, n = group.column("key"), group.column("n").to_numpy().astype(float)
        return pa.table({"key": key, "seen": group.column("seen"), "known": np.zeros(len(n)), "value": predict(key.to_numpy().view(np.uint64), n, upper)})

    smoothed = lambda n: F.log10((n + F.lit(0.1)) / F.lit(tokens + 0.1 * (distinct + 1)))
    bases = counted.where(word).select("key", "seen", (F.col("n") > 0).cast("double").alias("known"), smoothed(F.col("n")).alias("value"))
    valued = cut_lineage(bases.union(packs.applyInArrow(predicted, "key long, seen long, known double, value double")))

    often = _most_frequent(valued).select("key", "known", "value").toArrow().sort_by("key")
    sent = docs.sparkSession.sparkContext.broadcast({c: often.column(c).to_numpy() for c in often.column_names})
    schema = "row long, id long, learn boolean, key long, rare boolean, words long, bytes long, known double, base double, score double"
    added = marked.mapInArrow(lambda batches: _look_up(batches, sent.value), schema)
    others = valued.select(F.col("key").alias("entry"), F.col("known").alias("is_known"), "value")
    value = lambda wanted: F.coalesce(F.when(wanted, F.col("value")), F.lit(0.0))
    texts = (
        added.join(others, (F.col("key") == F.col("entry")) & F.col("rare"), "left")
        .groupBy("row", "id", "learn")
        .agg(
            F.sum("words").alias("words"), F.sum("bytes").alias("bytes"), F.sum(F.col("known") + F.coalesce("is_known", F.lit(0.0))).alias("known"),
            F.sum(F.col("base") + value(word)).alias("base"), F.sum(F.col("score") + value(~word)).alias("score"),
        )
    )
    return texts.withColumn("score", F.col("score") if ends else F.lit(None).cast("double")).select(
        F.col("id").alias("doc_id"), (~F.col("learn")).alias("held_out"), (F.col("words") + 1).alias("n_tokens"),
        (F.col("known") + int(ends > 0)).cast("long").alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + smoothed(F.lit(ends))).alias("base_score"), "score",
        (-F.col("score") / float(np.log10(2)) / (F.col("bytes") + 1)).alias("bits_per_byte"),
    )


def held_in(doc_id: str, folds: int) -> Column:
    """Whether a document belongs to the folds that are learned from (all but fold 0 by checksum of its id)."""
    return F.crc32(F.col(doc_id).cast("string")) % folds != 0


def text_scores_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores all documents, learning from nine tenths of them."""
    docs = read_table(spark, tables_dir, "documents")
    return score_texts(docs, held_in("doc_id", 10))
