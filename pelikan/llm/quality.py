"""Text quality without hand labels.

1. Heuristic labellers vote good, bad or nothing on every document.
2. Only the vote patterns are counted over the corpus, at most 3 to the power
   of their number.  Expectation-maximisation estimates from the counts how
   often each labeller is right, and the probability that a pattern is good.
3. These probabilities are the labels of a hashed linear scorer, fitted on a
   bounded sample of documents and applied to all.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pelikan.llm.near_duplicates import near_duplicates
from pelikan.llm.tokens import ALNUM, NON_SPACE, lower_ascii, map_chunks, prefix_hash, span_hash, split_words, text_bytes
from pelikan.operators.lineage import cut_lineage
from pelikan.sources.tables import read_table

#: Documents that the scorer is fitted on, about.
SAMPLE = 3000
#: Hashed features: pairs of neighbouring bytes, and in the last ten the share of repeated words.
SLOTS = 4096
LABELLERS = ("symbols", "capitals", "repeated_words", "repeated_lines", "word_length", "separators")

#: Insults that are known without labels; a text that holds as many is toxic.
INSULTS = "clown disgusting idiot loser moron pathetic scum stupid trash worthless".split()
MIN_INSULTS = 1
#: Labelled documents that further insults are learned from, about; a word is one if it stands in as
#: many toxic texts, and hardly in others.  No more than the most frequent are taken.
LABELLED, MIN_TOXIC, TOXIC_SHARE, LEXICON = 20_000, 4, 0.97, 2000

_SYMBOL = np.array([33 <= b < 127 and not chr(b).isalnum() and chr(b) not in ".,;:'\"-()?" for b in range(256)])
_UPPER = np.array([65 <= b <= 90 for b in range(256)])


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values, dtype=np.float64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def _repeated(key: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """Share of the keys of every text that stood in it before."""
    order = np.lexsort((key, owner))
    again = np.zeros(len(key), bool)
    again[1:] = (key[order][1:] == key[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    return np.bincount(owner[order], weights=again, minlength=texts) / np.maximum(np.bincount(owner, minlength=texts), 1)


class _Texts:
    """What labellers and features need of a chunk of texts."""

    def __init__(self, column: pa.Array) -> None:
        self.data, self.offsets = text_bytes(column)
        self.size = np.maximum(np.diff(self.offsets), 1)
        self.words = split_words(lower_ascii(self.data), self.offsets, ALNUM[self.data])
        self.count = np.diff(self.words.bounds)
        self.repeated_words = _repeated(self.words.key, self.words.text_of, len(column))

    def votes(self) -> np.ndarray:
        """A column per labeller: 1 good, -1 bad, 0 no vote."""
        say = lambda bad, good: np.where(bad, -1, np.where(good, 1, 0))
        lines = split_words(self.data, self.offsets, self.data != 10)
        repeated_lines = _repeated(lines.key, lines.text_of, len(self.size))
        symbols = _sums(_SYMBOL[self.data], self.offsets) / self.size
        capitals = _sums(_UPPER[self.data], self.offsets) / self.size
        bars = _sums(self.data == ord("|"), self.offsets) / np.maximum(self.count, 1)
        spaced = split_words(self.data, self.offsets, NON_SPACE[self.data])
        length = _sums(NON_SPACE[self.data], self.offsets) / np.maximum(np.diff(spaced.bounds), 1)
        few = self.count < 30
        return np.stack(
            [
                say(symbols > 0.02, symbols < 0.002),
                say(capitals > 0.2, capitals < 0.06),
                np.where(few, 0, say(self.repeated_words > 0.6, self.repeated_words < 0.4)),
                np.where(np.diff(lines.bounds) < 3, 0, say(repeated_lines > 0.2, repeated_lines < 0.01)),
                say((length < 3) | (length > 9), (length > 4) & (length < 8)),
                np.where(few, 0, say(bars > 0.1, np.zeros(len(few), bool))),
            ],
            axis=1,
        )

    def slots(self) -> tuple[np.ndarray, np.ndarray]:
        """The feature slot of every byte (with the byte after it) and of every text's share of repeated words."""
        following = np.append(self.data[1:], 10).astype(np.uint32)
        following[self.offsets[1:][np.diff(self.offsets) > 0] - 1] = 10
        pair = (self.data.astype(np.uint32) << np.uint32(8)) | following
        return (pair * np.uint32(2654435761) >> np.uint32(16)) % np.uint32(SLOTS - 10), SLOTS - 10 + np.minimum(self.repeated_words * 10, 9).astype(int)

    def insults(self, lexicon: Sequence[str]) -> np.ndarray:
        data, offsets = text_bytes(pa.array(lexicon, pa.string()))
        return np.bincount(self.words.text_of, weights=np.isin(self.words.key, span_hash(prefix_hash(data), offsets[:-1], offsets[1:])), minlength=len(self.size)).astype(int)


def labeller_model(votes: np.ndarray, count: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Accuracies of the labellers, and the probability that each vote pattern is of a good text.

    ``rates[y, j, v + 1]`` is how often labeller j votes v on texts of quality y.
    """
    good = np.clip(0.5 + votes.sum(axis=1) / (2 * votes.shape[1]), 0.05, 0.95)
    for _ in range(rounds):
        weight = np.stack([(1 - good) * count, good * count])
        rates = np.stack([(weight @ (votes == v) + 0.1) / (weight.sum(axis=1, keepdims=True) + 0.3) for v in (-1, 0, 1)], axis=2)
        prior = np.log(weight.sum(axis=1) + 1)
        log = prior[:, None] + sum(np.log(rates[:, j, votes[:, j] + 1]) for j in range(votes.shape[1]))
        good = 1 / (1 + np.exp(np.clip(log[0] - log[1], -50, 50)))
    return rates, good


def fit_scorer(features: np.ndarray, good: np.ndarray, steps: int = 400, penalty: float = 1e-5) -> np.ndarray:
    """Weights of a logistic scorer for soft labels, the last one constant (Adam on the whole sample)."""
    x = np.hstack([features, np.ones((len(features), 1), np.float32)])
    balance = np.where(good > 0.5, 0.5 / max(good.mean(), 1e-3), 0.5 / max(1 - good.mean(), 1e-3))
    w, m, v = (np.zeros(x.shape[1], np.float32) for _ in range(3))
    for t in range(1, steps + 1):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        g = x.T @ ((p - good) * balance).astype(np.float32) / max(len(x), 1) + penalty * w
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        w = w - 0.3 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-6)
    return w.astype(np.float32)


def _vote_rows(chunk: pa.RecordBatch) -> pa.RecordBatch:
    code = (_Texts(chunk.column("text")).votes() + 1) @ 3 ** np.arange(len(LABELLERS))
    return pa.RecordBatch.from_arrays([pa.array(code)], ["votes"])


def _feature_rows(chunk: pa.RecordBatch) -> pa.RecordBatch:
    texts = _Texts(chunk.column("text"))
    pair, share = texts.slots()
    rows = np.repeat(np.arange(len(chunk)), np.diff(texts.offsets))
    x = np.bincount(rows * SLOTS + pair, minlength=len(chunk) * SLOTS).reshape(-1, SLOTS) / texts.size[:, None] * 100
    x[np.arange(len(chunk)), share] = 1
    code = (texts.votes() + 1) @ 3 ** np.arange(len(LABELLERS))
    return pa.RecordBatch.from_arrays([pa.array(code), pa.array([r.tobytes() for r in x.astype(np.float32)])], ["votes", "features"])


def learned_insults(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic") -> list[str]:
    """Words that set toxic texts apart, from a bounded sample of labelled documents.

    Near copies with the same label count as one text, so a word is not an
    insult because one toxic text that holds it was copied.
    """
    given = labels.where(F.col(toxic).isNotNull()).select(doc_id, (F.col(toxic) == 1).cast("int").alias("_toxic"))
    part = min(1.0, LABELLED / max(given.count(), 1))
    chosen = given.where(F.pmod(F.xxhash64(doc_id), F.lit(1_000_000)) < int(part * 1_000_000) + 1)
    lowered = F.translate(F.col("_text"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    labelled = cut_lineage(docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("_text"), F.col(doc_id).alias("_id")).join(chosen.withColumnRenamed(doc_id, "_id"), "_id").drop("_id"))
    classes = near_duplicates(labelled, text="_text").select("doc_id", "class_id")
    first = labelled.select("doc_id", "_toxic").join(classes, "doc_id").groupBy("class_id", "_toxic").agg(F.min("doc_id").alias("doc_id"))
    texts = labelled.join(first.select("doc_id", "_toxic"), ["doc_id", "_toxic"]).dropDuplicates(["doc_id", "_toxic"])
    words = texts.select("_toxic", F.explode(F.array_distinct(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"))).alias("word"))
    found = words.where("word <> ''").groupBy("word").agg(F.sum("_toxic").alias("toxic"), F.count(F.lit(1)).alias("all"))
    telling = found.where((F.col("toxic") >= MIN_TOXIC) & (F.col("toxic") >= F.col("all") * TOXIC_SHARE))
    return [r["word"] for r in telling.sort(F.desc("toxic"), "word").limit(LEXICON).collect()]


def score_quality(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", sample: int = SAMPLE, insults: Sequence[str] = INSULTS) -> DataFrame:
    """``doc_id, quality`` (0 to 1), ``insults`` (their number), ``toxic`` and ``keep`` for every row.

    ``keep`` holds for texts of quality 0.5 or more that are not toxic.  Null
    and empty texts have quality 0.  Equal rows get equal results.
    """
    texts = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    full = texts.where(F.length("text") > 0)
    patterns = full.select("text").mapInArrow(map_chunks("text", _vote_rows), "votes long").groupBy("votes").count().toPandas()
    total = int(patterns["count"].sum())
    votes = patterns["votes"].to_numpy()[:, None] // 3 ** np.arange(len(LABELLERS)) % 3 - 1
    _, good = labeller_model(votes.astype(int), patterns["count"].to_numpy(float))
    good_of = dict(zip(patterns["votes"], good))

    part = min(1.0, sample / max(total, 1))
    chosen = full.where(F.pmod(F.xxhash64("text", "doc_id"), F.lit(1_000_000)) < int(part * 1_000_000) + 1).limit(2 * sample)
    rows = chosen.select("text").mapInArrow(map_chunks("text", _feature_rows), "votes long, features binary").toArrow()
    features = np.frombuffer(b"".join(rows.column("features").to_pylist()), np.float32).reshape(-1, SLOTS)
    weights = fit_scorer(features, np.array([good_of[v] for v in rows.column("votes").to_pylist()]))

    def score(chunk: pa.RecordBatch) -> pa.RecordBatch:
        part = _Texts(chunk.column("text"))
        pair, share = part.slots()
        value = _sums(weights[pair], part.offsets) / part.size * 100 + weights[share] + weights[-1]
        quality = np.where(np.diff(part.offsets) > 0, 1 / (1 + np.exp(-np.clip(value, -50, 50))), 0.0)
        return pa.RecordBatch.from_arrays([chunk.column("doc_id"), pa.array(quality), pa.array(part.insults(insults))], ["doc_id", "quality", "insults"])

    toxic = F.col("insults") >= MIN_INSULTS
    return texts.mapInArrow(map_chunks("text", score), "doc_id long, quality double, insults long").withColumns({"toxic": toxic, "keep": (F.col("quality") >= 0.5) & ~toxic})


def document_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document."""
    docs = read_table(spark, tables_dir, "documents")
    return score_quality(docs, insults=[*INSULTS, *learned_insults(docs, read_table(spark, tables_dir, "labels"))])
