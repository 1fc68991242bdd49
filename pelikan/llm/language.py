"""Language of every word and text, with a linear-chain conditional random field.

A word's features are its letter trigrams, its first and last letters and the
word itself, all hashed into one table with a weight per language.  Learned
transitions tie neighbouring words together, so words in code-switched text are
labelled in context by the forward-backward algorithm.  A text's language is
the one that holds most of its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pelikan.llm.context_trees import held_in
from pelikan.llm.tokens import ALNUM, chunks, split_words, text_bytes
from pelikan.sources.tables import read_table

#: Documents of each language that the model is fitted on, about.
SAMPLE = 100
SLOTS = 1 << 17
#: Words of one language in a row, and in one chain, in the code-switched text made for fitting.
RUN, CHAIN = 16, 64
UNKNOWN = "und"

_LETTER = ALNUM & np.array([not 48 <= b <= 57 for b in range(256)])


def _slot(x: np.ndarray, kind: int) -> np.ndarray:
    return ((x + np.uint64(kind)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)).astype(np.int64) % SLOTS


class WordFeatures:
    """Hashed feature slots of the words of a chunk: some of each letter, three of each word."""

    def __init__(self, column: pa.Array) -> None:
        lowered = pc.utf8_lower(pc.fill_null(column, ""))
        # a blank between texts keeps the letters of one out of the features of the next
        data, offsets = text_bytes(pc.binary_join_element_wise(lowered, "", " "))
        self.words = split_words(data, offsets, _LETTER[data])
        self.bounds = self.words.bounds
        padded = np.concatenate([[32, 32, 32], np.where(_LETTER[data], data, 32), [32, 32, 32]]).astype(np.uint64)
        at = lambda place, n: sum(padded[place + 3 + i] << np.uint64(8 * i) for i in range(n))
        inside = np.flatnonzero(_LETTER[data])
        self.letters = _slot(at(inside - 1, 3), 1)
        self.first_letter = np.searchsorted(inside, self.words.start)
        self.affixes = np.stack([_slot(at(self.words.start - 1, 4), 2), _slot(at(self.words.end - 3, 4), 3), _slot(self.words.key, 4)], axis=1)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """A score for each word and language."""
        if not len(self.first_letter):
            return np.zeros((0, weights.shape[1]), np.float32)
        return np.add.reduceat(weights[self.letters], self.first_letter, axis=0) + weights[self.affixes].sum(axis=1)


def marginals(scores: np.ndarray, bounds: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Probability of each language for each word, by forward-backward over all chains at once.

    ``moves`` are transition probabilities up to a factor.  Words are laid out
    by their place in the chain, the longest chain first, so each step works on
    one block of rows.
    """
    length = np.diff(bounds)
    order = np.argsort(-length, kind="stable")
    rank = np.empty(len(length), np.int64)
    rank[order] = np.arange(len(length))
    live = len(length) - np.searchsorted(np.sort(length), np.arange(length.max(initial=0)), side="right")
    block = np.concatenate([[0], np.cumsum(live)])
    place = np.arange(len(scores)) - np.repeat(bounds[:-1], length)
    row = block[place] + np.repeat(rank, length)
    local = np.empty(scores.shape, np.float64)
    local[row] = np.exp(scores - scores.max(axis=1, keepdims=True))
    ahead = local.copy()
    for t in range(len(live)):
        now = ahead[block[t] : block[t + 1]]
        if t:
            now *= ahead[block[t - 1] : block[t - 1] + live[t]] @ moves
        now /= now.sum(axis=1, keepdims=True)
    back = np.ones_like(local)
    for t in range(len(live) - 2, -1, -1):
        later = slice(block[t + 1], block[t + 2])
        value = (local[later] * back[later]) @ moves.T
        back[block[t] : block[t] + live[t + 1]] = value / value.sum(axis=1, keepdims=True)
    both = ahead * back
    return (both / both.sum(axis=1, keepdims=True))[row]


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    moves: np.ndarray

    def word_languages(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Language probabilities of all words, and the bounds of each text's words."""
        features = WordFeatures(column)
        return marginals(features.scores(self.weights), features.bounds, self.moves), features.bounds


def fit(texts: pa.Array, labels: np.ndarray, languages: list[str], rounds: int = 40, seed: int = 7) -> LanguageModel:
    """Fits the field on code-switched chains put together from runs of words of labelled texts.

    Full-gradient AdaGrad: the gradient of a feature is how often it was
    observed with a language less how often the model expects it.
    """
    features = WordFeatures(texts)
    count = np.diff(features.bounds)
    label = np.repeat(labels, count)
    n, kinds = len(label), len(languages)
    runs = np.arange(0, n, RUN)
    shuffled = np.random.default_rng(seed).permutation(len(runs))
    order = np.concatenate([np.arange(runs[r], min(runs[r] + RUN, n)) for r in shuffled]) if n else np.empty(0, np.int64)
    bounds = np.append(np.arange(0, n, CHAIN), n)
    truth = np.eye(kinds, dtype=np.float32)[label]
    step = label[order]
    inner = np.ones(max(n - 1, 0), bool)
    inner[bounds[1:-1] - 1] = False
    moves = np.ones((kinds, kinds))
    np.add.at(moves, (step[:-1][inner], step[1:][inner]), 1)
    moves /= moves.sum(axis=1, keepdims=True)
    weights, scale = np.zeros((SLOTS, kinds), np.float32), np.full((SLOTS, kinds), 1e-6, np.float32)
    letter_word = np.repeat(np.arange(n), np.diff(np.append(features.first_letter, len(features.letters))))
    slots = np.concatenate([features.letters, features.affixes.T.ravel()]).astype(np.int32)
    owner = np.concatenate([letter_word, np.tile(np.arange(n), 3)]).astype(np.int32)
    for _ in range(rounds if n else 0):
        expected = np.empty((n, kinds))
        expected[order] = marginals(features.scores(weights)[order], bounds, moves)
        error = (truth - expected).astype(np.float32)
        gradient = np.stack([np.bincount(slots, weights=error[owner, k], minlength=SLOTS) for k in range(kinds)], axis=1) / n - 1e-8 * weights
        scale += gradient**2
        weights += (0.2 * gradient / np.sqrt(scale)).astype(np.float32)
    return LanguageModel(languages, weights, moves)


def fit_on_corpus(docs: DataFrame, learn: Column, text: str = "text", lang: str = "lang", sample: int = SAMPLE) -> LanguageModel:
    """Fits on about ``sample`` documents of each language, chosen by a hash of their text."""
    labelled = docs.where(learn & F.col(lang).isNotNull() & (F.length(text) > 0)).select(F.col(text).cast("string").alias("text"), F.col(lang).cast("string").alias("lang"))
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().sort("lang").collect()}
    parts = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, int(min(1.0, sample / n) * 1_000_000) + 1)]) if counts else None
    chosen = labelled.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.try_element_at(parts, F.col("lang"))).limit(2 * sample * len(counts)) if counts else labelled.limit(0)
    rows = chosen.toArrow().sort_by([("lang", "ascending"), ("text", "ascending")])
    languages = list(counts)
    numbers = np.array([languages.index(x) for x in rows.column("lang").to_pylist()], np.int64)
    return fit(rows.column("text").combine_chunks(), numbers, languages)


def with_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, its share of the words ``score``, and all ``shares`` in the model's order.

    A text that is null or has no letter is ``und`` with score 0.  Equal texts
    get equal results.  Columns of these names in ``docs`` are replaced.
    """
    names = np.array([*model.languages, UNKNOWN], object)
    none = len(model.languages)

    def label(chunk: pa.RecordBatch) -> pa.Array:
        found, bounds = model.word_languages(chunk.column("text"))
        total = np.concatenate([np.zeros((1, found.shape[1])), np.cumsum(found, axis=0)])
        shares = (total[bounds[1:]] - total[bounds[:-1]]) / np.maximum(np.diff(bounds), 1)[:, None]
        some = (np.diff(bounds) > 0) & (none > 0)
        best = np.where(some, shares.argmax(axis=1), none) if none else np.full(len(chunk), none)
        score = np.clip(np.where(some, shares.max(axis=1, initial=0), 0.0), 0, 1)
        each = pa.ListArray.from_arrays(pa.array(np.arange(len(chunk) + 1) * none, pa.int32()), pa.array(shares.ravel()))
        return pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score), each], ["lang_pred", "score", "shares"])

    def labels(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.struct([("lang_pred", pa.string()), ("score", pa.float64()), ("shares", pa.list_(pa.float64()))])
        for batch in batches:
            parts = [label(x) for x in chunks(pa.record_batch([batch], ["text"]), "text")]
            yield pa.concat_arrays(parts) if parts else pa.array([], kind)

    # a text without letters is handed over as none at all
    body = F.when(F.regexp_like(F.col(text), F.lit(r"\p{L}")), F.col(text).cast("string"))
    labelled = F.arrow_udf(labels, "lang_pred string, score double, shares array<double>")(body)
    names_ = ("lang_pred", "score", "shares")
    return docs.withColumn("_language", labelled).withColumns({c: F.col(f"_language.{c}") for c in names_}).drop("_language")


def document_languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_on_corpus(docs, held_in("doc_id", 5))
    labelled = with_languages(docs.select("doc_id", "text"), model)
    return labelled.select("doc_id", (~held_in("doc_id", 5)).alias("held_out"), "lang_pred", "score", "shares")
