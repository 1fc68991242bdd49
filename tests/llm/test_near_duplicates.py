"""Near duplicates against all pairs, and their components."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from pelikan.llm.components import connected_components
from pelikan.llm.near_duplicates import LABELS, TREES, _signatures, near_duplicates, prefix_length

WORDS = [f"w{i}" for i in range(400)]


def _expected(docs: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    sets = {}
    for d, text in docs.items():
        w = re.findall(r"[^\W_]+", (text or "").lower())
        sets[d] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    near = {d: {e for e in docs if e != d and sets[d] and len(sets[d] & sets[e]) >= 0.8 * len(sets[d] | sets[e])} for d in docs}
    label = {d: d for d in docs}
    for _ in docs:
        label = {d: min([label[d], *(label[e] for e in near[d])]) for d in docs}
    return {d: (label[d], len(near[d])) for d in docs}


def test_equals_all_pairs(spark):
    rng = random.Random(3)
    docs: dict[int, str | None] = {0: None, 1: "", 2: "...", 3: "Two words", 4: "two WORDS!", 5: "two other"}
    for group in range(12):
        words = rng.choices(WORDS, k=rng.choice([8, 60, 200]))
        for _ in range(rng.randint(1, 9)):
            own = [rng.choice(WORDS) if rng.random() < 0.012 else w for w in words]
            docs[len(docs)] = " ".join(own)
    docs[len(docs)] = " ".join(rng.choices(WORDS, k=60_000))
    rows = [(d, t, "clash") for d, t in docs.items()] + [(7, docs[7], "clash"), (None, "two words", None)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, class_id string")).collect()
    assert {r.doc_id: (r.class_id, r.links) for r in found} == _expected(docs)
    assert len(found) == len(docs)


def test_large_group_is_compared_in_blocks(spark):
    rng = random.Random(5)
    words = rng.choices(WORDS, k=120)
    rows = [(i, " ".join([f"own{i}"] + words)) for i in range(1100)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.class_id, r.links) for r in found} == {(0, 1099)} and len(found) == 1100


def _labels(texts: list[str]) -> np.ndarray:
    signed = _signatures(pa.RecordBatch.from_arrays([pa.array(range(len(texts)), pa.int64()), pa.array(texts)], ["id", "text"]))
    return np.array(signed.column("labels").to_pylist()).astype(np.uint32)


def test_pair_behind_unrelated_texts(spark):
    """Two near copies are linked though an unrelated text comes first in every prefix that they share."""
    words = [f"w{i}" for i in range(900)]
    shingles = [" ".join(words[i : i + 5]) for i in range(len(words) - 4)]
    least = _labels(shingles).argmin(axis=0).reshape(TREES, LABELS)
    rng, depth = random.Random(2), prefix_length()
    docs = [" ".join(shingles[i] for i in rng.sample(list(tree[:depth]), depth)) for tree in least for _ in range(12)]
    first = len(docs)
    docs += [" ".join(words), " ".join(words[:-60] + [f"new{i}" for i in range(60)])]
    found = near_duplicates(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")).collect()
    assert {(r.class_id, r.links) for r in found if r.doc_id >= first} == {(first, 1)}


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_prefix_is_as_long_as_recall_allows():
    length = prefix_length(0.8, 0.99, trees=20, labels=10)
    assert 1 - (1 - 0.8**length) ** 20 >= 0.99 > 1 - (1 - 0.8 ** (length + 1)) ** 20


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(61)} | {100: 100, 101: 100}
