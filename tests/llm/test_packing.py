"""Packed windows hold every id once, are near-equal before they are filled, and leave little room."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from pelikan.llm.packing import Piece, balanced, fill, pack_texts
from pelikan.llm.word_ids import WordIds

ODD_TEXTS = [  # made up: marks that the encoder itself uses, control strings, blanks and letters of several scripts
    None, "", "  \n", "Don't STOP—me now, it's <|endoftext|>x 12345", "\x01 a\x01b <|ENDOFTEXT|>", "é e ́x ﬁ ΑΣ İi̇", "a.,b. c,, .d",
]


def definition(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_the_tokenizers_own(name):
    plain = Tokenizer.from_file(definition(name))
    with open(definition(name), encoding="utf-8") as file:
        ids, at = WordIds(file.read()).of(pa.array(ODD_TEXTS))
    for i, text in enumerate(ODD_TEXTS):
        assert ids[at[i] : at[i + 1]].tolist() == plain.encode(text or "", add_special_tokens=False).ids


def test_differencing_beats_dealing_the_largest_first():
    draw = random.Random(5)
    sizes = [draw.randint(1, 2000) for _ in range(120)]
    sums = np.bincount(balanced(sizes, 8), weights=sizes, minlength=8)
    greedy = np.zeros(8)
    for size in sorted(sizes, reverse=True):
        greedy[greedy.argmin()] += size
    assert sums.sum() == sum(sizes) and np.ptp(sums) <= np.ptp(greedy)
    assert sorted(np.bincount(balanced([8, 7, 6, 5, 4], 2), weights=[8, 7, 6, 5, 4])) == [14, 16]
    assert balanced([], 3).tolist() == [] and balanced([5, 4], 1).tolist() == [0, 0]


def test_overfull_windows_are_cut_and_the_count_rises_when_none_has_room():
    windows, loose = fill([Piece(0, 0, 9), Piece(1, 0, 9), Piece(2, 0, 9)], 2, 10)
    assert [sum(p.length for p in w) for w in windows] == [10, 10] and sum(p.length for p in loose) == 7


def test_every_id_of_odd_rows_is_packed_once(spark):
    path = definition("word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    texts = [*ODD_TEXTS, "long words and more " * 3000, "same text", "same text"]
    rows = [(i if i != 4 else None, t, i, "x") for i, t in enumerate(texts)] + [(9, "same text", 0, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, offset long, sequence_id string").repartition(3)
    found = pack_texts(docs, path, capacity=64, slack=2).toPandas()
    want = sorted(plain.encode(t or "", add_special_tokens=False).ids + [1] for _, t, _, _ in rows)
    held = {}
    for p in found.sort_values(["sequence_id", "offset"]).itertuples():
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length
        held.setdefault(None if np.isnan(p.doc_id) else int(p.doc_id), []).append((p.start, ids))
    copies = held.pop(9)  # two equal rows with one id: their pieces can be told apart by places only
    assert sum(len(ids) for _, ids in copies) == 2 * len(plain.encode("same text", add_special_tokens=False).ids + [1])
    joined = [[i for _, ids in sorted(parts, key=lambda p: p[0]) for i in ids] for parts in held.values()]
    same = plain.encode("same text", add_special_tokens=False).ids + [1]
    assert sorted([*joined, same, same]) == want
    windows = found.groupby("sequence_id").agg(length=("length", "sum"), padded=("padded_tokens", "first"), parts=("length", "size"), last=("offset", "max"))
    assert windows.length.max() <= 64 and (windows.padded >= windows.length).all()
    assert (windows.padded - windows.length).sum() < 0.02 * windows.length.sum() + 3 * 64


def test_no_rows(spark):
    assert pack_texts(spark.createDataFrame([], "doc_id long, text string"), definition("word_bpe_49k.json")).count() == 0
