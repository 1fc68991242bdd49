"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline
from pelikan.llm.line_templates import drop_recurring_lines

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(draw: random.Random, words: int) -> str:
    return " ".join("".join(draw.choices("abcdefghij", k=6)) for _ in range(words))


def test_repeated_ids_cost_no_document(spark):
    draw = random.Random(3)
    texts = [prose(draw, 60) for _ in range(5)]
    copy = prose(draw, 60)
    rows = [(7, t) for t in texts] + [(None, prose(draw, 60)), (None, prose(draw, 60)), (4, copy), (3, copy), (3, copy), (5, copy + " end"), (8, None), (9, "")]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], COLUMNS)
    kept = corpus_pipeline.one_of_each(spark, docs, "").collect()
    assert sorted(r["text"] for r in kept if r["doc_id"] == 7) == sorted(texts)
    assert sum(r["doc_id"] is None for r in kept) == 2
    assert sorted(r["doc_id"] for r in kept if r["doc_id"] not in (None, 7)) == [3, 8, 9]


def test_headers_and_footers_go_where_near_copies_outnumber_other_pages(spark):
    draw = random.Random(4)
    header, footer = "this header " + prose(draw, 12), "that footer " + prose(draw, 14)
    page = lambda: "\n".join([header, *[prose(draw, 6) for _ in range(4)], footer])
    copied = [prose(draw, 9) for _ in range(12)]
    near = ["\n".join([header, *copied[:i], copied[i] + " edited", *copied[i + 1 :], footer]) for i in range(12)] * 4
    docs = spark.createDataFrame(list(enumerate([page() for _ in range(10)] + near)), "doc_id long, text string")
    found = {r["doc_id"]: r["text"] for r in drop_recurring_lines(docs).collect()}
    for line in (header, footer):
        assert sum(line in found[i] for i in range(10)) <= 1
    assert all(found[i].count("\n") >= 3 for i in range(10))
    assert all(sum(line in found[i] for line in copied) >= 11 for i in range(10, 58))
