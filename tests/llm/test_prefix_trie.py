"""The trie of small made-up conversations against one that plain Python builds from all prefixes."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from pelikan.llm.prefix_trie import TURN, conversation_paths, ended_digests, prefix_trie, shared_turns


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    out, below = set(), {}
    for prefix in sorted(members, key=len, reverse=True):
        own = members[prefix]
        children = below.pop(prefix, [])
        saved = sum(s for _, s in children) + (len(own) - 1) * (len(prefix[-1][1].split()) if prefix else 0)
        leaves = sum(n for n, _ in children) or 1
        if prefix:
            below.setdefault(prefix[:-1], []).append((leaves, saved))
        parent = min(members[prefix[:-1]]) if prefix else None
        ended = min((c for c in own if len(conversations[c]) == len(prefix)), default=None)
        out.add((min(own), len(prefix), parent, len(own), len(children), leaves, saved, ended))
    return out


def test_shared_turns():
    a, b, c = "a" * TURN, "b" * TURN, "a" * (TURN - 1) + "b"
    assert [shared_turns(a + b, x) for x in ("", a, a + b, a + c, c + b, a + b + c)] == [0, 1, 2, 1, 0, 2]


@pytest.mark.parametrize("seed", range(3))
def test_trie_equals_all_prefixes(spark, seed):
    draw = random.Random(seed)
    made = {c: [(draw.choice("ab"), "w " * draw.randint(0, 2)) for _ in range(draw.choice([0, 1, 2, 4, 9]))] for c in range(200)}
    made |= {c: [("a", "same words here")] * 3 for c in range(200, 300)}  # a large group of copies
    turns = spark.createDataFrame([(c, i, r, x) for c, v in made.items() for i, (r, x) in enumerate(v)], "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(c,) for c in made], "conv_id long")
    batch = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")  # many small forests
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = {tuple(r) for r in prefix_trie(conversation_paths(turns, ids), together=2).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert found == plain_trie(made)


def test_odd_rows(spark):
    rows = [(1, None, "user", "first"), (1, 5, None, None), (1, 5, None, None), (2, 0, "user", "first"), (None, 0, "user", "nobody's"), (3, 1, "user", "w " * 50_000)]
    turns = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, depth int")
    found = {tuple(r) for r in prefix_trie(conversation_paths(turns)).collect()}
    assert found == plain_trie({1: [("user", "first"), ("", ""), ("", "")], 2: [("user", "first")], 3: [("user", "w " * 50_000)]})
    assert prefix_trie(conversation_paths(turns.limit(0))).count() == 0


def test_equal_conversations_have_one_digest(spark):
    turns = spark.createDataFrame([(c, 0, "user", "x" if c % 7 else "y") for c in range(500)], "conv_id long, turn long, role string, text string")
    found = {tuple(r) for r in ended_digests(conversation_paths(turns).repartition(5)).collect()}
    held = [[c for c in range(500) if c % 7], list(range(0, 500, 7))]
    assert found == {(h[0], sha256(",".join(map(str, h)).encode()).hexdigest()) for h in held}
