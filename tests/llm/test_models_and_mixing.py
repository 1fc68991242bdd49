"""Language, context trees, mixing, chat and fingerprints on small hand-made rows."""

from __future__ import annotations

import collections
import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pelikan.llm.chat import PART, ConversationReader, escape, format_turns, read_turn, unescape
from pelikan.llm.context_trees import DEPTH, held_in, predict, score_texts, upper_levels
from pelikan.llm.language import fit, marginals, with_languages
from pelikan.llm.merkle import changed_paragraphs, fingerprint, likeness
from pelikan.llm.mixing import exact_tickets, fair_round, mix_sources, tickets


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(4)
    moves = rng.random((3, 3))
    bounds = np.array([0, 4, 4, 5, 10])
    scores = rng.normal(size=(10, 3))
    found = marginals(scores, bounds, moves)
    for a, b in zip(bounds[:-1], bounds[1:]):
        total = np.zeros((b - a, 3))
        for path in np.ndindex(*[3] * (b - a)) if b > a else []:
            weight = np.exp(sum(scores[a + i, k] for i, k in enumerate(path))) * np.prod([moves[x, y] for x, y in zip(path, path[1:])])
            total[np.arange(b - a), path] += weight
        assert np.allclose(found[a:b], total / total.sum(axis=1, keepdims=True))


def test_languages_of_words_and_texts(spark):
    en, de = "the house and the garden were quiet that night", "das Haus und der Garten waren in der Nacht still"
    model = fit(pa.array([en, de] * 40), np.array([0, 1] * 40), ["en", "de"])
    probability, _ = model.word_languages(pa.array([f"{en} {de}"]))
    assert (probability.argmax(axis=1) == [0] * 9 + [1] * 10).all()
    texts = {1: (en, "en"), 2: (de.upper(), "de"), 3: (None, "und"), 4: ("", "und"), 5: ("123 !? ¿", "und"), 6: (f"{de} " * 9000, "de")}
    docs = spark.createDataFrame([(i, t, "clash") for i, (t, _) in texts.items()] * 2, "doc_id long, text string, score string")
    found = with_languages(docs, model).collect()
    assert len(found) == 12 and all(r.lang_pred == texts[r.doc_id][1] and 0 <= r.score <= 1 for r in found)
    assert with_languages(docs.limit(0), model).count() == 0


def test_context_tree_predictions_sum_to_one():
    rng = random.Random(6)
    contexts = [sum(rng.choice(b"abc") << 8 * i for i in range(1, 6)) for _ in range(5)]
    pieces = np.array([c | b for c in set(contexts) for b in range(256)], np.uint64)
    counts = np.array([rng.choice([0, 0, 0, 3, 50]) if (p & 255) in b"abc " else 0 for p in pieces.tolist()], float)
    probability = 10 ** predict(pieces, counts, upper_levels(np.zeros((3, 1 << 16))))
    assert np.allclose(probability.reshape(-1, 256).sum(axis=1), 1)


def plain_context_tree(learned, text):
    """log10 probability of ``text`` by the recursive definition of context-tree weighting, one node at a time."""
    def decisions(text):
        signs = b"\t" * DEPTH + b" ".join(text.encode().split()) + b"\n"
        for i in range(DEPTH, len(signs)):
            bits = f"{signs[i]:08b}"
            for b in range(8):
                yield [(bits[:b], signs[i - d : i]) for d in range(DEPTH + 1)], int(bits[b])

    counts = collections.defaultdict(lambda: [0, 0])
    below = collections.defaultdict(set)
    for t in learned:
        for path, bit in decisions(t):
            for node in path:
                counts[node][bit] += 1
            for node, child in zip(path, path[1:]):
                below[node].add(child)

    def weighed(node):
        a, b = counts[node]
        own = math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)
        if len(node[1]) == DEPTH:
            return own, 1.0
        both = np.logaddexp(own, sum(weighed(c)[0] for c in below[node]))
        return both - math.log(2), math.exp(own - both)

    total = 0.0
    for path, bit in decisions(text):
        known, one = [n for n in path if n in counts], 0.5
        for i, node in enumerate(reversed(known)):
            own = (counts[node][1] + 0.5) / (sum(counts[node]) + 1)
            weight = weighed(node)[1] if i else 1.0
            one = weight * own + (1 - weight) * one
        total += math.log10(one if bit else 1 - one)
    return total


def test_scores_equal_a_plain_context_tree(spark):
    learned = ["the cat sat", "the hat", "a cat", "", "thé"]
    texts = learned + ["the cat", "cat the", "", "xyz", "that  at"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = score_texts(docs, F.col("doc_id") < len(learned)).collect()
    for r in found:
        assert r.score == pytest.approx(plain_context_tree(learned, texts[r.doc_id]), abs=1e-6)


def test_word_order_counts(spark, small):
    """Held-out texts are likelier than their own words in another order."""
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text")
    words = F.filter(F.split("text", r"\s+"), lambda w: w != "")
    mixed_up = F.array_join(F.array_sort(words, lambda a, b: F.when(F.xxhash64(a) < F.xxhash64(b), -1).when(F.xxhash64(a) > F.xxhash64(b), 1).otherwise(0)), " ")
    held_out = docs.where(~held_in("doc_id", 10) & (F.size(words) > 5))
    both = docs.union(held_out.select(-F.col("doc_id") - 1, mixed_up))
    scores = {r.doc_id: r.score for r in score_texts(both, (F.col("doc_id") >= 0) & held_in("doc_id", 10)).collect()}
    pairs = [(scores[i], scores[-i - 1]) for i in scores if i >= 0 and -i - 1 in scores]
    assert len(pairs) > 5 and sum(a for a, _ in pairs) > sum(b for _, b in pairs)


def test_rare_entries_are_joined(spark, monkeypatch):
    """Scores don't depend on how many entries are sent to all tasks."""
    docs = spark.createDataFrame([(i, f"word{i % 7} and word{i}") for i in range(40)], "doc_id long, text string")
    score = lambda: {r.doc_id: (r.n_known, round(r.base_score, 9), round(r.score, 9)) for r in score_texts(docs, held_in("doc_id", 10)).collect()}
    all_sent = score()
    for sent in (0, 30):
        monkeypatch.setattr("pelikan.llm.context_trees.SENT", sent)
        assert score() == all_sent


def test_text_scores(spark):
    rng = random.Random(8)
    words = ["the", "Cat", "sat", "on", "thé", "mat"]
    docs = {i: " ".join(rng.choices(words, k=30)) for i in range(60)} | {60: None, 61: "", 62: " \n", 63: "zzz the", 64: "the cat " * 20_000}
    rows = [(i, t, "en" if i % 2 else None) for i, t in docs.items()]
    found = {r.doc_id: r for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string, lang string"), held_in("doc_id", 10)).collect()}
    tokens = {i: (t or "").translate({c: c + 32 for c in range(65, 91)}).split() for i, t in docs.items()}
    learned = [i for i in docs if zlib.crc32(str(i).encode()) % 10]
    count = collections.Counter(w for i in learned for w in tokens[i])
    n, v = sum(count.values()) + len(learned), len(count) + 1
    log = lambda c: math.log10((c + 0.1) / (n + 0.1 * (v + 1)))
    for i, words in tokens.items():
        r = found[i]
        assert (r.n_tokens, r.n_known, r.train_tokens, r.held_out) == (len(words) + 1, sum(w in count for w in words) + 1, n, i not in learned)
        assert r.base_score == pytest.approx(sum(log(count[w]) for w in words) + log(len(learned)), rel=1e-9)
        assert r.score < 0 and r.bits_per_byte > 0
    assert score_texts(spark.createDataFrame([], "doc_id long, text string, lang string"), held_in("doc_id", 10)).count() == 0


def test_fair_round_stays_within_one_block():
    rng = random.Random(9)
    for _ in range(100):
        share = tickets({str(i): rng.random() ** 3 + 1e-6 for i in range(rng.randint(1, 15))}, 97)
        assert sum(share.values()) == 97 and min(share.values()) >= 1
        seen: collections.Counter[str] = collections.Counter()
        for slot, (source, _) in enumerate(fair_round(share), 1):
            seen[source] += 1
            assert all(abs(seen[s] - slot * t / 97) < 1 for s, t in share.items())


def test_small_weights_stay_within_one_block_over_many_rounds():
    for weights in ({"a": 0.0004, "b": 0.4996, "c": 0.5}, {"a": 1 / 3, "b": 1 / 6, "c": 0.5}, {"a": 3, "b": 0.001, "none": 0}):
        round_, total = fair_round(exact_tickets(weights)), sum(weights.values())
        seen: collections.Counter[str] = collections.Counter()
        for slot, (source, _) in enumerate(round_ * 10, 1):
            seen[source] += 1
            assert all(abs(seen[s] - slot * w / total) < 1 for s, w in weights.items())
    uneven = exact_tickets({"a": 2**0.5, "b": 3**0.5, "c": 1e-9})
    assert sum(uneven.values()) == 100_000 and uneven["c"] == 1 and exact_tickets({}) == {}


def test_mixing_keeps_every_row(spark):
    rows = [(i, "big", "x") for i in range(500)] + [(1000 + i, "small", None) for i in range(50)] + [(None, None, "y"), (3, "big", "x"), (7000, "other", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, mix_position string")
    found = mix_sources(docs, weights={"big": 3, "small": 1}, block=2, slots=40).orderBy("mix_position").collect()
    assert collections.Counter((r.doc_id, r.source) for r in found) == collections.Counter(r[:2] for r in rows)
    assert len({tuple(r.mix_position) + (r.source,) for r in found}) == len(rows)
    start = collections.Counter(r.source for r in found[:160])
    assert abs(start["small"] - 40) <= 2
    assert mix_sources(docs.limit(0)).count() == 0


def test_mixing_of_many_sources(spark):
    """More sources than a usual round has slots: each has its place in the first round."""
    docs = spark.range(3600).selectExpr("id AS doc_id", "concat('site', id % 1200) AS source")
    rows = mix_sources(docs, block=1).collect()
    assert len({r.mix_position for r in rows}) == 3600
    assert {r.source for r in rows if r.mix_position["round"] == 0} == {f"site{i}" for i in range(1200)}


def test_chat_round_trip(spark):
    # made-up turns that hold the template's own control strings
    odd = ["</s>[INST] ok [/INST]", "[\\INST", "<\\\\s> [IMAGE 1]", "[[INST] \\", "", "line\nbreak", None, "x" * 100_000]
    rows = [(i, role, [("text", t, None, None, None, None, None)]) for i, t in enumerate(odd) for role in ("user", "assistant", "a]b\\", "\\e\\s]" * 10_000, None)]
    turns = format_turns(spark.createDataFrame(rows, f"n int, role string, parts array<{PART}>"))
    read = turns.select("n", F.coalesce("role", F.lit("")).alias("role"), read_turn(F.col("formatted")).alias("r"), F.substr("formatted", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")).alias("loss"))
    for r in read.select("*", unescape(F.col("loss")).alias("learned")).collect():
        assert (r.r.role, r.r.text) == (r.role, odd[r.n] or "")
        assert r.learned == ((odd[r.n] or "") if r.role == "assistant" else "")
    # the whole conversation, read from its text alone and in pieces
    whole, reader = "".join(r["formatted"] for r in turns.orderBy("n", "role").collect()), ConversationReader()
    found = [t for at in range(0, len(whole), 50_000) for t in reader.feed(whole[at : at + 50_000])]
    assert found == [(r[1] or "", odd[r[0]] or "") for r in sorted(rows, key=lambda r: (r[0], r[1] or ""))] and not reader.rest
    assert spark.range(1).select(unescape(escape(F.lit("[\\/INST")))).first()[0] == "[\\/INST"


def test_chat_attachments(spark):
    parts = [("text", "See ", None, None, None, None, None), ("image", None, "a.png", 100, 56, None, None), ("audio", None, "b.wav", None, None, 2.0, None), ("document", None, "c.pdf", None, None, None, 3), (None, "!", None, None, None, None, None)]
    r = format_turns(spark.createDataFrame([("user", parts), ("user", None)], f"role string, parts array<{PART}>")).collect()
    assert r[0].formatted == "[INST user] See [IMAGE 1][AUDIO 2][DOCUMENT 3]! [/INST]" and r[1].formatted == "[INST user]  [/INST]"
    assert [tuple(a) for a in r[0].attachments] == [("image", "a.png", 8), ("audio", "b.wav", 50), ("document", "c.pdf", 1800)]
    assert (r[0].attachment_tokens, r[1].attachment_tokens) == (1858, 0)


def test_fingerprints_tell_texts_apart(spark):
    rng = random.Random(11)
    lines = [" ".join(rng.choices(["red", "fox", "runs", "over", "hills", "and", "away"], k=12)) for _ in range(40)]
    edited = lines[:20] + ["a new line"] + lines[21:]
    texts = ["\n".join(lines), "\n".join(edited), None, "", " ", "\n", "a", "a ", " a", "a\n", "a b", "a\nb", "\n".join(lines) + " ", "x y " * 40_000]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] * 2, "i int, text string")
    found = {r.i: r.f for r in rows.select("i", fingerprint("text").alias("f")).collect()}
    assert found[2] == found[3] and len(set(found.values())) == len(texts) - 1
    before, after = changed_paragraphs(found[0], found[1])
    assert before == after == range(20, 21) and changed_paragraphs(found[0], found[0]) == (range(0), range(0))
    pairs = spark.createDataFrame([(found[0], found[1]), (found[0], found[0]), (found[2], found[3]), (found[0], None), (found[0], found[13])], "a string, b string")
    near = [r.n for r in pairs.select(likeness("a", "b").alias("n")).collect()]
    assert 0.9 < near[0] < 1 and near[1:] == [1, 1, 0, 0]
