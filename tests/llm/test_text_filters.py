"""URL rules, recurring lines, decontamination and quality on small hand-made rows."""

from __future__ import annotations

import random
from fnmatch import fnmatchcase

import numpy as np
from pyspark.sql import functions as F

from pelikan.llm.decontamination import contaminated
from pelikan.llm.line_templates import drop_recurring_lines
from pelikan.llm.quality import labeller_model, learned_insults, score_quality
from pelikan.llm.tokens import text_bytes
from pelikan.llm.url_rules import Automaton, Glob, Rule, judge_urls


def test_automaton_equals_globs_one_by_one():
    import pyarrow as pa

    rng = random.Random(1)
    text = lambda k: "".join(rng.choice("ab.") for _ in range(k))
    globs = [Glob("block", f"{rng.choice(['*', ''])}{text(3)}*{text(rng.choice([1, 70]))}/{text(2)}*") for _ in range(40)]
    urls = [(text(rng.randint(0, 90)), "/" + text(rng.randint(0, 9))) for _ in range(300)]
    urls += [(g.pattern.split("/")[0].replace("*", "ab"), "/" + g.pattern.split("/")[1].replace("*", "")) for g in globs]
    data, offsets = text_bytes(pa.array([f"{h}\0{p}" for h, p in urls]))
    fits = Automaton(globs).fits(np.where(data == 0, np.uint8(255), data), offsets)
    expected = [[fnmatchcase(h, g.pattern.split("/")[0]) and fnmatchcase(p, "/" + g.pattern.split("/")[1]) for g in globs] for h, p in urls]
    assert fits.tolist() == expected and fits.any()


def test_longest_rule_wins(spark):
    rules = [Rule("block", "net/"), Rule("allow", "example.net/en/"), Rule("block", "example.com/de/")]
    urls = {
        "http://A.Example.NET/en/1?x=/de/": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "https://example.net/fr": ("example.net", "/fr", "net/", "block"),
        "https://notexample.com/de/": ("notexample.com", "/de/", None, "allow"),
        "https://x.org/a.net/en/": ("x.org", "/a.net/en/", None, "allow"),
        "https://b.net#top": ("b.net", "", None, "allow"),
        "https://b.net/" + "a" * 50_000: ("b.net", "/" + "a" * 50_000, "net/", "block"),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "clash") for u in urls] * 2, "url string, host string")
    found = judge_urls(pages, rules=rules, globs=()).collect()
    assert len(found) == 2 * len(urls)
    assert all((r.host, r.path, r.rule, r.verdict) == urls[r.url] for r in found)
    assert judge_urls(pages.limit(0)).count() == 0


def test_recurring_lines_go_and_copies_stay(spark):
    own = lambda i: " ".join(random.Random(i).choices(["sun", "moon", "rain", "wind", "snow", "fog", "hail"], k=25 + i))
    footer = lambda i: f"Page {i} of 90, all rights reserved"
    varied = lambda i: f"This page was kindly brought to you by {['Ann', 'Bob', 'Cy', 'Di', 'Ed', 'Flo'][i]} and the whole team"
    rows = [(i, f"{own(i)}\n{footer(i)}\n{varied(i)}\n\nend") for i in range(6)]
    copies = [(10 + i, "A text that was copied whole\nwith all of its three lines\nand no other neighbours") for i in range(5)]
    odd = [(20, None), (21, ""), (22, "\n\n"), (None, own(7)), (0, rows[0][1])]
    docs = spark.createDataFrame([(*r, 9) for r in rows + copies + odd], "doc_id long, text string, dropped_lines long")
    found = drop_recurring_lines(docs).collect()
    texts = [(r.doc_id, r.text) for r in found]
    assert len(texts) == len(rows + copies + odd) and set(copies) <= set(texts)
    assert {(20, None), (21, ""), (22, "\n\n"), (None, own(7))} <= set(texts)
    for line in (footer, varied):
        assert len({d for d, t in texts if d in range(6) and line(d) in t}) == 1
    assert all(own(d) in t for d, t in texts if d in range(6))
    assert drop_recurring_lines(docs.limit(0)).count() == 0


def test_changed_names_and_numbers_are_found(spark):
    ask = "A farmer named {a} had {n} kg of apples. Later {a} sold {m} kg of them to {b} at the market. How many did {a} keep in the old barn?"
    question = ask.format(a="Tom", b="Lea", n=12, m=5)
    renamed = ask.format(a="Nina", b="Ole", n="3,400", m=77)
    mixed_up = "A farmer named Nina had 9 kg of apples. Later Ole sold 9 kg of them to Nina at the market. How many did Mia keep in the old barn?"
    docs = {1: f"Some words before. {question} And after.", 2: f"x {renamed}", 3: mixed_up, 4: "Nothing of the kind stands here.", 5: None, 6: "", 7: "word " * 30_000 + question}
    rows = [(d, t, 1) for d, t in docs.items()] + [(1, docs[1], 1), (None, question, 1)]
    found = contaminated(
        spark.createDataFrame(rows, "doc_id long, text string, item_id int"),
        spark.createDataFrame([(5, question), (6, None), (None, question), (8, "")], "item_id long, text string"),
    )
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 5), (2, 5), (7, 5)}
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert contaminated(spark.createDataFrame(rows, "doc_id long, text string, x int"), nothing).count() == 0


def test_word_for_word_copies_of_any_question_are_found(spark):
    """Questions of names, capitals or numbers, made up for the test, stand in longer documents."""
    asked = [
        "3x + 7 = 22, 4x - 5 = 11",
        "WHICH RIVER FLOWS THROUGH THE OLD TOWN OF THE CAPITAL OF AUSTRIA",
        "Name The Longest Bridge Between Two Islands In The Northern Sea",
        "Anna, Boris, Carla, David, Emil, Frida, Gustav, Hanna, Igor",
        "12 15 18 21 24 27 30 33 36 39",
    ]
    docs = [(i, f"some words before it, {q} and others that follow after the question") for i, q in enumerate(asked)]
    docs.append((9, "some words before it, 5x + 1 = 16, 2x - 3 = 9 and Berta, Carl, Doris, Ernst, Fritz, Gerda, Heinz, Ida, Jakob"))
    found = contaminated(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(list(enumerate(asked)), "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.share) for r in found.collect()} == {(i, i, 1.0) for i in range(len(asked))}


def test_insults_are_learned_from_labels(spark):
    # made-up insults in a made-up language
    rows = [(i, f"Plain words here {'zorgle blafa' if i % 4 == 0 else 'kind'} {i}", int(i % 4 == 0)) for i in range(40)] + [(None, None, 1), (50, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    assert learned_insults(table.drop("toxic"), table.drop("text")) == ["blafa", "zorgle"]
    assert learned_insults(table.drop("toxic"), table.drop("text").limit(0)) == []


def test_copies_of_a_toxic_text_teach_no_words(spark):
    # made-up insults in a made-up language
    rows = [(i, f"Plain words here {'zorgle' if i % 4 == 0 else 'kind'} {i}", int(i % 4 == 0)) for i in range(40)]
    rows += [(100 + i, "zorgle said the gardener whose tulips and marigolds grew beside a quiet canal", 1) for i in range(8)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    assert learned_insults(table.drop("toxic"), table.drop("text")) == ["zorgle"]


def test_labeller_accuracies_are_recovered():
    rng = np.random.default_rng(2)
    truth = rng.random(40_000) < 0.7
    right = np.array([0.95, 0.8, 0.7, 0.9])
    votes = np.where(rng.random((len(truth), 4)) < right, truth[:, None], ~truth[:, None]) * 2 - 1
    patterns, count = np.unique(votes, axis=0, return_counts=True)
    rates, good = labeller_model(patterns, count.astype(float))
    assert np.allclose(rates[1, :, 2], right, atol=0.03)
    assert good[(patterns == 1).all(axis=1)][0] > 0.98


def test_quality_of_held_out_labels(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text")
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "..."), (None, "Some text")], "doc_id long, text string")
    scored = score_quality(docs.union(odd)).cache()
    assert scored.count() == docs.count() + 4
    assert scored.where("doc_id in (-1, -2) and quality = 0 and not keep").count() == 2
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet").withColumnRenamed("quality", "label").withColumnRenamed("toxic", "insulting")
    both = scored.join(labels, "doc_id")
    right = both.agg(F.avg(((F.col("quality") >= 0.5) == (F.col("label") == 1)).cast("int")), F.avg((F.col("toxic") == (F.col("insulting") == 1)).cast("int"))).first()
    assert right[0] > 0.93 and right[1] > 0.94
    assert score_quality(docs.limit(0)).count() == 0
