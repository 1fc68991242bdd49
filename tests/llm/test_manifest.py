"""Manifests against a tree that plain Python builds level by level, and proofs that find changed rows."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import functions as F

from pelikan.llm.manifest import folded, manifest, proof_digest, row_digest


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(level: list[str]) -> tuple[str, list[str]]:
    """The root, and each leaf's siblings joined from the bottom up."""
    siblings, node = [""] * len(level), list(range(len(level)))
    while len(level) > 1:
        for leaf, n in enumerate(node):
            run = level[n - n % 8 : n - n % 8 + 8]
            siblings[leaf] += "".join(run[: n % 8] + run[n % 8 + 1 :])
        level = [digest(*level[i : i + 8]) for i in range(0, len(level), 8)]
        node = [n // 8 for n in node]
    return level[0], siblings


def test_row_digests_tell_null_from_text(spark):
    rows = spark.createDataFrame([(1, None), (1, "-"), (12, "ü")], "a long, b string")
    assert [r[0] for r in rows.select(row_digest("a", "b")).collect()] == [digest("1:1-"), digest("1:11:-"), digest("2:122:ü")]


def test_manifest_equals_a_plain_tree(spark):
    # one group over several blocks, a null group and a null id, repeated rows, and columns with the names of new ones
    rows = [(i % 4990, "en", "x") for i in range(5000)] + [(None, None, "x"), (3, None, "x"), (3, None, "x"), (7, "de", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, proof string").withColumn("leaf", row_digest("doc_id", "lang"))
    found = manifest(docs.repartition(5)).withColumn("siblings", proof_digest(F.col("proof"))).withColumn("folded", folded(F.col("leaf"), F.col("proof"))).collect()
    held: dict = {}
    for i, lang, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        held.setdefault(lang, []).append(digest(*("-" if v is None else f"{len(str(v))}:{v}" for v in (i, lang))))
    names = [None, "de", "en"]
    trees = {name: plain_tree(held[name]) for name in names}
    root, above = plain_tree([trees[name][0] for name in names])
    want = [
        (leaf, trees[name][0], root, digest(siblings + up), root)
        for name, up in zip(names, above) for leaf, siblings in zip(held[name], trees[name][1])
    ]
    assert sorted((r["leaf"], r["subroot"], r["root"], r["siblings"], r["folded"]) for r in found) == sorted(want)


def test_a_changed_row_does_not_fold_to_the_root(spark):
    docs = spark.createDataFrame([(i, "en", f"text {i}") for i in range(20)], "doc_id long, lang string, text string")
    proven = manifest(docs.withColumn("leaf", row_digest("doc_id", "text")))
    changed = proven.withColumn("text", F.when(F.col("doc_id") == 5, "Text 5").otherwise(F.col("text")))
    broken = changed.where(folded(row_digest("doc_id", "text"), F.col("proof")) != F.col("root"))
    assert [r["doc_id"] for r in broken.collect()] == [5]


def test_one_row_and_none(spark):
    one = spark.createDataFrame([(1, None, "d")], "doc_id long, lang string, leaf string")
    assert [tuple(r) for r in manifest(one).select("subroot", "root", "proof").collect()] == [("d", "d", [])]
    assert manifest(one.limit(0)).count() == 0
