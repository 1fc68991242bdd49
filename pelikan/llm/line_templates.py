"""Dropping lines that recur across documents, found with a fixed-depth template tree.

The tree sorts lines by their number of tokens and then by their leading
tokens.  Tokens with digits are variable fields from the start; in a leaf that
many texts reach, every token that few of its lines share becomes a variable
field too, and lines that agree in the rest have one template.

A template is boilerplate if several texts hold it beside different content.
Copies of a document also share their lines, but the rest of the text too, so
they are left whole for duplicate removal.  What tells contents apart is the
leaf of a text's longest other line, which small edits seldom move.  Lines that
recur themselves, such as a header and a footer, say nothing about a text that
has enough lines of its own.  One text keeps each template.  Everything runs as
built-in DataFrame functions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pelikan.operators.lineage import cut_lineage
from pelikan.session import shared_dir
from pelikan.sources.tables import read_table

#: Leading tokens that lead to a leaf.
DEPTH = 3
#: Shorter lines are never boilerplate.
MIN_TOKENS = 3
#: Different contents that a template must stand beside, and their least share of the texts that hold it:
#: an edit that moves the longest line makes a few of many near copies look like other contents.
MIN_TEXTS, MIN_CONTENTS = 3, 0.1
#: Share of a text that must not recur for its content to be told by that alone; with less, texts are near copies.
OWN_SHARE = 0.2
#: Tokens that must be constant in a template with variable words: so many, and this share.
MIN_CONSTANT, CONSTANT_SHARE = 5, 0.7

_VARIABLE = r"\S*\d\S*"


def _tokens(line: Column) -> Column:
    return F.split(F.trim(F.regexp_replace(line, _VARIABLE, "<*>")), r"\s+")


def _tree_lines(texts: DataFrame) -> DataFrame:
    """Every line's place, template key, leaf and number of tokens; blank lines have no token."""
    tokens = texts.select("doc", F.transform(F.split("text", "\n"), _tokens).alias("tokens"))
    keyed = tokens.select(
        "doc",
        F.transform("tokens", lambda t: F.xxhash64(t)).alias("keys"),
        F.transform("tokens", lambda t: F.xxhash64(F.size(t), F.slice(t, 1, DEPTH))).alias("leaves"),
        F.transform("tokens", lambda t: F.when(F.get(t, F.lit(0)) == "", 0).otherwise(F.size(t))).alias("sizes"),
    )
    line = lambda k, i: F.struct(i.alias("at"), k.alias("key"), F.get("leaves", i).alias("leaf"), F.get("sizes", i).alias("tokens"))
    return keyed.select("doc", F.inline(F.transform("keys", line))).where("tokens > 0")


def _beside_content(lines: DataFrame) -> DataFrame:
    """Lines that can be boilerplate, with the leaf of the longest other line that tells the text's content.

    A line is the text's ``own`` if no other text has its template.
    """
    common = lines.groupBy("key").agg(F.min("doc").alias("a"), F.max("doc").alias("b")).where("a <> b").select("key", F.lit(True).alias("common"))
    line = F.struct("at", "key", "leaf", "tokens", F.col("common").isNull().alias("own"))
    texts = lines.join(common, "key", "left").groupBy("doc").agg(F.collect_set(line).alias("lines"))  # copies of a text count once
    own, total = F.filter("lines", lambda x: x["own"]), lambda found: F.aggregate(found, F.lit(0), lambda n, x: n + x["tokens"])
    sizes = lambda found: F.array_distinct(F.transform(found, lambda x: F.struct(x["tokens"].alias("tokens"), x["leaf"].alias("leaf"))))
    telling = F.when(total(own) >= total(F.col("lines")) * OWN_SHARE, own).otherwise(F.col("lines"))
    contents = texts.select("doc", "lines", F.slice(F.sort_array(sizes(telling), asc=False), 1, 2).alias("longest"))
    first, second = (F.get("longest", F.lit(i))["leaf"] for i in (0, 1))
    beside = F.coalesce(F.when(F.col("leaf") == first, second).otherwise(first), F.lit(0))
    return contents.select("doc", "longest", F.inline("lines")).where(F.col("tokens") >= MIN_TOKENS).select(*lines.columns, "own", beside.alias("beside"))


def _written(lines: DataFrame) -> DataFrame:
    """Lines as a table in the shared folder, which takes half the room of a checkpoint."""
    path = f"{shared_dir(lines.sparkSession)}/lines-{uuid.uuid4().hex}"
    lines.write.parquet(path)
    return lines.sparkSession.read.schema(lines.schema).parquet(path)


def _recurring(lines: DataFrame, key: str) -> DataFrame:
    """Keys that several texts of different content hold, each with the text that keeps it."""
    held = lines.groupBy(key, "doc").agg(F.min("beside").alias("beside"))
    places = held.groupBy(key, "beside").agg(F.count(F.lit(1)).alias("texts"), F.min("doc").alias("keeper"))
    return (
        places.groupBy(key)
        .agg(F.sum("texts").alias("texts"), F.count(F.lit(1)).alias("places"), F.min("keeper").alias("keeper"))
        .where((F.col("places") >= MIN_TEXTS) & (F.col("places") >= F.col("texts") * MIN_CONTENTS))
        .select(key, "keeper")
    )


def _generalised(texts: DataFrame, lines: DataFrame) -> DataFrame:
    """Lines of busy leaves with a template whose variable fields are words that few lines of the leaf share."""
    busy = _recurring(lines, "leaf").select("leaf")
    places = lines.join(busy, "leaf").groupBy("doc").agg(F.collect_set(F.struct("at", "leaf", "beside")).alias("places"))
    token_rows = (
        texts.join(places, "doc")
        .select("doc", F.split("text", "\n").alias("lines"), F.explode("places").alias("p"))
        .select("doc", "p.*", F.posexplode(_tokens(F.get("lines", F.col("p.at")))).alias("i", "token"))
        .distinct()
    )
    shared = token_rows.groupBy("leaf", "i", "token").agg(F.count(F.lit(1)).alias("lines")).where(F.col("lines") >= MIN_TEXTS)
    constant = F.col("lines").isNotNull()
    return (
        token_rows.join(shared, ["leaf", "i", "token"], "left")
        .groupBy("doc", "at", "leaf", "beside")
        .agg(
            F.sum(F.when(constant, F.shiftright(F.xxhash64("i", "token"), 12))).alias("words"),
            F.count("lines").alias("constants"), F.count(F.lit(1)).alias("tokens"),
        )
        .where((F.col("constants") >= MIN_CONSTANT) & (F.col("constants") >= F.col("tokens") * CONSTANT_SHARE))
        .select("doc", "at", "beside", F.xxhash64("leaf", "words").alias("key"))
    )


def drop_recurring_lines(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` without lines whose template recurs across texts; adds ``dropped_lines``.

    One text keeps each template, and so do exact copies of that text.  All
    rows stay: a document may be left with empty text, and null text stays
    null with no line dropped.  Blank lines and lines of fewer than three
    tokens are kept.
    """
    texts = docs.where(F.col(text).isNotNull()).select(F.xxhash64(text).alias("doc"), F.col(text).cast("string").alias("text"))
    lines = _written(_beside_content(_tree_lines(texts)))
    shared, long = lines.where("NOT own"), F.col("tokens") > MIN_CONSTANT
    recurring = cut_lineage(_recurring(shared, "key"))
    dropped = shared.join(recurring, "key").where(F.col("doc") != F.col("keeper")).select("doc", "at")
    rest = lines.where(F.col("own") & long).unionByName(shared.where(long).join(recurring, "key", "left_anti"))
    varied = cut_lineage(_generalised(texts, rest))
    dropped = dropped.union(varied.join(_recurring(varied, "key"), "key").where(F.col("doc") != F.col("keeper")).select("doc", "at"))
    per_text = dropped.groupBy("doc").agg(F.collect_set("at").alias("_drop")).withColumnRenamed("doc", "_doc")
    own = [c for c in docs.columns if c != "dropped_lines"]
    kept = F.array_join(F.filter(F.split(F.col(text), "\n"), lambda _, i: ~F.array_contains("_drop", i)), "\n")
    return (
        docs.select(*own)
        .withColumn("_key", F.xxhash64(text))
        .join(per_text, F.col("_key") == F.col("_doc"), "left")
        .select(
            *[F.when(F.col("_drop").isNull(), F.col(c)).otherwise(kept).alias(c) if c == text else F.col(c) for c in own],
            F.coalesce(F.size("_drop"), F.lit(0)).alias("dropped_lines"),
        )
    )


def clean_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that recur across them."""
    return drop_recurring_lines(read_table(spark, tables_dir, "documents"))
