"""From raw documents to a training mix: five stages, each a Spark job over all that the one before kept.

Run it with ``run(spark, tables_dir)``.  Every stage is written as Parquet to
the folder for written tables and read again, so a later failure costs one
stage and plans stay short.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pelikan.llm.context_trees import held_in
from pelikan.llm.decontamination import contaminated
from pelikan.llm.language import UNKNOWN, fit_on_corpus, with_languages
from pelikan.llm.line_templates import drop_recurring_lines
from pelikan.llm.mixing import mix_sources
from pelikan.llm.near_duplicates import near_duplicates
from pelikan.session import tables_dir
from pelikan.sources.tables import read_table

#: A text is rejected if no language holds this share of its words.
MIN_LANGUAGE_SHARE = 0.4


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps texts that are in one of the corpus's languages; texts without a letter go."""
    labelled = with_languages(docs, fit_on_corpus(docs, held_in("doc_id", 5)))
    return labelled.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= MIN_LANGUAGE_SHARE)).select(docs.columns)


def distinct_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops lines that recur across documents, and documents that held nothing else."""
    cleaned = drop_recurring_lines(docs)
    changed = F.col("dropped_lines") > 0
    left = cleaned.where(~changed | (F.trim("text") != ""))
    return left.withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate class; of equal rows one stays.

    Rows are told apart by their id and text together, so ids that repeat or
    are missing cost no document.
    """
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    classes = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "class_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))
    kept = rows.select("_row", "doc_id").join(classes, "_row").groupBy("class_id").agg(first.alias("first")).select("first._row")
    return rows.join(kept, "_row", "left_semi").dropDuplicates(["_row"]).select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark question."""
    found = contaminated(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds the reading order that interleaves the sources at their target weights."""
    return mix_sources(docs)


STAGES = [
    ("language", known_language),
    ("lines", distinct_lines),
    ("near_duplicates", one_of_each),
    ("benchmark", without_benchmark),
    ("mix", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``sf_dir`` and returns what the last one wrote."""
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{tables_dir(spark, sf_dir)}/corpus/{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
