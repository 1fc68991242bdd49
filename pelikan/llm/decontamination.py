"""Finding benchmark questions in documents, also with changed names and numbers.

Texts are turned into templates: numbers, units and names become typed
placeholders.  Windows of template words are hashed and joined with those of
the benchmark.  A window that fits is only evidence if its placeholders are
filled consistently: one value of the question always stands for one value of
the document.  Every window is also hashed by its real words, so a word-for-word
copy is found whatever its words are.  A fixed-size bitmap of the benchmark's window hashes goes to
every task first, so only windows that can match are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pelikan.llm.tokens import ALNUM, lower_ascii, map_chunks, mix, span_hash, prefix_hash, split_words, text_bytes, windows
from pelikan.sources.tables import read_table

#: Words in a window, and how many of them must be literal for placeholders to stand for the others.
WINDOW, LITERAL = 8, 4
#: Share of a question's windows that must stand in a document.
MIN_SHARE = 0.5
#: Share of placeholder values that must be bound to one value only.
MIN_CONSISTENT = 0.8
#: Bits of the bitmap; 1 MB whatever the size of the benchmark.
BITMAP_BITS = 1 << 23

#: Units of measure and money that follow a number.
UNITS = "% cm day days dollars eur euros feet ft g grams h hour hours inches kg km l lb litres m miles min minutes ml mm months pounds s seconds usd weeks years".split()

NUMBER, UNIT, NAME = (mix(np.array([i], np.uint64))[0] for i in (1, 2, 3))

_DIGIT = np.array([48 <= b <= 57 for b in range(256)])
_UPPER = np.array([65 <= b <= 90 for b in range(256)])
_STOP = np.array([chr(b) in ".!?:;\n\"" for b in range(256)])
_POINT = np.array([chr(b) in ".," for b in range(256)])

WINDOW_SCHEMA = "id long, at long, key long, slots array<long>, windows long, size long"


def _unit_keys() -> np.ndarray:
    data, offsets = text_bytes(pa.array(UNITS))
    return np.sort(span_hash(prefix_hash(data), offsets[:-1], offsets[1:]))


def _template_windows(chunk: pa.RecordBatch, bitmap: np.ndarray | None, sizes: Sequence[int]) -> pa.RecordBatch | None:
    raw, offsets = text_bytes(chunk.column("text"))
    if not len(raw):
        return None
    inside = ALNUM[raw] | (raw == ord("%"))
    inside[1:-1] |= _POINT[raw[1:-1]] & _DIGIT[raw[:-2]] & _DIGIT[raw[2:]]
    words = split_words(raw, offsets, inside, lower_ascii(raw))
    if not len(words.key):
        return None
    digits = np.concatenate([[0], np.cumsum(_DIGIT[raw])])
    number = digits[words.end] > digits[words.start]
    units = _unit_keys()
    unit = np.zeros(len(number), bool)
    unit[1:] = number[:-1] & (units[np.minimum(np.searchsorted(units, words.key[1:]), len(units) - 1)] == words.key[1:])
    # the first word of a text or sentence has a capital anyway
    stops = np.concatenate([[0], np.cumsum(_STOP[raw])])
    opening = np.ones(len(number), bool)
    opening[1:] = stops[words.start[1:]] > stops[words.end[:-1]]
    opening[words.bounds[:-1][np.diff(words.bounds) > 0]] = True
    name = _UPPER[raw[words.start]] & ~opening & ~number
    key = np.select([number, unit, name], [NUMBER, UNIT, NAME], words.key)
    slot = np.concatenate([[0], np.cumsum(number | unit | name)])
    parts = []
    for size in sizes:
        first, real = windows(words, size)
        _, hashed = windows(words, size, key)
        text = np.searchsorted(words.bounds, first, side="right") - 1
        length = np.minimum(first + size, words.bounds[text + 1]) - first
        filled = slot[first + length] - slot[first]
        per_text = np.bincount(text, minlength=len(chunk))[text]
        general = (filled > 0) & (length - filled >= np.minimum(LITERAL, length))
        for value, holes, keep in ((real, np.zeros_like(filled), np.ones(len(first), bool)), (hashed, filled, general)):
            if bitmap is not None:
                bit = value & np.uint64(BITMAP_BITS - 1)
                keep = keep & ((bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1)
            parts.append([x[keep] for x in (first, value, text, holes, per_text, length)])
    first, hashed, text, filled, per_text, length = (np.concatenate(x) for x in zip(*parts))
    holders = np.flatnonzero(number | unit | name)
    begin = slot[first]
    ends = np.concatenate([[0], np.cumsum(filled)])
    values = words.key[holders[np.repeat(begin - ends[:-1], filled) + np.arange(ends[-1])]] if len(holders) else np.empty(0, np.uint64)
    return pa.RecordBatch.from_arrays(
        [
            chunk.column("id").take(pa.array(text)),
            pa.array(first - words.bounds[text]),
            pa.array(hashed.view(np.int64)),
            pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.view(np.int64))),
            pa.array(per_text),
            pa.array(length),
        ],
        ["id", "at", "key", "slots", "windows", "size"],
    )


def template_windows(texts: DataFrame, bitmap: np.ndarray | None = None, sizes: Sequence[int] = (WINDOW,)) -> DataFrame:
    """Windows of texts (columns ``id``, ``text``) by their real words and as templates, with their places and placeholder values."""
    return texts.mapInArrow(map_chunks("text", lambda chunk: _template_windows(chunk, bitmap, sizes)), WINDOW_SCHEMA)


def window_bitmap(questions: DataFrame) -> np.ndarray:
    """Bitmap of the window hashes of all questions."""
    bit = F.col("key").bitwiseAND(F.lit(BITMAP_BITS - 1))
    bits = np.zeros(BITMAP_BITS, bool)
    set_bits = questions.select(bit.alias("bit")).distinct().toPandas()["bit"]  # no more rows than the bitmap has bits
    bits[set_bits.to_numpy(np.int64)] = True
    return np.packbits(bits, bitorder="little")


def contaminated(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id") -> DataFrame:
    """Documents that hold a benchmark question: ``doc_id, item_id, share`` of its windows, and the ``first_word`` where it stands.

    Null and empty texts hold nothing, and rows without an id are left out, as
    a result could not name them.  Windows without four literal words only
    match word for word, and so does a question of fewer than eight words
    that holds names or numbers only.
    """
    named = lambda df, key, body: df.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(body).cast("string").alias("text"))
    asked = template_windows(named(benchmark, item_id, text))
    sizes = sorted({WINDOW, *(r["size"] for r in asked.select("size").distinct().collect())})  # a short question is one window
    found = template_windows(named(docs, doc_id, text), window_bitmap(asked), sizes)
    pairs = found.alias("d").join(asked.alias("q"), "key").select(
        F.col("d.id").alias("doc"), F.col("q.id").alias("item"), F.col("d.at").alias("at"), F.col("q.at").alias("asked_at"),
        F.arrays_zip(F.col("q.slots").alias("asked"), F.col("d.slots").alias("given")).alias("slots"), F.col("q.windows").alias("windows"),
    )
    place = ["doc", "item", F.col("at") - F.col("asked_at")]
    runs = pairs.groupBy("doc", "item", place[2].alias("shift")).agg(
        F.collect_set("asked_at").alias("hit"), F.min("at").alias("first_word"), F.max("windows").alias("windows"),
        F.array_distinct(F.flatten(F.collect_set("slots"))).alias("bound"),
    )
    values = F.size(F.array_distinct(F.transform("bound", lambda b: b["asked"])))
    consistent = (F.size("bound") == 0) | (values / F.size("bound") >= MIN_CONSISTENT)
    return (
        runs.where(consistent)
        .groupBy("doc", "item")
        .agg((F.size(F.array_distinct(F.flatten(F.collect_list("hit")))) / F.max("windows")).alias("share"), F.min("first_word").alias("first_word"))
        .where(F.col("share") >= MIN_SHARE)
        .select(F.col("doc").alias("doc_id"), F.col("item").alias("item_id"), "share", "first_word")
    )


def contaminated_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a question of the benchmark, with the question."""
    return contaminated(read_table(spark, tables_dir, "documents").select("doc_id", "text"), read_table(spark, tables_dir, "benchmark"))
