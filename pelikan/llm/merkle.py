"""Document fingerprints that tell where two texts differ.

A text is the root of a tree: sections of paragraphs of phrases.  Paragraphs
are lines; a phrase ends at a word, and a section at a paragraph, whose own
hash says so, so an edit moves no border but those beside it.  A node's hash is
taken of its children's hashes: equal roots mean equal texts, and wherever two
nodes are equal nothing below them has to be compared.

The fingerprint is text: 16 hex digits of the root, then for each phrase four
characters of its hash and a sign for what ends with it: ``.`` the phrase, ``/``
the paragraph, ``|`` the section.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from pelikan.llm.tokens import NON_SPACE, chunks, prefix_hash, span_hash, split_words, text_bytes

#: Words in a phrase and paragraphs in a section, on average.
PHRASE, SECTION = 4, 4
ROOT, LEAF = 16, 5
#: Bytes of text, or of fingerprints, that are worked on at a time; several arrays hold eight bytes for each.
STEP = 1 << 18

_DIGITS = np.frombuffer(b"0123456789abcdef", np.uint8)
_SIGNS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_", np.uint8)


def _strings(rows: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Strings made of consecutive rows of ASCII characters; ``ends`` are numbers of rows."""
    offsets = (ends * rows.shape[1]).astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(ends) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(rows))])


def _letters(values: np.ndarray, signs: np.ndarray, width: int) -> np.ndarray:
    step = np.uint64(len(signs).bit_length() - 1)
    return np.stack([signs[(values >> (step * np.uint64(i))) & np.uint64(len(signs) - 1)] for i in range(width)], axis=1)


def _fingerprints(texts: pa.Array) -> pa.Array:
    data, offsets = text_bytes(texts)
    words = split_words(data, offsets, NON_SPACE[data])
    sums = prefix_hash(data)
    n = len(words.key)
    last_word = np.zeros(n, bool)
    last_word[words.bounds[1:][np.diff(words.bounds) > 0] - 1] = True
    lines = np.concatenate([[0], np.cumsum(data == 10)])
    line = lines[words.start]
    last_in_line = last_word.copy()
    last_in_line[:-1] |= line[1:] != line[:-1]
    ends_phrase = last_in_line | (words.key % np.uint64(PHRASE) == 0)
    at = np.flatnonzero(ends_phrase)
    # a phrase reaches up to the next one, so every byte of a text is under some leaf
    first = np.concatenate([[0], at[:-1] + 1]) if len(at) else at
    owner = np.searchsorted(words.bounds, at, side="right") - 1
    opens = np.append(True, owner[1:] != owner[:-1]) if len(at) else np.zeros(0, bool)
    begin = np.where(opens, offsets[owner], words.start[first])
    end = np.append(begin[1:], len(data)) if len(at) else begin
    end = np.where(last_word[at], offsets[owner + 1], end)
    leaf = span_hash(sums, begin, end)

    def level(child: np.ndarray, closes: np.ndarray) -> np.ndarray:
        stop = np.flatnonzero(closes) + 1
        return span_hash(prefix_hash(child), np.concatenate([[0], stop[:-1]]).astype(int), stop)

    in_paragraph = last_in_line[at]
    paragraph = level(leaf, in_paragraph)
    in_section = (paragraph % np.uint64(SECTION) == 0) | last_word[at][in_paragraph]
    section = level(paragraph, in_section)
    per_text = np.searchsorted(np.flatnonzero(last_word[at][in_paragraph][in_section]), np.arange(len(section)))
    count = np.diff(words.bounds) > 0
    root = span_hash(sums, offsets[:-1], offsets[1:])  # for texts of white space only
    ends = np.searchsorted(per_text, np.arange(count.sum() + 1))
    root[count] = span_hash(prefix_hash(section), ends[:-1], ends[1:])
    sign = np.full(len(at), ord("."), np.uint8)
    sign[in_paragraph] = np.where(in_section, ord("|"), ord("/"))
    rows = np.column_stack([_letters(leaf, _SIGNS, LEAF - 1), sign])
    trees = _strings(rows, np.searchsorted(owner, np.arange(len(texts) + 1)))
    roots = _strings(_letters(root, _DIGITS, ROOT), np.arange(len(texts) + 1))
    return pc.binary_join_element_wise(roots, trees, pa.scalar("", pa.large_string())).cast(pa.string())


@F.arrow_udf(StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """The fingerprint of each text; null counts as empty.

    Fingerprints of several columns are taken in one Python process a task.
    """
    parts = [_fingerprints(x.column(0)) for x in chunks(pa.record_batch([texts], ["text"]), "text", STEP)]
    return pa.concat_arrays(parts) if parts else pa.array([], pa.string())


def _leaves(prints: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (fingerprint, phrase) keys with their counts, and the phrases of each fingerprint."""
    data, offsets = text_bytes(prints)
    count = np.maximum(np.diff(offsets) - ROOT, 0) // LEAF
    owner = np.repeat(np.arange(len(count)), count)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    at = offsets[owner] + ROOT + place * LEAF
    code = sum(data[at + i].astype(np.uint64) << np.uint64(8 * i) for i in range(LEAF - 1)) if len(at) else np.zeros(0, np.uint64)
    key, times = np.unique(owner.astype(np.uint64) << np.uint64(32) | code, return_counts=True)
    return key, times, count


def _common_share(left: pa.Array, right: pa.Array) -> np.ndarray:
    a, a_times, a_count = _leaves(left)
    b, b_times, b_count = _leaves(right)
    both, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    common = np.bincount((both >> np.uint64(32)).astype(np.int64), weights=np.minimum(a_times[i], b_times[j]), minlength=len(left))
    equal = pc.fill_null(pc.equal(left, right), False).to_numpy(zero_copy_only=False)
    return np.where(equal, 1.0, common / np.maximum(np.maximum(a_count, b_count), 1))


@F.arrow_udf(DoubleType())
def likeness(left: pa.Array, right: pa.Array) -> pa.Array:
    """Share of phrases that two fingerprints have in common, 1 for equal texts; null is like nothing."""
    pairs = pa.record_batch([left, right], ["left", "right"])
    parts = [_common_share(*y.columns) for x in chunks(pairs, "left", STEP) for y in chunks(x, "right", STEP)]
    return pa.array(np.concatenate([np.empty(0), *parts]))


def changed_paragraphs(before: str, after: str) -> tuple[range, range]:
    """The paragraphs in which two texts differ, as a range of each, found from their fingerprints.

    Whole sections are passed over from both ends while they are equal, then
    paragraphs inside the first and last differing one.
    """
    if before[:ROOT] == after[:ROOT]:
        return range(0), range(0)
    trees = [[s.split("/") for s in x[ROOT:].split("|")[:-1]] for x in (before, after)]
    skip = 0
    a, b = trees
    while a and b and a[0] == b[0]:
        skip += len(a[0])
        a, b = a[1:], b[1:]
    while a and b and a[-1] == b[-1]:
        a, b = a[:-1], b[:-1]
    a, b = ([p for section in x for p in section] for x in (a, b))
    while a and b and a[0] == b[0]:
        skip += 1
        a, b = a[1:], b[1:]
    while a and b and a[-1] == b[-1]:
        a, b = a[:-1], b[:-1]
    return range(skip, skip + len(a)), range(skip, skip + len(b))
