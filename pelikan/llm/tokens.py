"""Words of Arrow text batches as flat arrays, for array arithmetic inside tasks.

A batch of texts is cut into chunks of bounded size; each chunk becomes one
byte array, and its words are positions in it.  Word keys are 64-bit polynomial
hashes taken from prefix sums, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1

#: Bytes of words: ASCII letters and digits, and every byte of a non-ASCII character.
ALNUM = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
#: Bytes of tokens that white space separates.
NON_SPACE = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])
_ASCII_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)

_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


@dataclass
class Words:
    """Words of a chunk: word i is ``data[start[i]:end[i]]``; text t has words ``bounds[t]:bounds[t + 1]``."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray
    key: np.ndarray

    @property
    def text_of(self) -> np.ndarray:
        """The text number of every word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit keys (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers[0], _powers[1]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts (null: empty) and the offset of each text in them."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, at, values = column.buffers()
    offsets = np.frombuffer(at, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(values, np.uint8)[offsets[0] : offsets[-1]] if values else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return _ASCII_LOWER[data]


def prefix_hash(values: np.ndarray) -> np.ndarray:
    """Prefix sums from which :func:`span_hash` takes the hash of any span of ``values``."""
    power, _ = _powers_up_to(len(values) + 1)
    sums = np.empty(len(values) + 1, np.uint64)
    sums[0] = 0
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * power[: len(values)], out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the values ``start:end`` of each span, whatever lies around it."""
    _, inverse = _powers_up_to(len(sums))
    return mix((sums[end] - sums[start]) * inverse[start])


def split_words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray, hashed: np.ndarray | None = None) -> Words:
    """Words are runs of bytes that are ``inside``; ``hashed`` are the bytes that keys are taken of."""
    brk = np.zeros(len(data) + 1, bool)
    brk[offsets] = True
    before = np.empty(len(data) + 1, bool)
    before[0] = False
    before[1:] = inside
    after = np.empty(len(data) + 1, bool)
    after[:-1] = inside
    after[-1] = False
    start = np.flatnonzero(after & (~before | brk))
    end = np.flatnonzero(before & (~after | brk))
    sums = prefix_hash(data if hashed is None else hashed)
    return Words(data, offsets, start, end, np.searchsorted(start, offsets), span_hash(sums, start, end))


def chunks(batch: pa.RecordBatch, text: str, size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` with at most ``size`` bytes of text each (or one longer text)."""
    lengths = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    total = np.cumsum(lengths)
    at = 0
    while at < len(total):
        done = total[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(total, done + size, side="right")))
        yield batch.slice(at, to - at)
        at = to


def map_chunks(
    text: str, apply: Callable[[pa.RecordBatch], pa.RecordBatch | None]
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function for ``mapInArrow`` that hands ``apply`` one chunk at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch, text):
                out = apply(chunk)
                if out is not None and out.num_rows:
                    yield out

    return run


def windows(words: Words, size: int, key: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``size`` words inside one text.

    A text with fewer words, but at least one, has one window: all of its words.
    """
    key = words.key if key is None else key
    n = len(key)
    factor = np.cumprod(np.full(size, _BASE, np.uint64))
    count = np.diff(words.bounds)
    left = np.repeat(words.bounds[1:], count) - np.arange(n)
    first = np.flatnonzero((left >= size) | ((np.repeat(count, count) < size) & (left == np.repeat(count, count))))
    total = np.zeros(len(first), np.uint64)
    padded = np.concatenate([key, np.zeros(size, np.uint64)])
    left = left[first]
    for i in range(size):
        total += np.where(i < left, padded[first + i], np.uint64(0)) * factor[i]
    return first, mix(total)
