"""Token ids of whole texts by a ready tokenizer, worked out once for each distinct word.

A tokenizer that drops white space and parts letters from full stops gives a
text the ids of its words, one after the other.  Words repeat, so each task
encodes the distinct ones and puts texts together from them by array
arithmetic.  Other tokenizers encode texts whole.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pelikan.llm.tokens import lower_ascii, text_bytes

#: Distinct words that a task remembers; beyond it, it starts anew.
REMEMBERED = 600_000
#: Words that are encoded in one call, and what stands between them; words that hold it are encoded alone.
TOGETHER, MARK = 128, "\x01"
STOPS = ".,"


class WordIds:
    """Ids of texts by the tokenizer that ``definition`` (its JSON) describes."""

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        apart = [self._encode(w) for w in ("Ab", ".,", "c", ",", "d")]
        self.by_word = self._encode(" Ab.,  c,\n\td ") == sum(apart, []) and len(self._encode(MARK)) == 1
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        #: Whether an id is the last of a word.
        self.closes = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closes[[i for w, i in vocabulary.items() if suffix and w.endswith(suffix)]] = True
        self.lowers = self._encode("ABZ") == self._encode("abz")
        self._forget()

    def _encode(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_all(self, words: list[str], between: str) -> np.ndarray:
        found: list[int] = []
        for i in range(0, len(words), TOGETHER):
            found += self._encode(between.join(words[i : i + TOGETHER]) + between)
        return np.array(found, np.uint32)

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.pool, self.start, self.size = np.empty(0, np.uint32), np.empty(0, np.int64), np.empty(0, np.int64)

    def _remember(self, words: list[str], ids: np.ndarray, size: np.ndarray) -> None:
        """Word i has the ids ``pool[start[i]:start[i] + size[i]]``."""
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.start = np.concatenate([self.start, len(self.pool) + np.cumsum(size) - size])
        self.size = np.concatenate([self.size, size])
        self.pool = np.concatenate([self.pool, ids])

    def _learn(self, words: list[str]) -> None:
        stopped = [(w, c, w[len(c) :]) for w in words if w[-1] in STOPS and (c := w.rstrip(STOPS)) and c[-1].isalpha()]
        endings = {w for w, _, _ in stopped}
        parts = [w for w in words if w not in endings] + [p for _, *both in stopped for p in both]
        fresh = [w for w in dict.fromkeys(parts) if w not in self.known]
        letters = [w for w in fresh if w.isalpha()]
        ids = self._encode_all(letters, " ")
        last = np.flatnonzero(self.closes[ids])
        if len(last) == len(letters):  # each is one piece to the tokenizer, whose last id closes it
            self._remember(letters, ids, np.diff(last, prepend=-1))
            fresh = [w for w in fresh if not w.isalpha()]
        plain = [w for w in fresh if MARK not in w]
        odd = [w for w in fresh if MARK in w]
        ids = self._encode_all(plain, f" {MARK} ")
        ends = np.flatnonzero(ids == self._encode(MARK)[0])
        self._remember(plain, np.delete(ids, ends), np.diff(ends, prepend=-1) - 1)
        for word in odd:
            alone = np.array(self._encode(word), np.uint32)
            self._remember([word], alone, np.array([len(alone)]))
        if stopped:
            both = np.array([(self.known[c], self.known[s]) for _, c, s in stopped]).ravel()
            ids, _ = self._joined(both)
            self._remember([w for w, _, _ in stopped], ids, self.size[both].reshape(-1, 2).sum(axis=1))

    def _joined(self, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a run of words, and where each word's begin."""
        size = self.size[word]
        at = np.zeros(len(word) + 1, np.int64)
        np.cumsum(size, out=at[1:])
        return self.pool[np.arange(at[-1]) + np.repeat(self.start[word] - at[:-1], size)], at

    def of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array (null: none), and where each text starts and the last one ends."""
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        if not self.by_word:
            found = [e.ids for e in self.tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)]
            return np.array([i for ids in found for i in ids], np.uint32), np.cumsum([0, *map(len, found)])
        if self.lowers and not pc.any(pc.match_substring(texts, "<")).as_py():  # upper-case control strings are plain text
            data, offsets = text_bytes(texts)
            texts = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(lower_ascii(data)))
        split = pc.ascii_split_whitespace(texts)
        words = pc.fill_null(split.flatten(), "").dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False)
        if len(self.known) > REMEMBERED:
            self._forget()
        new = [w for w in distinct if w and w not in self.known]
        if "" not in self.known:
            self._remember([""], np.empty(0, np.uint32), np.zeros(1, np.int64))
        if new:
            self._learn(new)
        number = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))
        ids, at = self._joined(number[words.indices.to_numpy()])
        offsets = split.offsets.to_numpy()
        return ids, at[offsets - offsets[0]]


@lru_cache(maxsize=1)
def word_ids(definition: str) -> WordIds:
    """The tokenizer of this Python worker, kept from task to task."""
    return WordIds(definition)
