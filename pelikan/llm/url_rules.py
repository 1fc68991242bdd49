"""URL filtering with one bit-parallel automaton for all wildcard rules.

Every rule is a glob over the canonical URL, ``.host`` + separator + ``path``.
The globs are packed one after another into 64-bit words; one shift, one AND
with the mask of the current byte and one AND with the mask of the bytes that a
``*`` may swallow move all rules on by one character.  The words of many URLs
are moved together as array columns, so the cost of a URL is its length times
the number of words, whatever the number of rules in a word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pelikan.llm.tokens import text_bytes
from pelikan.sources.tables import read_table

#: Separates host and path in a canonical URL; never a byte of UTF-8 text.
SEPARATOR = 0xFF


@dataclass(frozen=True)
class Rule:
    """A verdict for ``host/path``: the host with its subdomains, and every path that starts so."""

    verdict: str
    pattern: str

    @property
    def glob(self) -> list[int | str]:
        host, slash, path = self.pattern.partition("/")
        return ["*", *f".{host.lower()}".encode(), SEPARATOR, *(slash + path).encode(), "*"]


@dataclass(frozen=True)
class Glob:
    """A verdict for every canonical URL ``.host/path`` that ``pattern`` fits; ``*`` stays in its part.

    Without a slash the pattern is one of hosts, with any path.
    """

    verdict: str
    pattern: str

    @property
    def glob(self) -> list[int | str]:
        host, slash, path = self.pattern.partition("/")
        part = lambda text: [x for i, piece in enumerate(text.split("*")) for x in (["*"] if i else []) + list(piece.encode())]
        return [*part(host), SEPARATOR, *part(slash + path if slash else "*")]


#: Rules for the crawl: hosts and sections that are settled by name.
CRAWL_RULES = (Rule("block", "net/"), Rule("allow", "example.net/en/"), Rule("block", "example.com/de/"), Rule("allow", "org/fr/"))
#: Globs for hosts that sell or track and for pages without prose, asked where no rule fits.
CRAWL_GLOBS = tuple(
    Glob("block", p)
    for p in ("*casino*", "*-bets.*", "*bet365*", "*-pills.*", "*pharmacy*", "*adult*", "*porn*", "*xxx*", "*spam*", "*.ads-*", "*-track.*", "*/*.jpg", "*/*.png", "*/*.gif", "*/*.css", "*/*.js", "*/*.zip", "*/*.exe", "*/*/login*", "*/*/cart/*", "*.ads.*/*", "*/*/wp-admin/*")
)


@dataclass
class Automaton:
    """Packed masks: ``step[b]`` the states entered by byte b, ``stay[b]`` those that a ``*`` keeps on b."""

    rules: Sequence[Rule | Glob]
    step: np.ndarray = field(init=False)
    stay: np.ndarray = field(init=False)
    begin: np.ndarray = field(init=False)
    accept: list[int] = field(init=False)

    def __post_init__(self) -> None:
        globs = [r.glob for r in self.rules]
        size = sum(1 + sum(x != "*" for x in g) for g in globs)
        step, stay = np.zeros((256, size), bool), np.zeros((256, size), bool)
        begin = np.zeros(size, bool)
        self.accept, at = [], 0
        for glob in globs:
            begin[at] = True
            for x in glob:
                if x == "*":
                    stay[:SEPARATOR, at] = True
                else:
                    at += 1
                    step[x, at] = True
            self.accept.append(at)
            at += 1
        self.step, self.stay, self.begin = map(_pack, (step, stay, begin[None, :]))

    def fits(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Whether each rule fits each canonical URL: a row per URL, a column per rule."""
        length = np.diff(offsets)
        order = np.argsort(-length, kind="stable")
        ends, begins = np.sort(length), offsets[:-1][order]
        state = np.repeat(self.begin, len(length), axis=0)
        carry = np.uint64(63)
        for i in range(int(ends[-1]) if len(ends) else 0):
            live = len(ends) - int(np.searchsorted(ends, i, side="right"))
            now, byte = state[:live], data[begins[:live] + i]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> carry
            state[:live] = (moved & self.step[byte]) | (now & self.stay[byte])
        out = np.zeros((len(length), len(self.accept)), bool)
        for r, bit in enumerate(self.accept):
            out[order, r] = (state[:, bit >> 6] >> np.uint64(bit & 63)) & np.uint64(1)
        return out


def _pack(bits: np.ndarray) -> np.ndarray:
    """Rows of booleans as rows of 64-bit words, the first column in the lowest bit."""
    padded = np.zeros((len(bits), -(-bits.shape[1] // 64) * 64), bool)
    padded[:, : bits.shape[1]] = bits
    return np.packbits(padded, axis=1, bitorder="little").view("<u8").astype(np.uint64)


def judge_urls(pages: DataFrame, url: str = "url", rules: Sequence[Rule] = CRAWL_RULES, globs: Sequence[Glob] = CRAWL_GLOBS, otherwise: str = "allow") -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` to ``pages``.

    The longest fitting rule decides (of equally long ones the one listed
    first); where none fits, the first fitting glob, else ``otherwise``.  Host
    and path are empty where the URL is null or has no ``://``; such a URL gets
    ``otherwise``.  Columns of these four names in ``pages`` are replaced.
    """
    automaton = Automaton([*rules, *globs])
    names = np.array([r.pattern for r in rules] + [None], object)
    verdicts = np.array([r.verdict for r in (*rules, *globs)] + [otherwise], object)
    longest_first = sorted(range(len(rules)), key=lambda r: -len(rules[r].pattern))
    order = np.array([*longest_first, *range(len(rules), len(rules) + len(globs))], int)

    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for canonical in batches:
            data, offsets = text_bytes(canonical)
            data = np.where(data == 0, np.uint8(SEPARATOR), data)
            fits = automaton.fits(data, offsets)[:, order]
            first = np.where(fits.any(axis=1), order[fits.argmax(axis=1)], len(order)) if len(order) else np.zeros(len(fits), int)
            yield pa.StructArray.from_arrays(
                [pa.array(names[np.minimum(first, len(rules))], pa.string()), pa.array(verdicts[first], pa.string())], ["rule", "verdict"]
            )

    judged = F.arrow_udf(judge, "rule string, verdict string")
    link = F.coalesce(F.col(url), F.lit(""))
    rest = F.when(link.contains("://"), F.substr(link, F.instr(link, "://") + 3)).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1)
    canonical = F.concat(F.lit("."), F.translate(host, "\0", ""), F.lit("\0"), F.translate(path, "\0", ""))
    return (
        pages.withColumns({"host": host, "path": path})
        .withColumn("_judged", judged(canonical))
        .withColumns({"rule": F.col("_judged.rule"), "verdict": F.col("_judged.verdict")})
        .drop("_judged")
    )


def url_verdicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judges the URL of every crawled page."""
    return judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url")).select("page_id", "host", "path", "rule", "verdict")
