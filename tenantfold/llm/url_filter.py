"""Allow and block rules for page addresses, all matched at once by a bit-parallel automaton.

A rule names a host and the beginning of a path; both may hold ``*`` (any characters) and ``?`` (one).
It fits that host and all its subdomains. All rules are packed one after another into the bits of a few
64-bit masks. A bit says that the rule up to that character fits the address read so far, so one
shift-and-mask step per character moves every rule of every address in a batch (Shift-And).

Of the listed rules that fit, the longest decides; addresses that none of them fits are judged by
wildcard patterns of unwanted hosts and paths, and else allowed.

Defined results for unusual input: an address that is null or holds no ``://`` has an empty host and path
and is allowed without a rule; of rules of equal length, the first listed decides; repeated rows are judged
alike; other columns are passed through, unless named like a result column, which replaces them.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class Rule(NamedTuple):
    host: str
    path: str  # without the leading slash
    verdict: str

    def __str__(self) -> str:
        return f"{self.host}/{self.path}"


RULES = [
    Rule("net", "", "block"),
    Rule("example.net", "en/", "allow"),
    Rule("example.com", "de/", "block"),
    Rule("org", "fr/", "allow"),
]
# Gambling and adult sites, advertising hosts, and pages that hold no prose.
UNWANTED = [
    Rule(host, path, "block")
    for host, path in [
        ("*casino*", ""), ("*poker*", ""), ("*porn*", ""), ("*xxx*", ""), ("ads.*", ""), ("adserver.*", ""),
        ("*", "login"), ("*", "*/login"), ("*", "cart"), ("*", "*.exe"), ("*", "*.zip"),
    ]
]

_SPLIT, _END = 0xFF, 0xFE  # bytes that UTF-8 never uses: between host and path, and after the path


class Automaton:
    """Wildcard rules packed into masks of 64-bit words."""

    def __init__(self, rules: list[Rule]):
        symbols, sticky, first = [], [], []
        self._last = []
        for rule in rules:
            pattern = [*b".", *rule.host.encode(), _SPLIT, *b"/", *rule.path.encode()]
            begin = len(symbols)
            for at, symbol in enumerate(pattern):
                if symbol == ord("*") and at:
                    sticky[-1] = True
                else:
                    symbols.append(symbol)
                    sticky.append(False)
            sticky[-1] = True  # a rule's path is a prefix
            first.append(begin)
            self._last.append(len(symbols) - 1)
        self.words = -(-len(symbols) // 64) or 1
        self._sticky = self._mask(np.flatnonzero(sticky))
        self._first = self._mask(np.array(first, int))
        self._rest = ~self._first
        any_one = [i for i, s in enumerate(symbols) if s == ord("?")]
        self._moves = np.stack(
            [self._mask(np.array([i for i, s in enumerate(symbols) if s == byte] + any_one * (byte < _END), int)) for byte in range(256)]
        )

    def _mask(self, bits: np.ndarray) -> np.ndarray:
        mask = np.zeros(self.words, np.uint64)
        np.bitwise_or.at(mask, bits // 64, np.uint64(1) << (bits % 64).astype(np.uint64))
        return mask

    def fits(self, hosts: list[str], paths: list[str]) -> np.ndarray:
        """A row for each address, with a boolean for each rule."""
        texts = [b"." + h.encode() + bytes([_SPLIT]) + p.encode() + bytes([_END]) for h, p in zip(hosts, paths)]
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        order = np.argsort(-sizes, kind="stable")
        begins = (np.cumsum(sizes) - sizes)[order]
        data = np.frombuffer(b"".join(texts), np.uint8)
        state = np.zeros((len(texts), self.words), np.uint64)
        active = np.searchsorted(-sizes[order], -np.arange(int(sizes.max(initial=0))), "left")  # longer than the step
        for step, n in enumerate(active.tolist()):
            now = state[:n]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            moves = self._moves[data[begins[:n] + step]]
            # every rule begins with a dot, so it may begin anew at any character
            state[:n] = (moved & self._rest | self._first) & moves | now & self._sticky
        last = np.array(self._last, int)
        found = np.empty((len(texts), len(last)), bool)
        found[order] = state[:, last // 64] >> (last % 64).astype(np.uint64) & np.uint64(1)
        return found


def judge(pages: DataFrame, rules: list[Rule] = RULES, unwanted: list[Rule] = UNWANTED, url_col: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, the deciding ``rule`` (or null) and the ``verdict``."""
    url = F.col(url_col)
    address = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    rest = [c for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    split = pages.select(
        F.struct(*rest).alias("page"),
        F.coalesce(F.translate(F.regexp_extract(url, address, 1), upper, lower), F.lit("")).alias("host"),
        F.coalesce(F.regexp_extract(url, address, 2), F.lit("")).alias("path"),
    )
    ranked = sorted(rules, key=lambda rule: -len(str(rule)))
    shape = f"page {dict(split.dtypes)['page']}, host string, path string, rule string, verdict string"
    return split.mapInArrow(lambda batches: _judged(batches, ranked, unwanted), shape).select(
        *(F.col("page")[c].alias(c) for c in rest), "host", "path", "rule", "verdict"
    )


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """The verdict on every page address, with the rule that decided it."""
    return judge(spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url")).drop("url")


def _judged(batches, ranked: list[Rule], unwanted: list[Rule]):
    automaton = Automaton([*ranked, *unwanted])
    names = np.array([*map(str, ranked), None], object)
    verdicts = np.array([*(rule.verdict for rule in [*ranked, *unwanted]), "allow"], object)
    for batch in batches:
        fits = automaton.fits(batch.column("host").to_pylist(), batch.column("path").to_pylist())
        decided = np.where(fits.any(axis=1), fits.argmax(axis=1), fits.shape[1])
        columns = [pa.array(names[np.minimum(decided, len(ranked))], pa.string()), pa.array(verdicts[decided], pa.string())]
        yield pa.RecordBatch.from_arrays([*batch.columns, *columns], ["page", "host", "path", "rule", "verdict"])
