"""Secrets in texts: known formats, and hard-to-guess values where a credential is named.

Three formats are always reported: values assigned to names such as ``password`` or ``api_key``, cloud
access keys, and long hexadecimal strings. Besides, a value that follows any mention of a credential
("pwd: ...", "password is ...") is reported if it would take an attacker many guesses, also where a known
format covers only part of it. Dynamic programming finds the cheapest way to put the value together from common words, dates, repeats, keyboard
walks and brute force; the costs are decimal logarithms of guesses. So "pin: 12345678" is left alone and
"pwd: kX9#vq2Lm" is found. Letters that follow each other as in English words cost what a large dictionary
does, so "password is required" is left alone too. About one in ten random strings of letters reads like that.

Spans are counted in characters, with the end excluded. Defined results for unusual input: a null or empty
text has no secrets; repeated rows are scanned alike; other columns are passed through, and a column named
``secrets`` is replaced. Work grows in proportion to the length of a text.
"""

from __future__ import annotations

import re
from math import log10

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantfold.llm import tables, words

# Formats that are always reported, in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex")
MIN_GUESSES = 8.0  # decimal logarithm

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_MENTION = re.compile(
    r"""(?:password|passwd|secret|token|api_?key|(?<![A-Za-z])(?:pwd|pass|passphrase|passcode|pin|credentials?|login|auth|key))["']?"""
    r"""(?:\x20*[:=]|\x20is(?=\x20))\x20*["']?([!#-&(-~]{6,})""",
    re.ASCII | re.IGNORECASE,
)

# Words that people build passwords from, most common first.
COMMON_WORDS = (
    "password the love admin welcome monkey dragon master login princess football baseball shadow sunshine "
    "superman batman secret summer winter spring autumn hello freedom whatever trust flower cheese orange "
    "computer internet michael jordan daniel thomas george charlie andrew ashley jessica jennifer hunter "
    "tiger ranger buster soccer hockey killer pepper ginger cookie banana chocolate diamond silver golden "
    "purple yellow green black white blue red test user guest root pass word key open access system server "
    "change default example temp demo home work money happy lucky angel star moon sun god life you and for my"
).split()
_ROWS = ("`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
_DATE = re.compile(
    r"(?:19|20)\d\d([-/.]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01])|(?:0[1-9]|[12]\d|3[01])([-/.]?)(?:0[1-9]|1[0-2])\2(?:19|20)\d\d|(?:19|20)\d\d"
)

# For each letter from a to z, all letters by how often they follow it in English words.
_FOLLOWERS = (
    "tlrncspidbmgukyvwfxzheoajq leaiuosrctmjpdygbnfhzvwxkq oetahkliurcsmdypfgvnqwzbjx eiaousrldcbgmyntfphjvkwqxz "
    "rsndcltamxegpvfiywbqokuhzj ioeafrtulsydcmngpbqhjkwxvz eirsaolnuhmgctpydfwbxzqjvk eaiortuynlmsdwkphfcjxbgqvz "
    "notcslbemavdgrfpzxkuijhqwy oaecdupsibmfnqrthkwgjlvzxy eisaotlnurwhdpgkymfbcjzqvx ieaolyustdfcmpbgvkrnxzhwjq "
    "aepiobumsdlktygncrvxfhjqwz tgsedaciofunkvlypbjrmzhwqx nrmlupscdtgwovbfakiexyhjzq eraolptiuhsnycdmkgfwbvjqxz "
    "ucltdgijopabefhkmnqrsvwxyz eiaostmyrcdugnlpkfbvwhjzqx teisuhocaplykmfrvnwgdzbqjx eiraoshtuylcmpfdkwbnzjgvqx "
    "ntrslmbepiacgdfokzxuvyhjwq eiaogscnrmpudtvyklbxzfhjqw aieohrnsldcgmwbfpxktyqujvz tpeicadhsymoxvbfnzlruwgjkq "
    "psnetiomlacrbgudkwfzhvjqxy eiaomhluyzstbwdfknrcgjpqvx"
).split()
_PLACES = {letter + other: place for letter, others in zip("abcdefghijklmnopqrstuvwxyz", _FOLLOWERS) for place, other in enumerate(others)}
_WORD_PLACE = 9  # words stay below this place on average, and most random letters above
_WORD_LETTERS = 15
_WORD_GUESSES = log10(500_000)


def _neighbours() -> set[str]:
    """Pairs of keys that touch, on the same row or one row below."""
    pairs = set()
    for y, row in enumerate(_ROWS):
        for x, key in enumerate(row):
            near = [row[x + 1 : x + 2]]
            if y + 1 < len(_ROWS):
                near += [_ROWS[y + 1][x - 1 : x] if x else "", _ROWS[y + 1][x : x + 1]]
            pairs.update(p for other in near if other for p in (key + other, other + key))
    return pairs


_NEAR = _neighbours()


def _like_words(low: str) -> bool:
    """Whether a value is made of letters that follow each other as in English words."""
    if len(low) < 2 or not (low.isascii() and low.isalpha()):
        return False
    return sum(_PLACES[low[i : i + 2]] for i in range(len(low) - 1)) < _WORD_PLACE * (len(low) - 1)


def guesses(value: str, ranks: dict[str, int]) -> float:
    """Decimal logarithm of the guesses that the cheapest segmentation of ``value`` takes."""
    n, low = len(value), value.lower()
    longest = max(map(len, ranks), default=0)
    walk = [0] * (n + 1)  # keys of the walk that starts here
    for i in range(n - 1, -1, -1):
        walk[i] = 1 + (walk[i + 1] if low[i : i + 2] in _NEAR else 0)
    again = {unit: [0] * (n + 1) for unit in (1, 2, 3, 4)}  # characters from here on that repeat those a unit before
    for unit, run in again.items():
        for i in range(n - 1, unit - 1, -1):
            run[i] = run[i + 1] + 1 if value[i] == value[i - unit] else 0
    best = [0.0] + [float("inf")] * n
    for i in range(n):
        here, char = best[i], value[i]
        steps = [(i + 1, log10(10 if char.isdigit() else 26 if char.isalpha() else 33))]
        for size in range(2, min(longest, n - i) + 1):
            if rank := ranks.get(low[i : i + size]):
                changed = value[i : i + size] != low[i : i + size]
                steps.append((i + size, log10(rank + 1) + changed * log10(4)))
        if char.isdigit() and (date := _DATE.match(value, i)):
            steps.append((date.end(), log10(120 * (366 if len(date[0]) > 4 else 1))))
        if walk[i] > 2:
            steps.append((i + walk[i], log10(47) + 2 * log10(walk[i])))
        steps += [(i + run[i], log10(run[i] + 1)) for unit, run in again.items() if run[i] >= unit]
        for end, cost in steps:
            if here + cost < best[end]:
                best[end] = here + cost
    return min(best[n], _WORD_GUESSES * -(-n // _WORD_LETTERS)) if _like_words(low) else best[n]


def secrets_in(text: str, ranks: dict[str, int], threshold: float) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every secret, by start and then by kind."""
    found = []
    if ":" in text or "=" in text:
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    if ":" in text or "=" in text or " is " in text:
        taken = None
        for m in _MENTION.finditer(text):
            value = m[1].rstrip(".,;:!?)]}")
            start, end = m.start(1), m.start(1) + len(value)
            if taken is None:
                taken = bytearray(len(text))
                for _, a, b in found:
                    taken[a:b] = b"\1" * (b - a)
            if not all(taken[start:end]) and guesses(value, ranks) >= threshold:
                found.append(("value", start, end))
    order = {kind: i for i, kind in enumerate([*KINDS, "value"])}
    return sorted(found, key=lambda s: (s[1], order[s[0]]))


def find_secrets(
    docs: DataFrame, text_col: str = "text", common_words: list[str] = COMMON_WORDS, threshold: float = MIN_GUESSES
) -> DataFrame:
    """The columns of ``docs`` without the text, and ``secrets``: an array of (kind, start, end)."""
    ranks = {word: i + 1 for i, word in enumerate(common_words)}
    rest = [c for c in docs.columns if c not in (text_col, "secrets")]
    span = "array<struct<kind: string, start: int, end: int>>"
    rows = docs.select(F.struct(F.lit(0).alias("_"), *rest).alias("row"), F.col(text_col).alias("text"))
    found = rows.mapInArrow(
        lambda batches: _scanned(batches, ranks, threshold), f"row {dict(rows.dtypes)['row']}, secrets {span}"
    )
    return found.select(*(F.col("row")[c].alias(c) for c in rest), "secrets")


def joined_spans(spans) -> F.Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def documents_with_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its secrets: how many of each known format, their digest, and all spans."""
    found = find_secrets(tables.documents(spark, root).select("doc_id", "text"))
    known = F.filter("secrets", lambda s: s["kind"].isin(*KINDS))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, KINDS), F.sha2(joined_spans(known), 256).alias("base_sha256"), joined_spans("secrets").alias("spans")
    )


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def _scanned(batches, ranks: dict[str, int], threshold: float):
    for batch in words.slices(batches):
        found = [secrets_in(text or "", ranks, threshold) for text in batch.column("text").to_pylist()]
        spans = pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in row] for row in found], _SPANS)
        yield pa.RecordBatch.from_arrays([batch.column("row"), spans], ["row", "secrets"])
