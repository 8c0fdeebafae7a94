"""Personal data formats against Python's own matching. All addresses and numbers here are made up for the tests."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from tenantfold.llm import personal_data
from tenantfold.llm.personal_data import find_personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind, value):
    digits = [int(c) for c in value if c.isdigit()]
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in value.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def expected(text):
    found = [
        (m.start(), i, kind, m.end())
        for i, (kind, pattern) in enumerate(PATTERNS.items())
        for m in re.finditer(pattern, text or "")
        if valid(kind, m[0])
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_known_formats_match_direct_search(spark):
    rng = random.Random(4)
    parts = [
        "a.b@mail.example.com", "a@b", "x@y.z_c@d.e", "1.2.3.4", "300.1.1.1", "0001.2.3.255.9", "4111 1111 1111 1111", "4111111111111112",
        "+1 (555) 010-9999", "+12", "+1 2", "\U0001f600", "é", " ", "\n", "-", ".", "@", "+", "7", "12", "word", "a@b.c.",
    ]
    rows = [(i, "".join(rng.choices(parts, k=rng.randrange(1, 25))), "old") for i in range(400)]
    rows += [(500, None, "old"), (501, "", "old"), (None, "a@b.co", "old"), (502, "a@b.co " * 3000, "old"), (502, "+1 (555) 010-9999", "old")]
    rows += [(503, "a" * 50000 + "@b" + ".c" * 20000 + " " + "1" * 50000 + ".1" * 3, "old")]
    got = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string, spans string")).collect()
    assert len(got) == len(rows)
    found = {(r.doc_id, r.text): [tuple(s) for s in r.spans if s.kind != "other"] for r in got}
    for doc_id, text, _ in rows:
        assert found[doc_id, text] == expected(text), text and text[:200]


def test_loose_formats_are_learnt(spark):
    rng = random.Random(6)
    number = lambda n: "".join(rng.choices("0123456789", k=n))
    rows = [(i, f"call +1 ({number(3)}) {number(3)}-{number(4)} or {number(16)} now") for i in range(400)]
    rows += [(1000, "the phone is (555) 010-9999 today"), (1001, "nothing at all")]
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1001] == []
    assert got[1000] == [("other", 13, 27)]
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_local_numbers_are_found_among_others(spark):
    texts = {
        "reach me at 555-123-4567 today": ["555-123-4567"], "identity number 123-45-6789 was given": ["123-45-6789"],
        "or (555) 123-4567": ["(555) 123-4567"], "write to bob [at] mail [dot] example": ["bob [at] mail [dot] example"],
        "on 2023-11-04 it rose by 2.75 in 1987-1993, see 10.4.2": [],
    }
    other = lambda docs: {r.text: [r.text[s.start : s.end] for s in r.spans if s.kind == "other"] for r in docs.collect() if r.text in texts}
    alone = [(i, text) for i, text in enumerate(texts)]
    rng = random.Random(8)
    number = lambda n: "".join(rng.choices("0123456789", k=n))
    many = [(i, f"+1 ({number(3)}) {number(3)}-{number(4)}, {number(16)}, {number(3)}-{number(3)}-{number(4)}, a{i}@b.example") for i in range(100, 900)]
    for rows in (alone, alone + many):  # with no checked example in the texts, and with many
        assert other(find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))) == texts


def test_every_example_is_learnt_from(spark, monkeypatch):
    weights = []

    class Weighed(personal_data.GBTClassifier):
        def fit(self, examples):
            weights.append(examples.agg(F.sum("weight")).first()[0])
            return super().fit(examples)

    monkeypatch.setattr(personal_data, "GBTClassifier", Weighed)
    docs = spark.range(24_000).select(F.col("id").alias("doc_id"), F.lit("ann@mail.example").alias("text"))
    loose = spark.createDataFrame([(-1, "bob [at] mail [dot] example")], "doc_id long, text string")
    found = find_personal_data(docs.union(loose))
    assert found.where("size(spans) = 1").count() == 24_001
    # the address is not held out; the typical forms weigh as much, and a quarter of them is held out
    assert [round(w) for w in weights] == [24_000 + 18_000]
