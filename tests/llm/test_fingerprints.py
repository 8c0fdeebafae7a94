"""Fingerprints against exact generalised Jaccard similarity, and the edited copies."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from tenantfold.llm.fingerprints import fingerprint, likeness, with_edited_half


def similarity(a, b):
    a, b = Counter(a.split()), Counter(b.split())
    return sum((a & b).values()) / sum((a | b).values())


def test_equal_entries_estimate_similarity(spark):
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(60)]
    texts = []
    for i in range(150):
        base = rng.choices(vocabulary, weights=range(1, 61), k=80)
        cut = rng.randrange(80)
        texts.append((i, " ".join(base), " ".join(base[:cut] + rng.choices(vocabulary, k=80 - cut))))
    rows = spark.createDataFrame(texts, "id long, a string, b string")
    prints = [fingerprint(rows.select("id", F.col(c).alias("text")), ["id"]).withColumnRenamed("fingerprint", c) for c in "ab"]
    got = {r.id: r.near for r in prints[0].join(prints[1], "id").select("id", likeness("a", "b").alias("near")).collect()}
    errors = [got[i] - similarity(a, b) for i, a, b in texts]
    assert abs(sum(errors)) / len(errors) < 0.03  # no bias
    assert (sum(e * e for e in errors) / len(errors)) ** 0.5 < 0.11  # the spread of 32 draws is 0.09 at most


def test_odd_texts(spark):
    rows = [(1, "b  a\n"), (2, "a b"), (3, ""), (4, None), (5, " \n"), (6, "x " * 40000), (7, "x")]
    got = {r.id: r.fingerprint for r in fingerprint(spark.createDataFrame(rows, "id long, text string"), ["id"]).collect()}
    assert got[1] == got[2] and len(got[1]) == 128
    assert got[3] == got[4] == got[5] == ""
    assert got[6] != got[7]
    empty = spark.range(1).select(likeness(F.lit(""), F.lit("")), likeness(F.lit(""), F.lit(got[1]))).first()
    assert tuple(empty) == (1.0, 0.0)


def test_edited_half(spark):
    rows = [(5, "abcdefg"), (-2, "é\U0001f600xyz"), (9, None), (7, "0123456789"), (7, "0123456789"), (None, "q")]
    got = with_edited_half(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text, r.edited) for r in got) == sorted(
        [(0, "q", "q"), (-2, "é\U0001f600xyz", "é\U0001f600xab"), (5, "abcdefg", "abcd012"), (7, "0123456789", "01234"), (7, "0123456789", "01234"), (9, "", "")]
    )
    assert with_edited_half(spark.createDataFrame([], "doc_id long, text string")).count() == 0
