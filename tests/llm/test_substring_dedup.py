"""Passage removal against a direct search over word tuples."""

from __future__ import annotations

import random
import re

import pytest

from tenantfold.llm.substring_dedup import remove_repeats


def brute_force(rows, window):
    """Words kept per document, by comparing every window with all earlier ones."""
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        parts = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for i in range(len(parts) - window + 1):
            key = tuple(parts[i : i + window])
            if key in seen:
                gone.update(range(i, i + window))
            seen.add(key)
        out[doc_id] = (len(parts), len(gone), " ".join(w for i, w in enumerate(parts) if i not in gone))
    return out


@pytest.mark.parametrize("window", [1, 3, 20])
def test_matches_direct_search(spark, window):
    rng = random.Random(window)
    vocabulary = ["a", "b", "née", "x y", "word", "Word", "\U0001f600"]
    passage = " ".join(rng.choices(vocabulary, k=60))
    rows = [(i, "\n".join(" ".join(rng.choices(vocabulary, k=rng.randrange(30))) for _ in range(3))) for i in range(60)]
    rows += [(100 + i, f"start {i} {passage}\t end {i}") for i in range(20)]
    rows += [(200, None), (201, ""), (202, " \n "), (203, passage), (-5, passage), (204, "same " * 5000)]
    rng.shuffle(rows)
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), window).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in got} == brute_force(rows, window)


def test_empty_table_missing_ids_and_clashing_columns(spark):
    shape = "starts string, doc_id long, text string, n_words string, bucket int"
    assert remove_repeats(spark.createDataFrame([], shape)).count() == 0
    text = " ".join(str(i) for i in range(30))
    rows = [("s", None, text, "x", 1), ("t", 7, text, "y", 2), ("t", 7, text, "y", 2), ("u", 9, text, "z", None)]
    got = remove_repeats(spark.createDataFrame(rows, shape)).orderBy("starts").collect()
    assert [(r.starts, r.doc_id, r.n_words, r.n_removed, r.bucket) for r in got] == [
        ("s", None, 30, 0, 1), ("t", 7, 30, 0, 2), ("t", 7, 30, 0, 2), ("u", 9, 30, 30, None)
    ]
