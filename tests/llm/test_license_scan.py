"""Licence phrases against a direct search, and wordings with changes."""

from __future__ import annotations

import random
import re

from tenantfold.llm.license_scan import PHRASES, WORDINGS, find_licenses


def direct(text):
    own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(own)) if own[i : i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return len(own), len(places), min(starts, default=None), max(starts, default=None), sorted({label for _, label in places})


def test_phrases_match_a_direct_search(spark):
    rng = random.Random(11)
    pool = [*" ".join(PHRASES).split(), "The", "é", "licenseé", "x1", "Gnu", "CC", "By"]
    join = lambda parts: "".join(part + rng.choice([" ", "-", "\n", ", ", "."]) for part in parts)
    rows = [(i, join(rng.choices(pool, k=rng.randrange(60)))) for i in range(300)]
    rows += [(i + 1000, join(phrase.upper().split())) for i, phrase in enumerate(PHRASES)]
    rows += [(5, None), (None, "MIT License"), (6, ""), (7, "..."), (8, "mit " * 50_000 + "license cc"), (8, "by cc by"), (9, "x" * 100_000 + " cc by")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, labels string").repartition(4)
    got = [(r.doc_id, r.n_words, r.n_phrases, r.first_word, r.last_word, r.phrase_labels) for r in find_licenses(docs).collect()]
    assert sorted(got, key=repr) == sorted(((i, *direct(t)) for i, t in rows), key=repr)
    assert find_licenses(docs.limit(0)).count() == 0


def test_wordings_survive_changes(spark):
    rows, want = [], {}
    for n, (label, key, text) in enumerate(WORDINGS):
        own = text.split()
        spare = [i for i in range(len(own)) if own[i] not in key.split()]
        changed = [("other" if i in spare[:2] else word) for i, word in enumerate(own)]
        broken = text.replace(key, key.split()[0])
        for k, words in enumerate((own, changed)):
            rows.append((10 * n + k, f"Some text. {' '.join(words).capitalize()}; more text"))
            want[10 * n + k] = label
        rows.append((10 * n + 2, f"Some text. {broken}"))
        want[10 * n + 2] = None
    rows += [(1000 + i, "plain text about the use of this and that") for i in range(50)]
    got = {r.doc_id: (r.labels, r.score) for r in find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, label in want.items():
        assert label in got[i][0] if label else all(l != WORDINGS[i // 10][0] for l in got[i][0]) or "gnu general" in dict(rows)[i], (i, label, got[i])
    assert got[0][1] == 1.0 and got[1000] == ([], 0.0)
