"""Spelling variants against comparing all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tenantfold.llm.spelling import LONG, spelling_variants, symbols_for


def one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def all_pairs(texts, min_letters, ratio):
    lower = [re.sub("[A-Z]", lambda m: m[0].lower(), t or "") for t in texts]
    counts = Counter(w for t in lower for w in re.findall("[a-zÀ-ÿ]+", t) if len(w) >= min_letters)
    counts = {w: n for w, n in counts.items() if n >= 2}
    near = {w: sorted((v for v in counts if one_edit(w, v)), key=lambda v: (-counts[v], v)) for w in counts}
    form = {w: v[0] if v and counts[v[0]] >= ratio * counts[w] else None for w, v in near.items()}

    def root(w):
        while form[w]:
            w = form[w]
        return w

    return {w: (form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


@pytest.mark.parametrize("symbols", [None, 2, 30])
def test_matches_all_pairs(spark, symbols):
    rng = random.Random(12)
    letters = "abcdezéÉßÿ"
    pool = ["".join(rng.choices(letters, k=rng.choice([3, 4, 5, 6]))) for _ in range(120)]
    pool += [w[:i] + rng.choice(["", "x", w[i] + "q"]) + w[i + 1 :] for w in pool for i in (0, len(w) // 2, len(w) - 1)]
    long = "".join(rng.choices(letters, k=3 * LONG))
    pool += [long, long[1:], long[:-1], long[:90] + "k" + long[91:], "k" + long, long[: LONG], long[: LONG + 1], long[: LONG + 2], "x" + long[1 : LONG + 1]]
    texts = [" ".join(rng.choices(pool, k=40)) for _ in range(40)] + [" ".join(pool)] * 2
    texts += [f"{w} " * rng.choice([10, 30, 400]) for w in rng.sample(pool, 25)] + [f"{pool[0].upper()}-{pool[0]}1{pool[1]}", None, ""]
    texts += ["abcabca " * 2, "abcabcb " * 30, "abcabbb " * 400]  # each leads to the next
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(docs, 3, 2, 10, symbols).collect()}
    assert got == all_pairs(texts, 3, 10)
    assert got["abcabca"][:2] == ("abcabcb", "abcabbb")


def test_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0


def test_more_words_more_symbols():
    assert [symbols_for(n) for n in (0, 1000, 10**6, 10**9, 10**15)] == [4, 4, 7, 14, 30]
