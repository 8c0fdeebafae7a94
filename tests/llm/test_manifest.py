"""The manifest against a tree that is built node by node."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tenantfold.llm.manifest import build_manifest, siblings, verify

DOC = "doc_id long, source string, lang string, n_chars int, text string, root string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes):
    """The top of a tree, and the siblings of each leaf on the way to it."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 2] for i in range(0, len(nodes), 2)]
        for k, i in enumerate(at):
            paths[k] += [n for j, n in enumerate(runs[i // 2]) if j != i % 2]
            at[k] = i // 2
        nodes = [digest(*run) for run in runs]
    return nodes[0], paths


def rows():
    sizes = {"en": 37, "de": 16, None: 5, "Ünknown": 1, "": 2, "zh": 17}
    return [(7 * i + k, None if i % 5 == 0 else "web", lang, None if i % 4 == 0 else i, None if i % 9 == 0 else f"täxt {i}" * (i % 3), "x")
            for k, (lang, n) in enumerate(sizes.items()) for i in range(n)]


@pytest.mark.parametrize("band", [2, 8])
def test_matches_a_plain_tree(spark, band):
    docs = spark.createDataFrame(rows(), DOC).repartition(5)
    groups = defaultdict(list)
    for row in sorted(rows()):
        groups[row[2]].append(row)
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: tree([leaf(r[:5]) for r in groups[lang]]) for lang in order}
    root, upper = tree([trees[lang][0] for lang in order])
    want = {
        r[0]: (leaf(r[:5]), trees[lang][0], root, "".join(path + upper[k]))
        for k, lang in enumerate(order) for r, path in zip(groups[lang], trees[lang][1])
    }
    manifest = build_manifest(docs, band=band).withColumn("siblings", siblings("proof"))
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.siblings) for r in manifest.collect()} == want

    changed = docs.withColumn("n_chars", F.expr("if(doc_id % 3 = 0, n_chars + 1, n_chars)"))
    got = {r.doc_id: (r.verified, r.folded_root == root) for r in verify(changed, manifest).collect()}
    assert got == {r[0]: (r[0] % 3 > 0 or r[3] is None,) * 2 for r in rows()}


def test_unusual_rows(spark):
    twice = [(1, "a", "en", 1, "same", "x")] * 2 + [(2, "a", "en", 1, "one", "x"), (2, "a", "en", 1, "other", "x"), (None, None, None, None, None, None)]
    docs = spark.createDataFrame(twice, DOC)
    manifest = build_manifest(docs)
    assert manifest.count() == 5
    got = sorted((r.doc_id or 0, r.verified) for r in verify(docs, manifest).collect())
    assert got == [(0, True), (1, True), (1, True), (2, False), (2, True)]
    new = spark.createDataFrame([(9, "a", "en", 1, "new", "x")], DOC)
    assert [r.verified for r in verify(new, manifest).collect()] == [False]
    assert build_manifest(docs.limit(0)).count() == 0
    assert build_manifest(new).first().proof == []
