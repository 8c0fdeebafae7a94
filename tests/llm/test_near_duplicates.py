"""Near-duplicate groups against comparing all pairs."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tenantfold.llm.components import components
from tenantfold.llm.near_duplicates import (
    MISSED, REGISTERS, _linked, _Rarest, band_rows, drop_near_duplicates, estimate, find_groups, registers, shingle_sets,
)


def shingles(text, n):
    parts = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    return {tuple(parts[i : i + n]) for i in range(max(1, len(parts) - n + 1))} if parts else set()


def all_pairs(rows, n, percent):
    sets = {i: shingles(t, n) for i, t in rows}
    name = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((name[i], name[j]))
                name = {k: a if v == b else v for k, v in name.items()}
    return {i: (len(s), name[i], name[i] == i) for i, s in sets.items()}


def copies(rng, base, n, changes):
    """Texts that differ from ``base`` in up to ``changes`` words each."""
    out = []
    for _ in range(n):
        parts = base.split()
        for _ in range(rng.randrange(changes + 1)):
            parts[rng.randrange(len(parts))] = f"new{rng.randrange(10**6)}"
        out.append(" ".join(parts))
    return out


@pytest.mark.parametrize("task_shingles", [2_000_000, 4_000])
def test_matches_all_pairs(spark, task_shingles):
    rng = random.Random(8)
    prose = lambda n: " ".join(f"w{int(rng.paretovariate(0.5)) % 5000}" for _ in range(n))
    texts = [prose(rng.randrange(1, 60)) for _ in range(60)]
    for size, n, changes in ((120, 90, 12), (40, 15, 3), (9, 12, 1), (8, 12, 1), (400, 4, 20)):
        texts += copies(rng, prose(size), n, changes)
    texts += ["A b", "a  B", "a", "a", "", None, " ", "Ä b c d", "ä b c d", texts[70].upper().replace("W", "w")]
    rng.shuffle(texts)
    rows = [(3 * i + 1, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    got = find_groups(docs, 3, 85, task_shingles).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == all_pairs(rows, 3, 85)


def test_estimate_follows_similarity():
    rng = random.Random(1)
    base = " ".join(str(rng.random()) for _ in range(2000))
    texts = [base, *copies(rng, base, 30, 400)]
    sets, counts = shingle_sets(pa.array(texts), 3)
    sketches = registers(sets, counts)
    for text, found in zip(texts, estimate(sketches[0], sketches)):
        a, b = shingles(base, 3), shingles(text, 3)
        assert abs(found - len(a & b) / len(a | b)) < 0.13  # five standard deviations


def test_boilerplate_is_not_compared():
    rng = random.Random(4)
    common = [f"c{i}" for i in range(90)]
    texts = [" ".join(common + [f"own{i}x{k}" for k in range(40)]) for i in range(300)]
    texts += copies(rng, texts[7], 30, 2)
    sets, counts = shingle_sets(pa.array(texts), 3)
    _, sets = np.unique(sets, return_inverse=True)
    rarest = _Rarest(sets, counts, 85)
    assert max(len(rarest.near(row)) for row in range(300) if row != 7) == 0
    assert set(range(300, 330)) <= set(rarest.near(7))


def test_bands_follow_the_threshold():
    assert [band_rows(p) for p in (90, 85, 80, 50)] == [10, 8, 6, 3]
    for percent in (60, 80, 85, 95):
        assert (1 - (percent / 100) ** band_rows(percent)) ** (REGISTERS // band_rows(percent)) < MISSED


def test_long_texts(spark):
    text = " ".join(str(i * i % 9973) for i in range(200_000))
    docs = spark.createDataFrame([(1, text), (2, text.replace("17", "18")), (3, text + " end")], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in find_groups(docs).collect()} == {1: 1, 2: 2, 3: 1}


def test_odd_tables(spark):
    text = "one two three four five six seven eight"
    rows = [(4, text, "x"), (4, text, "x"), (None, text, "x"), (2, text.upper(), "x"), (9, "else", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    got = sorted(find_groups(docs).collect(), key=lambda r: (r.doc_id or 0))
    assert [(r.doc_id, r.component_id, r.kept) for r in got] == [(None, None, True), (2, 2, True), (4, 2, False), (4, 2, False), (9, 9, True)]
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id or 0 for r in kept.collect()) == [0, 2, 9]
    assert find_groups(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(300)] + [(1000, 2000), (2000, 1500), (7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(301)} | {1000: 1000, 1500: 1000, 2000: 1000}


def test_components_hold_when_each_pass_finds_other_links(spark):
    def spanning(batches):
        rng = np.random.default_rng()
        for batch in batches:
            first = batch.column("id").to_numpy() * 3
            middle = rng.integers(0, 3, len(first))
            ends = [first + middle] * 2, [first + (middle + step) % 3 for step in (1, 2)]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(end)) for end in ends], ["a", "b"])

    links = spark.range(500).mapInArrow(spanning, "a long, b long")
    got = {r.node: r.component for r in components(links).collect()}
    assert got == {n: n // 3 * 3 for n in range(1500)}


def test_links_of_a_group_do_not_depend_on_the_order_of_rows():
    rng = random.Random(5)
    base = " ".join(f"word{i}" for i in range(200))
    rows = [
        {"task": 1, "component": 0, "node": i, "name": i, "asks": True, "text": text} for i, text in enumerate(copies(rng, base, 60, 6))
    ]
    expected = _linked(pa.Table.from_pylist(rows), 5, 80)
    assert len(expected) > 0
    for _ in range(5):
        rng.shuffle(rows)
        assert _linked(pa.Table.from_pylist(rows), 5, 80).equals(expected)


def test_components_of_a_random_graph(spark):
    rng = np.random.default_rng(3)
    links = rng.integers(0, 3000, (1900, 2)).tolist()
    name = {n: n for link in links for n in link if link[0] != link[1]}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if a != b and name[a] != name[b]:
                name[a] = name[b] = min(name[a], name[b])
                changed = True
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == name
