"""Benchmark passages against a direct search."""

from __future__ import annotations

import random
import re

from tenantfold.llm.decontamination import find_benchmark


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items, length):
    words, hit, found = words_of(text), set(), set()
    for item_id, item in items:
        own = words_of(item)
        size = min(length, len(own))
        for i in range(len(own) - size + 1) if own else ():
            for j in range(len(words) - size + 1):
                if words[j : j + size] == own[i : i + size]:
                    hit.update(range(j, j + size))
                    found.add(str(item_id))
    return len(words), len(hit), sorted(found)


def test_matches_direct_search(spark):
    rng = random.Random(3)
    vocabulary = ["The", "the", "of", "é", "É", "word", "x1", "漢字", "rare", "a-b", "don't", "Zeta"]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    items = [(i, prose(rng.choice([4, 6, 15]))) for i in range(12)] + [(2, None), (None, "x"), (30, ""), (31, "never seen here at all")]
    items.append(items[0])
    rows = [(i, f"{prose(20)}! {rng.choice(items[:12])[1]} {prose(10)}") for i in range(60)]
    rows += [(100, None), (101, ""), (102, "..."), (103, items[3][1]), (104, "the " * 3000), (5, "another text of id 5")]
    docs = spark.createDataFrame([(i, t, "old") for i, t in rows], "doc_id long, text string, items string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = find_benchmark(docs, benchmark, length=5).collect()
    known = [i for i in items if i[0] is not None]
    assert sorted((r.doc_id, r.text or "", r.n_words, r.n_hit, r["items"]) for r in got) == sorted(
        (i, t or "", *brute_force(t, known, 5)) for i, t in rows
    )


def test_near_match_and_missing_ids(spark):
    passage = "one two three four five six seven eight nine ten"
    near = passage.replace("one", "1st").replace("two", "2nd")  # keeps the rarest words
    rows = [(1, f"so {passage} so"), (2, f"so {near} so"), (None, passage), (3, "one thing and two things")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, passage)], "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.near_items) for r in find_benchmark(docs, benchmark).collect()}
    assert got == {1: (12, 10, ["7"], ["7"]), 2: (12, 0, [], ["7"]), None: (10, 0, [], []), 3: (5, 0, [], [])}
    for a, b in ((docs.limit(0), benchmark), (docs, benchmark.limit(0))):
        assert find_benchmark(a, b).where("n_hit > 0").count() == 0


def test_near_matches_with_any_words_replaced(spark):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(40)]
    items = [(i, [*rng.choices(vocabulary, k=rng.choice([5, 9, 12])), f"rare{i}", f"seldom{i}"]) for i in range(12)]
    rows = [(1000, " ".join(w for _, own in items[:6] for w in own if w[0] != "w"))]  # the rare words of some items occur
    for n in range(150):
        words = list(rng.choice(items)[1])
        for place in rng.sample(range(len(words)), rng.randrange(5)):
            words[place] = "new"
        rows.append((n, " ".join([*rng.choices(vocabulary, k=8), *words, "rare1", "end"])))
    long_id, long = next(item for item in items if len(item[1]) > 10)
    rows.append((2000, " ".join("new" if w == f"rare{long_id}" else w for w in long)))

    def near(text):
        words = text.split()
        alike = lambda own, i, size, shift: sum(0 <= shift + j < len(words) and words[shift + j] == own[j] for j in range(i, i + size))
        return sorted(
            str(k) for k, own in items if any(
                alike(own, i, min(10, len(own)), shift) >= min(7, len(own))
                for i in range(len(own) - min(10, len(own)) + 1) for shift in range(-len(own), len(words))
            )
        )

    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, " ".join(own)) for k, own in items], "item_id long, text string")
    got = {r.doc_id: r.near_items for r in find_benchmark(docs, benchmark).collect()}
    assert got == {i: near(text) for i, text in rows}
    assert str(long_id) in got[2000]
