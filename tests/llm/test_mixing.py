"""The interleaving schedule: every source stays within one block of its share."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction

from hypothesis import given
from hypothesis import strategies as st

from tenantfold.llm.mixing import mix_sources, schedule


def assert_never_a_block_off(weights, slots):
    """While every source lasts, what it has had differs from its share by less than a block."""
    owner = {t: i for i, own in enumerate(slots) for t in own}
    assert len(owner) == sum(map(len, slots))  # a slot is given once
    done, total = Counter(), sum(map(Fraction, weights))
    for now in range(min(own[-1] for own in slots)):
        done[owner[now]] += 1
        if now % 97 == 0 or now < 500:
            for i, weight in enumerate(weights):
                assert abs(done[i] - (now + 1) * Fraction(weight) / total) < 1


@given(st.lists(st.floats(0.05, 40), min_size=1, max_size=12))
def test_no_source_is_ever_a_block_off(weights):
    blocks = [int(300 * w / sum(weights)) + 1 for w in weights]
    slots = schedule(weights, blocks)
    assert [len(own) for own in slots] == blocks
    assert_never_a_block_off(weights, slots)


def test_uneven_sources_in_a_long_run():
    weights = [1000.0] + [1.0] * 20
    slots = schedule(weights, [98_000] + [97] * 20)
    assert_never_a_block_off(weights, slots)


def test_sources_go_on_when_others_are_used_up():
    assert schedule([1.0, 3.0], [3, 1]) == [[1, 4, 8], [0]] and schedule([2.0], [0]) == [[]]


def test_documents_follow_the_targets(spark):
    sizes = {"a": 900, "b": 300, None: 50}
    rows = [(s, i * 10 + k, f"text {i}", "x") for k, (s, n) in enumerate(sizes.items()) for i in range(n)]
    rows += [("a", None, "no id", "x"), ("b", 1, "text 0", "x")]
    docs = spark.createDataFrame(rows, "source string, doc_id long, text string, slot string")
    got = mix_sources(docs, {"a": 3.0, "b": 1.0}, block_rows=5).collect()
    assert Counter((r.source, r.doc_id, r.text) for r in got) == Counter(r[:3] for r in rows)
    assert [(r.slot, r.place) for r in got] == sorted((r.slot, r.place) for r in got)
    weights = {"a": 3.0, "b": 1.0, None: 50**0.5}
    seen = Counter()
    for n, row in enumerate(got[:60], 1):  # while every source still has rows
        seen[row.source] += 1
        for source, weight in weights.items():
            assert abs(seen[source] - n * weight / sum(weights.values())) < 2 * 5


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], "source string, doc_id long, text string")).count() == 0
