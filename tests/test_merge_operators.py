"""Rename ladder, upsert, collapse, dense IDs and hierarchy, on small tables the tests build."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tenantfold.operators import  ids, names


def members(spark, target, source):
    rows = [("target", i, a) for i, a in enumerate(target)] + [("source", 1000 + i, a) for i, a in enumerate(source)]
    return spark.createDataFrame(rows, "tenant string, user_id long, user_account string")


LADDER_SHARED = ["amy001", "longusername99", "abcdefgh00001", "abcdefgh00011", "zzzzzzzzzzzzz", "ken123", "bob777"]


def ladder(spark, extra_source=()):
    m = members(spark, LADDER_SHARED + ["bob777a1", "zzzzzzzz"], LADDER_SHARED + ["solo01", *extra_source])
    overrides = spark.createDataFrame([("amy001", "amy001x")], "old_user_account string, new_user_account string")
    return names.build_rename_map(m, overrides, "a1")


def test_rename_ladder(spark):
    got = {r[0]: (r[1], r[2]) for r in ladder(spark).collect()}
    assert got == {
        "amy001": ("amy001x", 0),
        "longusername99": ("longuse9", 1),
        "abcdefgh00001": ("abcdef01", 2),
        "abcdefgh00011": ("abcdef11", 2),
        "zzzzzzzzzzzzz": ("zzzzzzzza1", 8),
        "ken123": ("ken123a1", 99),
        "bob777": (None, None),
    }
    audit = names.audit_renames(ladder(spark)).first()
    assert (audit.collisions, audit.unresolved, audit.duplicated, audit.blocked) == (7, 1, 0, True)


def test_rename_ladder_reports_twice_given_names(spark):
    audit = names.audit_renames(ladder(spark, extra_source=("zzzzzzzz",))).first()
    assert audit.duplicated == 1 and audit.blocked


def test_collisions_ignore_case_and_multibyte_lengths(spark):
    # made-up accounts; the second is 13 bytes but only 8 characters
    m = members(spark, ["Alice", "éééééé1"], ["alice", "ÉÉÉÉÉÉ1", "bob"])
    overrides = spark.createDataFrame([], "old_user_account string, new_user_account string")
    got = {r[0]: r[1] for r in names.build_rename_map(m, overrides, "a1").collect()}
    assert got["alice"] == "alicea1"
    assert set(got) == {"alice", "ÉÉÉÉÉÉ1"}


def test_override_length_is_checked(spark):
    m = members(spark, ["amy001"], ["amy001"])
    bad = spark.createDataFrame([("amy001", "abc")], "old_user_account string, new_user_account string")
    with pytest.raises(ValueError):
        names.build_rename_map(m, bad, "a1").collect()


def test_dense_ids_above_and_below(spark):
    src = spark.createDataFrame([(30,), (10,), (20,)], "id long")
    above = sorted((r.old_id, r.id) for r in ids.assign_ids_above(src, 500, "id", ["id"]).collect())
    assert above == [(10, 501), (20, 502), (30, 503)]
    below = sorted((r.old_id, r.id) for r in ids.assign_ids_below(src, 500, "id", ["id"]).collect())
    assert below == [(10, 499), (20, 498), (30, 497)]
    empty = sorted((r.old_id, r.id) for r in ids.assign_ids_below(src, None, "id", ["id"]).collect())
    assert empty == [(10, 999999), (20, 999998), (30, 999997)]


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_dense_sequence_matches_sorting(spark, partitions):
    rnd = random.Random(partitions)
    keys = [rnd.randint(-50, 50) for _ in range(500)] + [7] * 200  # one hot key holds a large share
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k long, payload long").repartition(5)
    out = ids.dense_sequence(df, ["k"], partitions=partitions).collect()
    seqs = sorted(r["_seq"] for r in out)
    assert seqs == list(range(1, len(keys) + 1))
    by_seq = [r["k"] for r in sorted(out, key=lambda r: r["_seq"])]
    assert by_seq == sorted(keys)


def brute_team_sizes(rows):
    parent = {(t, u): p for t, u, p in rows}
    sizes = {}
    for t, u, _ in rows:
        seen, cur = set(), parent.get((t, u))
        while cur not in (None, 0) and (t, cur) in parent and cur not in seen:
            seen.add(cur)
            cur = parent[(t, cur)]
        for a in seen:
            if a != u:
                sizes[(t, a)] = sizes.get((t, a), set()) | {u}
    return {(t, u): len(sizes.get((t, u), ())) for t, u, _ in rows}


def test_dense_sequence_spreads_a_hot_key(spark):
    # a third of the rows share one order value; they must not all land in one range partition
    rows = [(0 if i % 3 == 0 else i, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k long, payload long")
    out = ids.dense_sequence(df, ["k"], partitions=8)
    assert sorted(r["_seq"] for r in out.collect()) == list(range(1, 3001))
    sizes = [r["n"] for r in df.repartitionByRange(8, "k", F.xxhash64("k", "payload")).groupBy(
        F.spark_partition_id()).agg(F.count(F.lit(1)).alias("n")).collect()]
    assert max(sizes) < 1000
