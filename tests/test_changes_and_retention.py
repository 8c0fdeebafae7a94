"""Bulk-change scopes, dry runs and partition-by-partition deletes on small tables the tests build."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tenantfold.operators import changes
from tenantfold.sources.live import LiveTable, utc_day_of_millis
from tenantfold.sources.periods import recent_periods, scan_periods, write_period_partitions


@pytest.fixture
def ten(spark):
    return spark.range(1, 11).withColumn("v", F.col("id") * 10)


def ids_of(df):
    return sorted(r.id for r in df.collect())


def test_scope_default_and_without_recheck(ten):
    where = F.col("id").isin(3, 7)
    assert ids_of(changes.select_scope(ten, changes.resolve_scope(ten, "id", where))) == [3, 7]
    assert ids_of(changes.select_scope(ten, changes.resolve_scope(ten, "id", where, recheck=False))) == [3, 4, 5, 6, 7]
    scope = changes.resolve_scope(ten, "id", where, apply_where=F.col("id") % 2 == 0)
    assert ids_of(changes.select_scope(ten, scope)) == [4, 6]


def test_scope_edges(spark, ten):
    none = changes.resolve_scope(ten, "id", F.col("id") > 100)
    assert none.empty and ids_of(changes.select_scope(ten, none)) == []
    assert ids_of(changes.select_scope(ten, changes.resolve_scope(ten, "id"))) == list(range(1, 11))
    with pytest.raises(ValueError):
        changes.resolve_scope(ten, "id", None, apply_where=F.col("id") > 1)
    with_null = spark.createDataFrame([(None, 1), (2, 1), (3, None)], "id long, flag int")
    scope = changes.resolve_scope(with_null, "id", F.col("flag") == 1, recheck=False)
    assert sorted(r.id or 0 for r in changes.delete_where(with_null, scope).collect()) == [0, 3]


def test_update_sees_earlier_assignments(ten):
    scope = changes.resolve_scope(ten, "id", F.col("id") <= 2)
    out = changes.update_where(ten, [("v", F.lit(1)), ("id", F.col("v") + 100)], scope).collect()
    got = sorted((r.id, r.v) for r in out)
    assert got[-2:] == [(101, 1), (101, 1)] and got[0] == (3, 30)


def test_delete_keeps_null_predicate_rows(spark):
    df = spark.createDataFrame([(1, 5), (2, None), (3, 1)], "id long, x int")
    scope = changes.resolve_scope(df, "id", F.col("x") > 2)
    assert ids_of(changes.delete_where(df, scope)) == [2, 3]


def test_preview_counts_empty_ranges(ten):
    scope = changes.resolve_scope(ten, "id", F.col("id").isin(3, 7))
    got = [(r.range_start, r.range_end, r.rows) for r in changes.preview_change(ten, scope, 2).orderBy("range_start").collect()]
    assert got == [(3, 4, 1), (5, 6, 0), (7, 8, 1)]


def test_not_in_subquery_follows_sql_nulls(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "k long")
    keys = spark.createDataFrame([(1,)], "k long")
    assert sorted(r.k for r in changes.filter_by_subquery(df, "k", keys, negate=True).collect()) == [2]
    with_null = spark.createDataFrame([(1,), (None,)], "k long")
    assert changes.filter_by_subquery(df, "k", with_null, negate=True).count() == 0
    assert sorted(r.k for r in changes.filter_by_subquery(df, "k", with_null).collect()) == [1]


def test_insert_ignore(spark):
    target = spark.createDataFrame([(1, "a")], "k long, v string")
    rows = spark.createDataFrame([(1, "x"), (2, "b"), (2, "b"), (None, "n"), (None, "m")], "k long, v string")
    got = sorted((r.k or 0, r.v) for r in changes.insert_ignore(target, rows, "k").collect())
    assert got == [(0, "m"), (0, "n"), (2, "b")]


def test_live_table_rewrites_only_affected_partitions(spark):
    folder = tempfile.mkdtemp(prefix="live-")
    day = 86_400_000
    rows = [(i, i * day // 4) for i in range(40)]  # ten days, four rows a day
    df = spark.createDataFrame(rows, "id long, t long")
    live = LiveTable.stage(df, f"{folder}/t", "d", utc_day_of_millis("t"))
    before = {name: os.path.getmtime(f"{folder}/t/{name}") for name in os.listdir(f"{folder}/t") if name.startswith("d=")}
    cutoff = 5 * day + day // 2  # days 0-4 fully expired, day 5 half
    removed = live.remove(lambda d: d.withColumn("_doomed", F.col("t") < cutoff),
                          F.col("d") <= F.lit("1970-01-06").cast("date"), f"{folder}/staging")
    assert removed == 22
    assert sorted(r.id for r in live.rows().collect()) == list(range(22, 40))
    untouched = [n for n in before if n >= "d=1970-01-07"]
    after = {name: os.path.getmtime(f"{folder}/t/{name}") for name in untouched}
    assert untouched and all(before[n] == after[n] for n in untouched)
    assert not os.path.exists(f"{folder}/t/d=1970-01-01")


def test_live_table_clears_partitions_it_did_not_create(spark):
    folder = tempfile.mkdtemp(prefix="live-")
    day = 86_400_000
    df = spark.createDataFrame([(i, i * day // 2) for i in range(8)], "id long, t long")
    LiveTable.stage(df, f"{folder}/t", "d", utc_day_of_millis("t"))
    existing = LiveTable(spark, f"{folder}/t", "d")  # opened, not created, by this code
    removed = existing.remove(lambda d: d.withColumn("_doomed", F.col("t") < 2 * day), None, f"{folder}/staging")
    assert removed == 4
    assert sorted(r.id for r in existing.rows().collect()) == [4, 5, 6, 7]


def test_live_table_drops_whole_partitions_without_reading_them_again(spark):
    # partitions 0 and NULL are emptied, 1 keeps a row without a value and a repeated one, 2 loses nothing
    rows = [(0, i) for i in range(50)] + [(None, 1), (None, 1), (1, 2), (1, None), (1, 70), (1, 70), (2, 80)]
    seen = spark.sparkContext.accumulator(0)

    def early(value):
        seen.add(1)
        return None if value is None else value < 60

    folder = tempfile.mkdtemp(prefix="live-")
    live = LiveTable.stage(spark.createDataFrame(rows, "p int, id long"), f"{folder}/t", "part", F.col("p"))
    assert live.remove(lambda d: d.withColumn("_doomed", F.udf(early, "boolean")("id")), None, f"{folder}/staging") == 53
    assert seen.value == len(rows) + 4
    assert sorted((r.p, r.id or 0) for r in live.rows().collect()) == [(1, 0), (1, 70), (1, 70), (2, 80)]


def test_live_table_spreads_a_hot_period_over_tasks(spark):
    folder = tempfile.mkdtemp(prefix="live-")
    day = 86_400_000
    # a third of the rows fall on day 0; the rest spread over ten days
    rows = [(i, 0 if i % 3 == 0 else (i % 10) * day + 1) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, t long")
    live = LiveTable.stage(df, f"{folder}/t", "d", utc_day_of_millis("t"), partitions=8)
    hot_files = [n for n in os.listdir(f"{folder}/t/d=1970-01-01") if n.endswith(".parquet")]
    assert len(hot_files) > 1
    assert live.rows().count() == 3000
    assert sorted(r.id for r in live.rows().collect()) == list(range(3000))


def test_live_table_splits_a_large_period_by_its_size(spark):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    usual, folder = spark.conf.get(size), tempfile.mkdtemp(prefix="live-")
    rows = spark.range(0, 6000, 1, 6).withColumn("t", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 10))
    spark.conf.set(size, "4k")
    try:
        LiveTable.stage(rows, f"{folder}/t", "d", F.col("t"))
    finally:
        spark.conf.set(size, usual)
    assert len([n for n in os.listdir(f"{folder}/t/d=0") if n.endswith(".parquet")]) > 1
    assert ids_of(spark.read.parquet(f"{folder}/t")) == list(range(6000))


def test_live_table_evaluates_written_rows_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def counted(value):
        seen.add(1)
        return value

    rows = spark.range(100).withColumn("t", F.udf(counted, "long")("id"))
    live = LiveTable.stage(rows, tempfile.mkdtemp(prefix="live-") + "/t", "d", F.col("id") % 5)
    assert seen.value == 100
    assert live.append(rows, F.col("id") % 5) == 100
    assert seen.value == 200


def test_period_writes_refuse_filled_periods(spark):
    folder = tempfile.mkdtemp(prefix="periods-")
    ddl = "id long, ts timestamp_ntz, amount decimal(18,2)"
    one, two = decimal.Decimal("1.00"), decimal.Decimal("2.00")
    first = spark.createDataFrame([(1, dt.datetime(2026, 10, 3), one), (2, dt.datetime(2026, 11, 3), two)], ddl)
    assert write_period_partitions(first, f"{folder}/t", "ts") == ["202610", "202611"]
    later = spark.createDataFrame([(3, dt.datetime(2026, 12, 3), two)], ddl)
    assert write_period_partitions(later, f"{folder}/t", "ts") == ["202612"]
    with pytest.raises(FileExistsError):
        write_period_partitions(first.limit(1), f"{folder}/t", "ts")
    with pytest.raises(ValueError):
        write_period_partitions(later.withColumn("extra", F.lit(1)), f"{folder}/t", "ts")
    assert spark.read.parquet(f"{folder}/t").count() == 3


def test_recent_periods_and_scan(spark):
    assert recent_periods(dt.date(2026, 12, 15), 3) == ["202610", "202611", "202612"]
    assert recent_periods(dt.date(2027, 1, 2), 2) == ["202612", "202701"]
    df = spark.createDataFrame([(dt.datetime(2026, 9, 30, 23, 59),), (dt.datetime(2026, 10, 1),), (dt.datetime(2027, 1, 1),)],
                               "ts timestamp_ntz")
    assert scan_periods(df, "ts", ["202610", "202611", "202612"]).count() == 1


def test_retention_policies_run_in_order(spark, sf001):
    from tenantfold.plans import retention
    from tests.compare import duckdb_connection

    got = {r.id: (r.status, r.cutoff_ms, r.archived_rows, r.deleted_rows)
           for r in retention.run_retention_policies(spark, sf001, retention.AS_OF).collect()}
    con = duckdb_connection(sf001)
    c30, c60 = retention.cutoff_millis(retention.AS_OF, 30), retention.cutoff_millis(retention.AS_OF, 60)
    expired = con.execute(f"SELECT count(*) FROM match_event WHERE event_time < {c30}").fetchone()[0]
    # the 30-day purge runs first, so the 60-day archive policy finds nothing left to move
    assert got[1] == ("done", c30, 0, expired)
    assert got[2] == ("done", c60, 0, 0)
    assert got[3] == ("disabled", None, 0, 0)
    assert got[4] == ("unfinished", None, 0, 0)
