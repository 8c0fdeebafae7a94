"""Retention policies delete exactly the rows they name, and finish what a stopped run began."""

from __future__ import annotations

import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tenantfold.plans import retention
from tenantfold.plans.retention import WorkingTables, run_policies
from tenantfold.sources.live import LiveTable

AS_OF = datetime(2027, 1, 1, 8, 0, tzinfo=timezone.utc)
DAY = 86_400_000
CUTOFF = retention.cutoff_millis(AS_OF, 30)

POLICY = (
    "id int, is_bak boolean, add_batch_where boolean, source_table string, target_table string, field_name string, "
    "qry_where string, qry_sub string, batch_like boolean, batch_where string, where_days int, bak_status int, "
    "del_status int, is_enable boolean"
)
EVENT = "event_id long, match_id long, event_time long, event_code string, team_side string, payload string, creation_time timestamp_ntz"

# (event_id, match_id, days before the cutoff or None, event_code)
EVENTS = [
    (1, 7, 1, "goal"), (2, 7, 40, "goal"), (3, 8, 1, "goal"), (4, 7, 0, "goal"), (5, 7, None, "goal"),
    (6, 9, 3, "odds"), (7, None, 2, "goal"), (8, 7, -5, "goal"), (9, 9, 2, "goal"), (9, 9, 2, "goal"),
]


def policy(id, **changed):
    row = dict(
        id=id, is_bak=False, add_batch_where=True, source_table="match_event", target_table=None, field_name="event_time",
        qry_where="event_time<{}", qry_sub=None, batch_like=True, batch_where=None, where_days=30, bak_status=0,
        del_status=0, is_enable=True,
    ) | changed
    return tuple(row[field.split()[0]] for field in POLICY.split(", "))


@pytest.fixture
def dataset(spark):
    """A dataset folder with the events above, an archive that holds events 2 and 3 (3 with another payload), and orders."""
    root = tempfile.mkdtemp(prefix="retention-")
    created = datetime(2026, 1, 1)
    events = [(i, m, None if d is None else CUTOFF - d * DAY, c, "home", "p", created) for i, m, d, c in EVENTS]
    archive = [(*events[1], created), (*events[2][:5], "other", created, created)]
    orders = [(i, s, datetime(2026, 12, d) if d else None) for i, s, d in [(1, 2, 1), (2, 2, 2), (3, 0, 1), (4, 2, None), (4, 2, 1)]]

    def make(policies):
        spark.createDataFrame(events, EVENT).write.parquet(f"{root}/match_event.parquet")
        spark.createDataFrame(archive, EVENT + ", archived_time timestamp_ntz").write.parquet(f"{root}/match_event_archive.parquet")
        spark.createDataFrame(orders, "id int, status int, creation_time timestamp_ntz").write.parquet(f"{root}/recharge_order.parquet")
        spark.createDataFrame(policies, POLICY).write.parquet(f"{root}/move_policy.parquet")
        return root

    return make


def left(spark, root, work, name="match_event", key="event_id"):
    return sorted(r[key] for r in WorkingTables(spark, root, work).open(name).rows().collect())


def test_archive_policy_touches_only_its_own_rows(spark, dataset):
    root = dataset([policy(1, is_bak=True, target_table="match_event_archive", qry_where="event_time<{} and match_id=7")])
    work = tempfile.mkdtemp()
    assert run_policies(spark, root, AS_OF, work) == [(1, "done", CUTOFF, 1, 2)]
    assert left(spark, root, work) == [3, 4, 5, 6, 7, 8, 9, 9]
    assert left(spark, root, work, "match_event_archive") == [1, 2, 3]


def test_rows_that_differ_in_the_archive_stay(spark, dataset):
    root = dataset([policy(1, is_bak=True, target_table="match_event_archive")])
    work = tempfile.mkdtemp()
    assert run_policies(spark, root, AS_OF, work) == [(1, "done", CUTOFF, 4, 6)]  # both copies of 9 go, one is archived
    assert left(spark, root, work) == [3, 4, 5, 8]
    state = retention.PolicyState(spark, f"{work}/policy-1")
    assert [r[0] for r in spark.read.parquet(f"{state.folder}/not_deleted").collect()] == [3]


def test_purge_keeps_rows_without_a_time(spark, dataset):
    # keyed on the event id, so rows without a time lie between the bounds too
    root = dataset([policy(1, field_name="event_id", qry_where="match_id=7 and event_code='goal'")])
    work = tempfile.mkdtemp()
    assert run_policies(spark, root, AS_OF, work) == [(1, "done", CUTOFF, 0, 5)]
    assert left(spark, root, work) == [3, 6, 7, 9, 9]


def test_cutoff_of_a_timestamp_column(spark, dataset):
    root = dataset([policy(1, source_table="recharge_order", field_name="id", qry_where="status=2 and creation_time<{}")])
    work = tempfile.mkdtemp()
    assert run_policies(spark, root, AS_OF, work) == [(1, "done", CUTOFF, 0, 2)]
    assert left(spark, root, work, "recharge_order", "id") == [2, 3, 4]


def test_subquery_and_second_predicate(spark, dataset):
    root = dataset([
        policy(1, qry_where="event_time<{} and match_id not in []", qry_sub="select match_id from ops.match_event where event_code='odds'"),
        policy(2, batch_like=False, batch_where="match_id=9"),
        policy(3, source_table="match_event_archive", qry_where="event_time<{}"),
        policy(4, source_table="gone"), policy(5, is_enable=False), policy(6, del_status=1),
    ])
    work = tempfile.mkdtemp()
    got = run_policies(spark, root, AS_OF, work, by_flags=True)
    assert [(r[0], r[1], r[4]) for r in got] == [
        (1, "done", 3), (2, "done", 3), (3, "done", 2), (4, "missing", 0), (5, "disabled", 0), (6, "unfinished", 0)
    ]
    assert left(spark, root, work) == [4, 5, 7, 8]
    assert run_policies(spark, root, AS_OF, work, by_flags=True) == got  # finished policies are not run again


@pytest.mark.parametrize("archiving", [False, True])
def test_stop_while_partitions_are_replaced(spark, dataset, monkeypatch, archiving):
    kind = dict(is_bak=True, target_table="match_event_archive") if archiving else {}
    root, work = dataset([policy(1, qry_where="event_time<{} and match_id=7", **kind)]), tempfile.mkdtemp()
    with monkeypatch.context() as patch:
        patch.setattr(LiveTable, "_replace", lambda self, change: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            run_policies(spark, root, AS_OF, work)
    assert run_policies(spark, root, AS_OF, work) == [(1, "done", CUTOFF, int(archiving), 2)]
    assert left(spark, root, work) == [3, 4, 5, 6, 7, 8, 9, 9]


ORDER = "tenant string, id long, status int, remark string, creation_time timestamp_ntz"
MICRO = datetime(2025, 11, 5, 12, 0, 0, 123456)


def test_one_microsecond_keeps_a_row(spark, dataset):
    root = dataset([policy(1, is_bak=True, target_table="match_event_archive")])
    events = spark.read.parquet(f"{root}/match_event.parquet").where("event_id = 2")
    archived = spark.read.parquet(f"{root}/match_event_archive.parquet").where("event_id = 2")
    later = "creation_time + make_dt_interval(0, 0, 0, 0.000001)"
    off = tempfile.mkdtemp(prefix="retention-micro-")
    events.write.parquet(f"{off}/match_event.parquet")
    archived.withColumn("creation_time", F.expr(later)).write.parquet(f"{off}/match_event_archive.parquet")
    assert [r.event_id for r in retention.archive_mismatch_report(spark, off, AS_OF).collect()] == [2]
    left_over = retention.archive_expired_events(spark, off, AS_OF, days=30).where("place = 'live'").collect()
    assert [r.event_id for r in left_over] == [2]
    assert retention.archive_mismatch_report(spark, root, AS_OF, days=30).collect() == [(3,)]


def test_orders_are_known_by_tenant_and_id(spark):
    orders = [("a", 1, 1, None, MICRO), ("a", 1, 1, None, MICRO), ("b", 1, 1, "x", MICRO), ("a", 2, 2, "y", MICRO), ("a", 3, 1, "z", MICRO)]
    archived = [("a", 1, 1, None, MICRO, MICRO), ("a", 3, 1, "z ", MICRO, MICRO)]
    live, archive = spark.createDataFrame(orders, ORDER), spark.createDataFrame(archived, ORDER + ", archived_time timestamp_ntz")
    own = policy(1, is_bak=True, source_table="live", target_table="archive", field_name="creation_time", qry_where="status=1 and creation_time<{}")
    work = tempfile.mkdtemp(prefix="retention-orders-")
    run = lambda: sorted(
        (r.place, r.tenant, r.id, r.remark)
        for r in retention.run_archive_policies(spark.createDataFrame([own], POLICY), {"live": live, "archive": archive}, AS_OF, work).collect()
    )
    want = [("archive", "a", 1, None), ("archive", "a", 3, "z "), ("archive", "b", 1, "x"), ("live", "a", 2, "y"), ("live", "a", 3, "z")]
    assert run() == want
    assert run() == want  # a finished policy neither copies nor deletes again
    assert spark.read.parquet(f"{work}/policy-1/not_deleted").collect() == [("a", 3)]


def test_restore_brings_back_what_the_live_table_lacks(spark):
    next_month = datetime(2025, 12, 1)
    live = spark.createDataFrame([("a", 1, 1, None, MICRO), ("a", 2, 1, "kept", MICRO), ("a", 2, 1, "kept", MICRO)], ORDER)
    archived = [("a", 1, 1, None, MICRO), ("a", 2, 1, "other", MICRO), ("b", 2, 1, "new", MICRO), ("a", 9, 1, "later", next_month), ("a", 8, 1, "no time", None)]
    archive = spark.createDataFrame([(*r, MICRO) for r in archived], ORDER + ", archived_time timestamp_ntz")
    both = retention.restore_from_archive(live, archive, datetime(2025, 11, 1), next_month)
    places = lambda df: sorted((r.place, r.tenant, r.id, r.remark) for r in df.collect())
    assert places(both) == [
        ("archive", "a", 2, "other"), ("archive", "a", 8, "no time"), ("archive", "a", 9, "later"),
        ("live", "a", 1, None), ("live", "a", 2, "kept"), ("live", "a", 2, "kept"), ("live", "b", 2, "new"),
    ]
    again = [both.where(f"place = '{place}'").drop("place") for place in ("live", "archive")]
    assert places(retention.restore_from_archive(again[0].drop("archived_time"), again[1], datetime(2025, 11, 1), next_month)) == places(both)


def test_delete_reads_only_archive_days_in_scope(spark):
    rows = spark.range(60).selectExpr("id as event_id", f"id * {DAY} as event_time")
    live = LiveTable.stage(rows, tempfile.mkdtemp() + "/live", "event_day", retention.BY_DAY.of(rows))
    prune = retention.BY_DAY.between("event_time", 5 * DAY, 9 * DAY)
    assert live.read().where(prune).inputFiles() and live.read().where(prune).count() == 5
    plan = live.read().where(prune)._jdf.queryExecution().toString()
    assert "PartitionFilters: [" in plan and "event_day" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_rows_added_by_a_stopped_copy_are_counted(spark, dataset, monkeypatch):
    root, work = dataset([policy(1, is_bak=True, target_table="match_event_archive")]), tempfile.mkdtemp()
    copy = retention.copy_missing
    with monkeypatch.context() as patch:
        patch.setattr(retention, "copy_missing", lambda *given: copy(*given) / 0)
        with pytest.raises(ZeroDivisionError):
            run_policies(spark, root, AS_OF, work)
    assert run_policies(spark, root, AS_OF, work) == [(1, "done", CUTOFF, 4, 6)]


def test_held_rows_are_removed_without_reading_whole_partitions_again(spark):
    # partition 0 lies in scope as a whole, 1 and NULL in part, 2 not at all; one row comes twice, one is not held
    rows = [(0, 1, "a"), (0, 1, "a"), (0, 2, None), (1, 3, "c"), (1, 4, "not held"), (1, 50, "e"), (None, 5, None), (None, 60, "g"), (2, 70, "h")]
    rows += [(0, 8, str(i)) for i in range(100)]
    df = spark.createDataFrame(rows, "p int, id long, v string")
    folder = tempfile.mkdtemp(prefix="held-")
    table = LiveTable.stage(df, f"{folder}/t", "part", F.col("p"))
    seen = spark.sparkContext.accumulator(0)

    def early(id):
        seen.add(1)
        return id < 10

    marks = lambda rows: rows.withColumn("_scope", F.udf(early, "boolean")("id"))
    assert table.remove_held(marks, df.where("v is null or v <> 'not held'").drop("p"), None, f"{folder}/staging") == 105
    assert seen.value <= 2 * len(rows) + 5  # compared, counted, and read once more only where a partition keeps other rows
    assert sorted(r.id for r in table.rows().collect()) == [4, 50, 60, 70]
    assert [r.id for r in LiveTable.not_removed(spark, f"{folder}/staging").collect()] == [4]
