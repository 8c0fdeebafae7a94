"""Stopped runs resume to the same result as uninterrupted ones; streams survive restarts."""

from __future__ import annotations

import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tenantfold.plans import merge as M
from tenantfold.plans import retention
from tenantfold.streaming import jobs
from tests.compare import normalized


MERGED_AT = datetime(2027, 1, 1)


class Stop(RuntimeError):
    pass


def rows_of(df):
    return normalized(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def clean_merge(spark, sf001):
    clean = tempfile.mkdtemp(prefix="merge-clean-")
    return clean, M.merge_dataset(spark, sf001, clean, as_of=MERGED_AT)


# stopped after the members and settlements, and after the first of the monthly order tables
@pytest.mark.parametrize("stop_after", [2, 4])
def test_dataset_merge_resumes_after_a_stop(spark, sf001, clean_merge, stop_after):
    clean, clean_out = clean_merge
    stopped = tempfile.mkdtemp(prefix="merge-stop-")
    done = []

    def stop(info):
        done.append(info["table"])
        if len(done) == stop_after:
            raise Stop()

    with pytest.raises(Stop):
        M.merge_dataset(spark, sf001, stopped, on_table_done=stop, as_of=MERGED_AT)
    stopped_state, clean_state = M.MergeState(spark, stopped), M.MergeState(spark, clean)
    finished = {t: stopped_state.outcome(t) for t in done}
    resumed_out = M.merge_dataset(spark, sf001, stopped)
    key = ("fid", "status", "source_rows", "target_rows_before", "target_rows_after")
    assert [tuple(o[k] for k in key) for o in resumed_out] == [tuple(o[k] for k in key) for o in clean_out]
    for t in done:  # finished tables were left untouched
        assert stopped_state.outcome(t) == finished[t]
    for o in clean_out:
        if o["status"] == "done":
            a = clean_state.read(o["table"])
            b = stopped_state.read(o["table"])
            assert rows_of(a) == rows_of(b), o["table"]


def test_family_months_are_sealed_in_place(spark):
    state = M.MergeState(spark, tempfile.mkdtemp(prefix="merge-family-"))
    rows = spark.createDataFrame([(1, "2026-10-05 00:00:00"), (2, "2026-11-05 00:00:00"), (3, "2026-11-30 23:59:59")],
                                 "id long, t string").withColumn("creation_time", F.to_timestamp("t")).drop("t")
    family = state.family("recharge_order", lambda: rows)
    empty = family.drop(M.FAMILY_PERIOD)
    for month, n in (("202610", 1), ("202611", 2), ("202612", 0)):
        info = state.seal_family_month(f"recharge_order_{month}", empty, n, {"table": f"recharge_order_{month}"})
        assert info["target_rows_after"] == n
        assert state.done(f"recharge_order_{month}")
        assert state.table_folder(f"recharge_order_{month}").endswith(f"{M.FAMILY_PERIOD}={month}")
    assert sorted(r.id for r in state.read("recharge_order_202611").collect()) == [2, 3]
    assert state.read("recharge_order_202612").columns == ["id", "creation_time"]
    with pytest.raises(RuntimeError):
        state.seal_family_month("recharge_order_202610", empty, 5, {"table": "recharge_order_202610"})


def test_archive_resumes_after_stop_between_copy_and_delete(spark, sf001):
    clean = rows_of(retention.archive_expired_events(spark, sf001, retention.AS_OF))
    work = tempfile.mkdtemp(prefix="archive-stop-")

    def stop():
        raise Stop()

    with pytest.raises(Stop):
        retention.archive_expired_events(spark, sf001, retention.AS_OF, work=work, after_copy=stop)
    status = retention.PolicyState(spark, f"{work}/policy").read()
    assert status["copied"] and status["del_status"] == 1
    resumed = retention.archive_expired_events(spark, sf001, retention.AS_OF, work=work)
    assert rows_of(resumed) == clean
    assert retention.PolicyState(spark, f"{work}/policy").read()["del_status"] == 0
    archive = resumed.filter(F.col("place") == "archive")
    assert archive.count() == archive.select("event_id").distinct().count()


def _split_into_files(spark, df, folder, parts):
    """Write ``df`` as ``parts`` separate Parquet files, one batch each (input made for the test)."""
    with_part = df.withColumn("_part", F.abs(F.xxhash64(*df.columns)) % parts)
    for p in range(parts):
        with_part.filter(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(folder)


def test_order_stream_survives_restarts_and_replays(spark, sf001):
    orders = spark.read.parquet(f"{sf001}/recharge_order.parquet")
    work = tempfile.mkdtemp(prefix="stream-orders-")
    source, sink, ckpt = f"{work}/in", f"{work}/sink", f"{work}/ckpt"
    _split_into_files(spark, orders.filter(F.col("creation_time") >= "2026-06-01"), source, 3)
    jobs.ingest_orders_to_periods(spark, source, sink, ckpt, max_files_per_trigger=1)
    # more data arrives, including copies of rows already ingested and late rows of old months
    _split_into_files(spark, orders, source, 4)
    jobs.ingest_orders_to_periods(spark, source, sink, ckpt, max_files_per_trigger=2)
    jobs.ingest_orders_to_periods(spark, source, sink, ckpt)  # a restart with nothing new
    got = jobs.read_period_sink(spark, sink)
    assert got.count() == got.select("tenant", "id").distinct().count()
    expected = orders.dropDuplicates(["tenant", "id"]).withColumn("period", F.date_format("creation_time", "yyyyMM"))
    assert rows_of(got) == rows_of(expected.select(*got.columns))


def test_event_stream_keeps_each_event_once(spark, sf001):
    events = spark.read.parquet(f"{sf001}/match_event.parquet")
    work = tempfile.mkdtemp(prefix="stream-events-")
    source, sink, ckpt = f"{work}/in", f"{work}/sink", f"{work}/ckpt"
    # the feed arrives in order: one file per arrival month, written oldest first
    months = sorted(r[0] for r in events.select(F.date_format("creation_time", "yyyyMM")).distinct().collect())
    for m in months:
        events.filter(F.date_format("creation_time", "yyyyMM") == m).coalesce(1).write.mode("append").parquet(source)
    jobs.dedupe_events(spark, source, sink, ckpt, max_files_per_trigger=1)
    got = spark.read.parquet(sink)
    assert got.count() == events.select("event_id").distinct().count()
    assert rows_of(got) == rows_of(events.dropDuplicates(["event_id"]).select(*got.columns))


def test_dataset_merge_records_status_and_log(spark, sf001):
    folder = tempfile.mkdtemp(prefix="merge-status-")
    outcomes = M.merge_dataset(spark, sf001, folder)
    state = M.MergeState(spark, folder)
    manifest = state.manifest(spark.read.parquet(f"{sf001}/merge_manifest.parquet"))
    assert manifest.filter(F.col("merge_status") != 1).count() == 0
    logged = {r.fid for r in state.merge_log().select("fid").collect()}
    assert logged == {o["fid"] for o in outcomes}


def test_merge_notes_are_completed_after_a_stop(spark, sf001, monkeypatch):
    folder = tempfile.mkdtemp(prefix="merge-notes-")
    with monkeypatch.context() as patch:
        patch.setattr(M.MergeState, "log_once", lambda self, info: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            M.merge_dataset(spark, sf001, folder)
    state, manifest = M.MergeState(spark, folder), spark.read.parquet(f"{sf001}/merge_manifest.parquet")
    done = {o["fid"] for o in M.merge_dataset(spark, sf001, folder) if o["status"] == "done"}
    merged = {r.fid for r in state.manifest(manifest).filter("merge_status = 1").collect()}
    assert done and done <= merged
    assert {r.fid for r in state.merge_log().filter("status = 'done'").collect()} == done
