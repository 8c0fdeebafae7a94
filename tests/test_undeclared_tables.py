"""Merges of tables that no specification lists, and what a merge writes."""

from __future__ import annotations

import tempfile
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tenantfold.plans import merge as M
from tenantfold.plans.specs import described, named_columns

T = datetime(2026, 10, 5)
ENTRY = "fid int, source_table string, target_table string, merge_status int, init_type int, sum_type boolean, force_check boolean, " \
        "sum_field string, sum_field_by_key string"


def entry(fid, name, mode, measures=None, keys=None):
    return (fid, f"source.{name}", f"target.{name}", 0, int(mode == "rekey"), mode == "additive", True, measures, keys)


@pytest.fixture(scope="module")
def given(spark):
    members = "tenant string, user_id long, parent_id long, user_account string"
    return {
        "member_user": spark.createDataFrame([("target", 7, 0, "Ann"), ("source", 7, 0, "ann"), ("source", 8, 7, "bob")], members),
        "rename_override": spark.createDataFrame([], "old_user_account string, new_user_account string"),
        "bonus": spark.createDataFrame(
            [("target", 5, 7, None, "Ann", None, "R4-7x"), ("source", 1, 8, 7, "bob", "_7_8_", "R4-8x-8"), ("source", 2, None, 0, "ANN", "7", None)],
            "tenant string, ID long, user_id long, TASK_ID long, member_account string, proxy_link_code string, order_code string"),
        "note": spark.createDataFrame([("source", 9, 8, "hi"), ("source", 3, None, "ho")], "tenant string, id long, user_id long, text string"),
        "visits": spark.createDataFrame(
            [("target", 4, "a", 1), ("target", 2, "a", None), ("target", 3, None, 5), ("source", 1, "a", 10), ("source", 2, "b", 1), ("source", 3, None, 2)],
            "tenant string, id long, page string, n long"),
    }


def test_column_names_decide(spark, given):
    entries = [entry(1, "bonus", "rekey"), entry(2, "note", "copy"), entry(3, "visits", "additive", ",n,", "PAGE"),
               entry(4, "tally", "additive", ",gone,", "page"), entry(5, "missing", "copy")]
    folder = tempfile.mkdtemp(prefix="undeclared-")
    tables = given | {"tally": given["visits"], "merge_manifest": spark.createDataFrame(entries, ENTRY)}
    out = M.merge_dataset(spark, folder, folder, given=tables)
    assert [(o["fid"], o["status"]) for o in out] == [(1, "done"), (2, "done"), (3, "done"), (4, "skipped"), (5, "skipped")]
    rows = lambda name: sorted((tuple(r) for r in M.MergeState(spark, folder).read(name).collect()), key=repr)
    # the offset is (7 + 15000) // 10000 * 10000 = 10000; the account that clashes gets the suffix
    assert rows("bonus") == sorted([
        (5, 7, None, "Ann", None, "R4-7x"), (6, 10008, 10007, "bob", "_10007_10008_", "R4-10008x-10008"), (7, None, 10000, "anna1", "7", None),
    ], key=repr)
    assert rows("note") == [(1, None, "ho"), (2, 8, "hi")]
    assert rows("visits") == sorted([(2, "a", 11), (3, None, 5), (5, "b", 1), (6, None, 2)], key=repr)
    repeated = spark.read.parquet(f"{folder}/reports/visits_duplicate_keys").collect()
    assert [tuple(r) for r in repeated] == [("a", 2)]


def clashing(spark, accounts, tables):
    """Both tenants hold the accounts, and the target ``ken`` with its suffix too."""
    members = [(tenant, i, 0, name) for tenant in ("target", "source") for i, name in enumerate(accounts)] + [("target", 99, 0, "kena1")]
    rows = [("source", i, i, name) for i, name in enumerate(accounts)]
    table = spark.createDataFrame(rows, "tenant string, id long, user_id long, user_account string")
    return {
        "member_user": spark.createDataFrame(members, "tenant string, user_id long, parent_id long, user_account string"),
        "rename_override": spark.createDataFrame([], "old_user_account string, new_user_account string"),
    } | dict.fromkeys(tables, table)


def test_accounts_without_a_new_name_stay_in_other_tables(spark):
    given, folder = clashing(spark, ["ken", "bob"], ["bonus"]), tempfile.mkdtemp(prefix="unresolved-")
    manifest = lambda *names: {"merge_manifest": spark.createDataFrame([entry(i, name, "rekey") for i, name in enumerate(names)], ENTRY)}
    with pytest.raises(M.MergeBlocked):
        M.merge_dataset(spark, folder, f"{folder}/members", given=given | manifest("bonus", "member_user"))
    assert not M.MergeState(spark, f"{folder}/members").done("bonus")
    out = M.merge_dataset(spark, folder, f"{folder}/others", given=given | manifest("bonus"))
    assert [o["status"] for o in out] == ["done"]
    merged = M.MergeState(spark, f"{folder}/others").read("bonus").orderBy("id").collect()
    assert [tuple(r) for r in merged] == [(1, 10000, "ken"), (2, 10001, "boba1")]


def test_a_name_given_twice_is_used_in_other_tables(spark):
    folder = tempfile.mkdtemp(prefix="twice-")
    given = clashing(spark, ["zzzzzzzz", "zzzzzzzzzzzzz"], ["payout", "task"])
    manifest = spark.createDataFrame([entry(1, "payout", "rekey"), entry(2, "task", "copy")], ENTRY)
    out = M.merge_dataset(spark, folder, folder, given=given | {"merge_manifest": manifest})
    assert [o["status"] for o in out] == ["done", "done"]
    accounts = lambda name: [r.user_account for r in M.MergeState(spark, folder).read(name).orderBy("id").collect()]
    assert accounts("payout") == ["zzzzzzzza1", "zzzzzzzza1"]
    assert accounts("task") == ["zzzzzzzz", "zzzzzzzzzzzzz"]


def test_additive_entries_need_their_columns():
    assert named_columns(" ,N, page,", ["page", "n"]) == ("n", "page")
    assert named_columns(",n,gone,", ["n"]) == named_columns(None, ["n"]) == ()
    spec = described("t", ["code", "member_id", "order_code"])
    assert (spec.shift_cols, spec.code_cols, spec.new_ids) == (("member_id",), (), None)  # no user_id is embedded in the code


def test_only_incoming_rows_are_written(spark):
    root, folder = tempfile.mkdtemp(prefix="merge-size-"), tempfile.mkdtemp(prefix="merge-size-state-")
    rows = [("target", i, f"note {i}") for i in range(1000)] + [("source", i, f"new {i}") for i in range(100)]
    spark.createDataFrame(rows, "tenant string, id long, text string").write.parquet(f"{root}/note.parquet")
    spark.createDataFrame([entry(1, "note", "copy")], ENTRY).write.parquet(f"{root}/merge_manifest.parquet")
    out = M.merge_dataset(spark, root, folder)
    state = M.MergeState(spark, folder)
    assert (out[0]["status"], out[0]["target_rows_after"]) == ("done", 1100)
    assert spark.read.parquet(state.table_folder("note")).count() == 100
    merged = state.read("note")
    assert merged.count() == merged.select("id").distinct().count() == 1100
    assert M.merge_dataset(spark, root, folder)[0]["target_rows_after"] == 1100 and state.read("note").count() == 1100


def test_merged_tables_are_read_in_small_parts(spark):
    folder = tempfile.mkdtemp(prefix="row-groups-")
    rows = spark.range(0, 400_000, 1, 1).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text"), F.lit(T).cast("timestamp_ntz").alias("creation_time"))
    state = M.MergeState(spark, folder)
    state.write_table("note", rows, 400_000, {"table": "note"})
    assert state.family("note", lambda: rows).count() == 400_000
    for written in (state.table_folder("note"), state.family_folder("note")):
        [file] = Path(written).rglob("*.parquet")
        data = pq.ParquetFile(file).metadata
        sizes = [data.row_group(i).total_byte_size for i in range(data.num_row_groups)]
        assert sum(sizes) > 25_000_000 and max(sizes) < 10_000_000
