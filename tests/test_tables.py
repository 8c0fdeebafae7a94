"""Column changes, generic merges, appends and table layout jobs on small tables the tests build."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tenantfold.operators import schema
from tenantfold.plans import merge as M
from tenantfold.plans.specs import TableSpec
from tenantfold.sources import layout, store


def test_add_or_modify_column(spark):
    df = spark.createDataFrame([(1, 5, "x")], "id long, status tinyint, remark string")
    added = schema.add_or_modify_column(df, "risk_flag", "tinyint", default=0, comment="flag", after="status")
    assert added.columns == ["id", "status", "risk_flag", "remark"]
    assert added.schema["risk_flag"].metadata == {"comment": "flag"}
    assert added.first().risk_flag == 0
    retyped = schema.add_or_modify_column(df, "status", "int")
    assert retyped.columns == df.columns and retyped.schema["status"].dataType.simpleString() == "int"
    moved = schema.add_or_modify_column(df, "id", "long", after="remark")
    assert moved.columns == ["status", "remark", "id"]
    assert schema.drop_column(df, "remark").columns == ["id", "status"]
    assert schema.drop_column(df, "absent").columns == df.columns


def test_narrowing_a_column_refuses_values_that_do_not_fit(spark):
    df = spark.createDataFrame([(300,)], "v int")
    with pytest.raises(Exception):
        schema.add_or_modify_column(df, "v", "tinyint").collect()


def test_compare_columns(spark):
    src = spark.createDataFrame([], "a int, b string").schema
    tgt = spark.createDataFrame([], "a long, c string").schema
    rows = {r.column_name: (r.in_source, r.in_target, r.same_type) for r in schema.compare_columns(spark, src, tgt).collect()}
    assert rows == {"a": (True, True, False), "b": (True, False, None), "c": (False, True, None)}
    assert not schema.columns_fit(src, tgt, strict=False)


def both_tenants(spark, rows, ddl):
    return spark.createDataFrame(rows, "tenant string, " + ddl)


def test_copy_and_rekey_then_add(spark):
    ddl = "id long, user_id long, k string, n long, creation_time timestamp_ntz"
    t = dt.datetime(2026, 10, 5)
    df = both_tenants(spark, [("target", 1, 5, "a", 1, t), ("target", 2, 6, "a", 2, t), ("source", 1, 5, "a", 10, t),
                              ("source", 2, 7, "b", 4, t)], ddl)
    copied = M.fold_table(df, TableSpec("t", "id"), M.MODE_COPY)
    assert copied.count() == 4 and "tenant" not in copied.columns
    spec = TableSpec("t", "id", shift_cols=("user_id",), sum_keys=("k",), sum_cols=("n",), new_ids="above")
    added = {(r.k, r.n, r.user_id, r.id) for r in M.fold_table(df, spec, M.MODE_ADDITIVE, offset=100).collect()}
    # target repeats of 'a' collapse into id 1 (1 + 2), the source's 10 is added; 'b' is new, re-keyed and renumbered
    assert added == {("a", 13, 5, 1), ("b", 4, 107, 3)}


def test_append_by_name(spark):
    folder = tempfile.mkdtemp(prefix="append-")
    spark.createDataFrame([(1, "a", None)], "id long, v string, note string").write.parquet(f"{folder}/t")
    n = store.append_by_name(spark, f"{folder}/t", spark.createDataFrame([("b", 2)], "v string, id long"),
                             defaults={"note": "merged"})
    assert n == 1
    assert sorted(tuple(r) for r in spark.read.parquet(f"{folder}/t").collect()) == [(1, "a", None), (2, "b", "merged")]
    with pytest.raises(ValueError):
        store.append_by_name(spark, f"{folder}/t", spark.createDataFrame([(3, 1)], "id long, extra int"))


def test_compaction_and_clustering(spark):
    folder = tempfile.mkdtemp(prefix="layout-")
    rows = spark.range(0, 2000).select(F.col("id"), (F.col("id") % 7).alias("g"), (F.col("id") * 3 % 11).alias("h"))
    root = f"{folder}/t"
    layout.create_managed(rows.repartition(20), root)
    fingerprint = layout.fingerprint(rows)
    before = layout.storage_figures(spark, root)
    assert before["files"] == 20
    kept = layout.compact_table(spark, root, min_waste_mb=10)
    assert not kept.rewritten
    done = layout.compact_table(spark, root, min_waste_mb=0)
    assert done.rewritten and done.after["files"] == 1
    assert layout.fingerprint(layout.read_current(spark, root)) == fingerprint
    first = layout.cluster_table(spark, root, ["g", "h"], target_file_bytes=4096)
    second = layout.cluster_table(spark, root, ["g", "h"], target_file_bytes=4096)
    assert first.rewritten and not second.rewritten
    files = layout.file_sizes(spark, root).collect()
    ranges = sorted(
        (r.lo, r.hi) for r in layout.read_current(spark, root)
        .groupBy(F.col("_metadata.file_path")).agg(F.min(F.struct("g", "h")).alias("lo"), F.max(F.struct("g", "h")).alias("hi"))
        .collect())
    assert len(files) > 1 and all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))
    assert layout.fingerprint(layout.read_current(spark, root)) == fingerprint


def test_compaction_writes_the_target_file_count(spark):
    folder = tempfile.mkdtemp(prefix="compact-")
    rows = spark.range(0, 3000).select(F.col("id"), (F.col("id") % 13).alias("g"))
    root = f"{folder}/t"
    layout.create_managed(rows.repartition(30), root)
    size = layout.storage_figures(spark, root)["size_bytes"]
    done = layout.compact_table(spark, root, min_waste_mb=0, target_file_bytes=size // 3 + 1)
    assert done.rewritten and done.after["files"] == 3
    assert layout.fingerprint(layout.read_current(spark, root)) == layout.fingerprint(rows)


def test_compaction_leaves_full_files_alone(spark):
    root = tempfile.mkdtemp(prefix="compact-mixed-") + "/t"
    large, small = spark.range(0, 50_000).coalesce(1), spark.range(50_000, 50_100).repartition(9)
    layout.create_managed(large.unionByName(small), root)
    names = lambda: {r.file_path.rsplit("/", 1)[1]: r.file_size for r in layout.file_sizes(spark, root).collect()}
    before = names()
    full = max(before, key=before.get)
    done = layout.compact_table(spark, root, min_waste_mb=0, target_file_bytes=50_000)
    after = names()
    assert done.rewritten and len(after) == 2 and after[full] == before[full]
    assert spark.read.parquet(done.version).count() == 100  # only these were written
    assert layout.fingerprint(layout.read_current(spark, root)) == layout.fingerprint(spark.range(0, 50_100))
    assert not layout.compact_table(spark, root, min_waste_mb=0, target_file_bytes=50_000).rewritten
    assert layout.storage_figures(spark, root)["rows"] == 50_100


def test_delete_rewrites_only_files_with_rows_in_scope(spark):
    folder = tempfile.mkdtemp(prefix="delete-files-")
    for i in range(4):
        rows = spark.range(100 * i, 100 * i + 100).withColumn("v", F.when(F.col("id") % 10 > 0, F.col("id")))
        rows.coalesce(1).write.mode("append").parquet(f"{folder}/old")
    old = {f: os.stat(f"{folder}/old/{f}").st_mtime_ns for f in os.listdir(f"{folder}/old")}
    assert layout.delete_rows(spark, f"{folder}/old", f"{folder}/new", F.col("v") < 150) == 135
    left = layout.read_current(spark, f"{folder}/new")
    assert sorted(r.id for r in left.collect()) == [i for i in range(400) if i >= 150 or i % 10 == 0]
    written = spark.read.parquet(layout.parts_of(spark, f"{folder}/new")[0]["path"])
    assert written.agg(F.max("id")).first()[0] == 199  # the files of 200 and above are used as they are
    assert {f: os.stat(f"{folder}/old/{f}").st_mtime_ns for f in os.listdir(f"{folder}/old")} == old
    # a second delete builds on the first, and one that hits nothing changes nothing
    assert layout.delete_rows(spark, f"{folder}/new", f"{folder}/newer", F.col("id") >= 390) == 10
    assert layout.delete_rows(spark, f"{folder}/newer", f"{folder}/newest", F.col("id") < 0) == 0
    assert layout.read_current(spark, f"{folder}/newest").count() == left.count() - 10


def test_export_refuses_an_existing_snapshot(spark):
    folder = tempfile.mkdtemp(prefix="export-")
    tables = {"t": spark.range(0, 250)}
    when = dt.datetime(2027, 1, 1, 3, 0)
    out = layout.export_snapshot(spark, tables, folder, when, max_rows_per_file=100).first()
    assert (out.rows, out.rows_read_back) == (250, 250)
    files = [f for f in os.listdir(f"{folder}/20270101_030000/t") if f.endswith(".parquet")]
    assert all(spark.read.parquet(f"{folder}/20270101_030000/t/{f}").count() <= 100 for f in files)
    with pytest.raises(FileExistsError):
        layout.export_snapshot(spark, tables, folder, when)


def test_relocation_verifies_each_copy(spark):
    folder = tempfile.mkdtemp(prefix="relocate-")
    spark.range(0, 50).write.parquet(f"{folder}/old/a")
    out = layout.relocate_tables(spark, {"a": f"{folder}/old/a"}, f"{folder}/new").first()
    assert out.verified and out.rows == 50
    assert os.path.exists(f"{folder}/new/_RELOCATED.json") and os.path.exists(f"{folder}/old/a")


def test_relocation_rerun_reuses_verified_copies(spark):
    folder = tempfile.mkdtemp(prefix="relocate-again-")
    spark.range(0, 40).write.parquet(f"{folder}/old/a")
    spark.createDataFrame([(1, None), (1, None), (2, "x")], "k int, v string").write.parquet(f"{folder}/old/b")
    tables = {"a": f"{folder}/old/a", "b": f"{folder}/old/b"}
    # a first run that stopped after copying "a" and while copying "b"
    layout.relocate_tables(spark, {"a": tables["a"]}, f"{folder}/new")
    spark.read.parquet(tables["b"]).limit(1).write.parquet(f"{folder}/new/b/v-half")
    out = {r.table_name: (r.rows, r.verified) for r in layout.relocate_tables(spark, tables, f"{folder}/new").collect()}
    assert out == {"a": (40, True), "b": (3, True)}
    assert layout.fingerprint(layout.read_current(spark, f"{folder}/new/b")) == layout.fingerprint(spark.read.parquet(tables["b"]))
    with open(f"{folder}/new/_RELOCATED.json") as f:
        assert sorted(json.load(f)) == ["a", "b"]
