"""Table upkeep: storage figures, compaction, clustering, snapshots and relocation.

Managed tables are versioned folders: a table root holds version folders and a
``_CURRENT`` pointer. A rewrite goes to a new version, is verified against the
old one (row count and two independent order-free hash sums over all columns,
gathered from the old rows while they are written), and only then is the
pointer moved. Old versions are left in place for the operator to retire;
nothing here deletes data it was pointed at.

A version may keep files of older folders instead of copying them: its marker then
names those folders (``kept``) and which of their files count, by size or by name.
Spark leaves the others out when it lists files, before any is opened.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tenantfold.functions.keys import row_hash
from tenantfold.sources import fs
from tenantfold.sources.store import current_version, publish, read_marker, write_version

TARGET_FILE_BYTES = 128 * 1024 * 1024  # files smaller than this count as waste
MB = 1024 * 1024
TABLES_AT_ONCE = 8


def parts_of(spark: SparkSession, table_root: str) -> list[dict]:
    """The folders that hold a managed table's current version (or a plain Parquet folder), newest first."""
    folder = current_version(spark, table_root)
    return [{"path": folder}, *read_marker(spark, folder).get("kept", [])] if folder else [{"path": table_root}]


def _counts(part: dict, name: Column, size: Column) -> Column:
    """Whether a file of a part belongs to the table."""
    large = size >= part["min_bytes"] if part.get("min_bytes") else F.lit(True)
    return large & ~name.isin(part["without"]) if part.get("without") else large


def _rows_of(spark: SparkSession, parts: list[dict]) -> list[DataFrame]:
    read = [(part, spark.read.parquet(part["path"])) for part in parts]
    return [df.where(_counts(part, F.col("_metadata.file_name"), F.col("_metadata.file_size"))) if len(part) > 1 else df for part, df in read]


def read_current(spark: SparkSession, table_root: str) -> DataFrame:
    """Rows of a managed table (its current version), or of a plain Parquet folder."""
    return reduce(DataFrame.unionByName, _rows_of(spark, parts_of(spark, table_root)))


def create_managed(df: DataFrame, table_root: str, info: dict | None = None) -> str:
    """Write ``df`` as the first version of a managed table; returns the version folder."""
    version = write_version(df, table_root)
    publish(df.sparkSession, table_root, version, dict(info or {}, created=datetime.now(timezone.utc).isoformat()))
    return version


# ------------------------------------------------------------------ fingerprints


def _fingerprint_columns(df: DataFrame) -> list:
    cols = [F.col(c) for c in df.columns]
    return [
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64(*cols).cast("decimal(38,0)")).alias("h1"),
        F.sum(F.hash(*cols).cast("decimal(38,0)")).alias("h2"),
    ]


def _as_fingerprint(row) -> tuple[int, int, int]:
    return int(row["n"]), int(row["h1"] or 0), int(row["h2"] or 0)


def fingerprint(df: DataFrame) -> tuple[int, int, int]:
    """(rows, sum of xxhash64, sum of murmur3) over whole rows: equal multisets give equal fingerprints."""
    return _as_fingerprint(df.agg(*_fingerprint_columns(df)).first())


def observed(df: DataFrame) -> tuple[DataFrame, Observation]:
    """``df`` with its fingerprint gathered by the action that runs it, in that action's own pass.

    Observe the frame the write itself consumes (after any shuffle), so a recomputed
    upstream stage cannot count its rows twice.
    """
    obs = Observation()
    return df.observe(obs, *_fingerprint_columns(df)), obs


# ------------------------------------------------------------------ storage figures


def file_sizes(spark: SparkSession, table_root: str) -> DataFrame:
    """One row per data file of a table's current version: its path and bytes, from listings that open no file."""
    listed = []
    for part in parts_of(spark, table_root):
        files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true").load(part["path"])
        files = files.select(F.col("path").alias("file_path"), F.col("length").alias("file_size"))
        listed.append(files.where(_counts(part, F.substring_index("file_path", "/", -1), F.col("file_size"))))
    return reduce(DataFrame.unionByName, listed)


def storage_figures(spark: SparkSession, table_root: str, target_file_bytes: int = TARGET_FILE_BYTES) -> dict:
    """Rows, files, bytes and waste (bytes held in files under the target size) of one table."""
    small = F.col("file_size") < target_file_bytes
    row = file_sizes(spark, table_root).agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(small).alias("small_files"),
        F.coalesce(F.sum("file_size"), F.lit(0)).alias("size_bytes"),
        F.coalesce(F.sum(F.when(small, F.col("file_size"))), F.lit(0)).alias("waste_bytes"),
    ).first()
    return {"rows": read_current(spark, table_root).count()} | {k: int(row[k]) for k in row.asDict()}


def storage_report(spark: SparkSession, tables: dict[str, str], target_file_bytes: int = TARGET_FILE_BYTES) -> DataFrame:
    """Rows, files, size and waste per table, worst waste first (an empty table reports zeros)."""
    rows = []
    for name, root in tables.items():
        f = storage_figures(spark, root, target_file_bytes)
        ratio = (f["waste_bytes"] / f["size_bytes"]) if f["size_bytes"] else 0.0
        rows.append((name, f["rows"], f["files"], f["size_bytes"], f["waste_bytes"], float(ratio)))
    df = spark.createDataFrame(rows, "table_name string, rows bigint, files bigint, size_bytes bigint, "
                                     "waste_bytes bigint, waste_ratio double")
    return df.orderBy(F.col("waste_bytes").desc(), F.col("table_name"))


# ------------------------------------------------------------------ rewrites


@dataclass(frozen=True)
class Rewrite:
    rewritten: bool
    before: dict
    after: dict
    version: str | None


def _files_for(size_bytes: int, target_file_bytes: int) -> int:
    return max(1, -(-size_bytes // target_file_bytes))


def _verified_swap(spark: SparkSession, table_root: str, new_rows: DataFrame, info: dict) -> str:
    """Write ``new_rows`` (the old version's rows, laid out anew) and publish it if the files hold exactly them.

    The rows read from the old version are fingerprinted while they are written, so
    the old version is read once.
    """
    rows, seen = observed(new_rows)
    version = write_version(rows, table_root)
    if fingerprint(spark.read.parquet(version)) != _as_fingerprint(seen.get):
        raise RuntimeError(f"{table_root}: rewritten copy differs from the original; not swapped")
    publish(spark, table_root, version, info)
    return version


def compact_table(spark: SparkSession, table_root: str, min_waste_mb: float = 10.0,
                  target_file_bytes: int = TARGET_FILE_BYTES) -> Rewrite:
    """Rewrite the undersized files of a managed table into fewer, larger ones when they hold more than the threshold.

    Files of full size are kept as they are, and nothing is done if packing would save no file. Sizes before and after are logged in the new version's marker; the swap happens
    only after the new copy is verified.
    """
    before = storage_figures(spark, table_root, target_file_bytes)
    log = {"checked": datetime.now(timezone.utc).isoformat(), "before": before, "min_waste_mb": min_waste_mb}
    n = _files_for(before["waste_bytes"], target_file_bytes)
    if before["waste_bytes"] <= min_waste_mb * MB or before["small_files"] <= n:
        fs.write_text(spark, f"{table_root}/_COMPACTION_LOG.json", json.dumps(dict(log, rewritten=False)))
        return Rewrite(False, before, before, None)
    parts = parts_of(spark, table_root)
    small = [df.where(F.col("_metadata.file_size") < target_file_bytes) for df in _rows_of(spark, parts)]
    # the scan already packs small files into bounded splits; coalescing them into n tasks
    # writes files near the target size without shuffling the table
    kept = [part | {"min_bytes": target_file_bytes} for part in parts]
    version = _verified_swap(spark, table_root, reduce(DataFrame.unionByName, small).coalesce(n), dict(log, action="compact", kept=kept))
    after = storage_figures(spark, table_root, target_file_bytes)
    fs.write_text(spark, f"{table_root}/_COMPACTION_LOG.json", json.dumps(dict(log, rewritten=True, after=after)))
    return Rewrite(True, before, after, version)


def delete_rows(spark: SparkSession, old_root: str, table_root: str, in_scope: Column) -> int:
    """Make ``table_root`` the table at ``old_root`` without the rows in scope; returns how many these are.

    Only files that hold such rows are written again. All others stay where they are and belong to both tables.
    A row for which ``in_scope`` is NULL stays.
    """
    parts, scope = parts_of(spark, old_root), F.coalesce(in_scope, F.lit(False))
    name, kept, left, deleted = F.col("_metadata.file_name"), [], [], 0
    for part, rows in zip(parts, _rows_of(spark, parts)):
        hit = {r.name: r.n for r in rows.where(scope).groupBy(name.alias("name")).agg(F.count(F.lit(1)).alias("n")).collect()}  # one row per file
        kept.append(part | {"without": sorted({*part.get("without", []), *hit})})
        left.append(rows.where(name.isin(list(hit))).where(~scope) if hit else rows.limit(0))
        deleted += sum(hit.values())
    version = write_version(reduce(DataFrame.unionByName, left), table_root)
    publish(spark, table_root, version, {"action": "delete", "deleted_rows": deleted, "kept": kept})
    return deleted


def cluster_table(spark: SparkSession, table_root: str, cols: list[str],
                  target_file_bytes: int = TARGET_FILE_BYTES) -> Rewrite:
    """Lay a managed table out by an ordered column list (range-partitioned, sorted files).

    Parquet min/max statistics then skip files for lookups on a prefix of ``cols``.
    Does nothing if the current version is already clustered by the same list.
    """
    version = current_version(spark, table_root)
    if version is not None and read_marker(spark, version).get("clustered_by") == list(cols):
        figures = storage_figures(spark, table_root, target_file_bytes)
        return Rewrite(False, figures, figures, version)
    before = storage_figures(spark, table_root, target_file_bytes)
    old = read_current(spark, table_root)
    n = _files_for(before["size_bytes"], target_file_bytes)
    # the row hash splits a value shared by many rows over several files; each file stays sorted by ``cols``
    laid_out = (old.withColumn("_spread", row_hash(old)).repartitionByRange(n, *cols, "_spread")
                .sortWithinPartitions(*cols).drop("_spread"))
    new_version = _verified_swap(spark, table_root, laid_out, {"clustered_by": list(cols), "before": before})
    return Rewrite(True, before, storage_figures(spark, table_root, target_file_bytes), new_version)


# ------------------------------------------------------------------ snapshots and relocation


def export_snapshot(spark: SparkSession, tables: dict[str, DataFrame], out_root: str, as_of: datetime,
                    max_rows_per_file: int = 200_000, fmt: str = "parquet", at_once: int = TABLES_AT_ONCE) -> DataFrame:
    """Export every table to ``out_root/YYYYMMDD_HHMMSS/<table>`` in files of bounded rows.

    Rows written are counted during the write itself; the export is then read back
    and counted. A snapshot folder that already exists is refused. Up to ``at_once``
    tables are exported side by side, each in a scheduler pool of its own.
    """
    folder = f"{out_root.rstrip('/')}/{as_of:%Y%m%d_%H%M%S}"
    if fs.exists(spark, folder):
        raise FileExistsError(f"snapshot {folder} already exists")

    def export(name: str) -> tuple[str, int, int]:
        spark.sparkContext.setLocalProperty("spark.scheduler.pool", f"export-{name}")
        obs = Observation(f"export_{name}")
        observed = tables[name].observe(obs, F.count(F.lit(1)).alias("rows"))
        (observed.write.mode("errorifexists").option("maxRecordsPerFile", max_rows_per_file)
         .format(fmt).option("header", "true").save(f"{folder}/{name}"))
        reader = spark.read.format(fmt)
        if fmt == "csv":
            reader = reader.option("header", "true")
        return name, int(obs.get["rows"]), int(reader.load(f"{folder}/{name}").count())

    with ThreadPoolExecutor(max_workers=at_once) as pool:
        rows = list(pool.map(export, tables))
    return spark.createDataFrame(rows, "table_name string, rows bigint, rows_read_back bigint")


def relocate_tables(spark: SparkSession, tables: dict[str, str], new_root: str) -> DataFrame:
    """Copy every table to a new namespace, verify each copy, then record the old one as retired.

    Verification compares row counts and order-free hash sums of whole rows; the old
    table's are gathered while it is copied, so it is read once. A verified copy is
    marked complete, and a rerun after a stop reuses it instead of copying again.
    The retirement record lives in the new namespace, so the old store may be read-only.
    """
    fs.mkdirs(spark, new_root)
    rows, retired = [], {}
    for name, old_path in tables.items():
        table_root = f"{new_root.rstrip('/')}/{name}"
        copy = current_version(spark, table_root)
        if copy:
            done = read_marker(spark, copy)
            retired[name] = done["retired"]
            rows.append((name, int(done["rows"]), True))
            continue
        copied, seen = observed(spark.read.parquet(old_path))
        new_path = write_version(copied, table_root)  # a folder of its own, so a half-made copy is never in the way
        a, b = _as_fingerprint(seen.get), fingerprint(spark.read.parquet(new_path))
        verified = a == b
        if verified:
            retired[name] = {"old": old_path, "new": new_path, "retired": datetime.now(timezone.utc).isoformat()}
            publish(spark, table_root, new_path, {"rows": a[0], "retired": retired[name]})
        rows.append((name, a[0], verified))
    fs.write_text(spark, f"{new_root.rstrip('/')}/_RELOCATED.json", json.dumps(retired, sort_keys=True))
    return spark.createDataFrame(rows, "table_name string, rows bigint, verified boolean")
