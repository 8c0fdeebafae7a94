"""Writing tables with completion markers so that a rerun can tell finished work from unfinished.

A table folder counts as finished only when its ``_COMPLETE`` marker exists. The
marker is written after Spark's own commit and after the caller's check of the
written rows, so a crash at any point leaves either no marker (the write is
redone into a fresh folder) or a verified table.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tenantfold.sources import fs

MARKER = "_COMPLETE"


def is_complete(spark: SparkSession, folder: str) -> bool:
    return fs.exists(spark, f"{folder}/{MARKER}")


def read_marker(spark: SparkSession, folder: str) -> dict:
    return json.loads(fs.read_text(spark, f"{folder}/{MARKER}"))


def mark_complete(spark: SparkSession, folder: str, info: dict) -> None:
    fs.write_text(spark, f"{folder}/{MARKER}", json.dumps(info, sort_keys=True, default=str))


def current_version(spark: SparkSession, table_root: str) -> str | None:
    """The finished version folder a table root points to, or None."""
    pointer = f"{table_root}/_CURRENT"
    if not fs.exists(spark, pointer):
        return None
    return f"{table_root}/{fs.read_text(spark, pointer).strip()}"


def write_version(df: DataFrame, table_root: str, partition_by: list[str] | None = None,
                  max_records_per_file: int | None = None) -> str:
    """Write ``df`` to a fresh version folder under ``table_root``; returns that folder."""
    folder = f"{table_root}/v-{uuid.uuid4().hex[:12]}"
    writer = df.write.mode("errorifexists")
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", max_records_per_file)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)
    return folder


def publish(spark: SparkSession, table_root: str, version_folder: str, info: dict) -> None:
    """Mark a verified version complete, then point the table at it."""
    mark_complete(spark, version_folder, info)
    fs.write_text(spark, f"{table_root}/_CURRENT", version_folder.rsplit("/", 1)[1])


def append_by_name(spark: SparkSession, target_path: str, rows: DataFrame, defaults: dict | None = None) -> int:
    """Append ``rows`` to the table at ``target_path``, matching columns by name.

    Column order may differ; target columns missing from ``rows`` take their value in
    ``defaults`` (NULL if none). A source column the target lacks is refused. Returns
    the number of rows appended.
    """
    target_schema = spark.read.parquet(target_path).schema
    extra = [c for c in rows.columns if c not in target_schema.names]
    if extra:
        raise ValueError(f"columns not in the target: {', '.join(extra)}")
    defaults = defaults or {}
    aligned = rows.select(*[
        (F.col(f.name) if f.name in rows.columns else F.lit(defaults.get(f.name))).cast(f.dataType).alias(f.name)
        for f in target_schema.fields
    ])
    counted = Observation()
    aligned.observe(counted, F.count(F.lit(1)).alias("n")).write.mode("append").parquet(target_path)
    return int(counted.get["n"])
