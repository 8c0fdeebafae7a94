"""Reading the dataset folder: one Parquet table per name, two tenants side by side."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TARGET = "target"  # the surviving deployment
SOURCE = "source"  # the incoming deployment, staged beside it

TABLES = (
    "member_user",
    "member_level",
    "recharge_order",
    "download_report",
    "commission_settlement",
    "match_event",
    "match_event_archive",
    "ticket_raw",
    "merge_manifest",
    "move_policy",
    "rename_override",
    "discount_activity",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a dataset folder."""
    return spark.read.parquet(table_path(root, name))


def tenant_rows(df: DataFrame, tenant: str, drop: bool = True) -> DataFrame:
    """Rows of one tenant; the tenant column is dropped unless ``drop`` is false."""
    rows = df.filter(F.col("tenant") == F.lit(tenant))
    return rows.drop("tenant") if drop else rows


def lower_key(col: str | Column) -> Column:
    """Case-insensitive comparison key for names (no accent folding)."""
    return F.lower(F.col(col) if isinstance(col, str) else col)


def ntz(value) -> Column:
    """A zone-free timestamp literal from a ``datetime`` or ISO string (no session time zone involved)."""
    text = value if isinstance(value, str) else value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(text).cast("timestamp_ntz")
