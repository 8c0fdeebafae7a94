"""Period (monthly) tables: scanning the recent months and writing rows into month partitions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantfold.catalog import ntz
from tenantfold.sources import fs
from tenantfold.sources.live import by_partition

PERIOD_COL = "period"  # yyyyMM of the period timestamp


def recent_periods(as_of: date, months: int = 3) -> list[str]:
    """The last ``months`` calendar months up to and including ``as_of``'s, as yyyyMM, oldest first."""
    y, m = as_of.year, as_of.month
    out = []
    for _ in range(months):
        out.append(f"{y:04d}{m:02d}")
        y, m = (y, m - 1) if m > 1 else (y - 1, 12)
    return out[::-1]


def _month_start(period: str) -> str:
    return f"{period[:4]}-{period[4:]}-01 00:00:00"


def _next_month_start(period: str) -> str:
    y, m = int(period[:4]), int(period[4:])
    y, m = (y, m + 1) if m < 12 else (y + 1, 1)
    return f"{y:04d}-{m:02d}-01 00:00:00"


def scan_periods(df: DataFrame, time_col: str, periods: list[str]) -> DataFrame:
    """Rows whose ``time_col`` falls in the given contiguous months, with a ``period`` column.

    A partitioned table is pruned on its ``period`` partition; otherwise the month
    range becomes a plain range predicate that Parquet row-group statistics can skip on.
    """
    if PERIOD_COL in df.columns:
        return df.filter(F.col(PERIOD_COL).isin(periods))
    lo, hi = _month_start(min(periods)), _next_month_start(max(periods))
    scoped = df.filter((F.col(time_col) >= ntz(lo)) & (F.col(time_col) < ntz(hi)))
    return scoped.withColumn(PERIOD_COL, F.date_format(time_col, "yyyyMM"))


def existing_periods(spark: SparkSession, path: str) -> dict[str, int]:
    """Period partitions of a table folder and the bytes of data they hold."""
    out = {}
    for name, is_dir, _ in fs.list_dir(spark, path):
        if is_dir and name.startswith(f"{PERIOD_COL}="):
            size = sum(length for n, d, length in fs.list_dir(spark, f"{path}/{name}") if not d and not n.startswith(("_", ".")))
            out[name.split("=", 1)[1]] = size
    return out


def write_period_partitions(df: DataFrame, path: str, time_col: str) -> list[str]:
    """Append rows into month partitions of ``path``; returns the periods written.

    Refuses to write into a period that already holds data, and refuses a schema
    that differs from the existing table's.
    """
    spark = df.sparkSession
    rows = df.withColumn(PERIOD_COL, F.date_format(time_col, "yyyyMM"))
    existing = existing_periods(spark, path)
    if existing:
        current = spark.read.parquet(path)
        want = {f.name: f.dataType for f in rows.schema.fields if f.name != PERIOD_COL}
        have = {f.name: f.dataType for f in current.schema.fields if f.name != PERIOD_COL}
        if want != have:
            raise ValueError(f"schema of the rows does not match the table at {path}")
    incoming = [r[0] for r in rows.select(PERIOD_COL).distinct().collect()]
    clash = sorted(p for p in incoming if existing.get(p, 0) > 0)
    if clash:
        raise FileExistsError(f"periods already hold data and are not replaced: {', '.join(clash)}")
    by_partition(rows, PERIOD_COL).write.mode("append").partitionBy(PERIOD_COL).parquet(path)
    return sorted(incoming)


def load_new_days(df: DataFrame, path: str, day: Column, refused_path: str) -> None:
    """Append rows into day partitions within months (``month=yyyyMM/day=...``), but only into days without any.

    Rows of days that hold data already go to ``refused_path`` instead, so nothing is
    lost or replaced. Rows without a day form one more. The schema must be the table's.
    """
    spark = df.sparkSession
    rows = df.withColumn("day", day).withColumn("month", F.date_format("day", "yyyyMM"))
    refused = rows.limit(0)
    if fs.exists(spark, path):
        stored = read_days(spark, path)
        if dict(stored.dtypes) != dict(rows.dtypes):
            raise ValueError(f"schema of the rows does not match the table at {path}")
        held = stored.select(F.col("day").alias("_held")).distinct()
        on_held_day = F.col("day").eqNullSafe(F.col("_held"))
        refused, rows = rows.join(held, on_held_day, "left_semi"), rows.join(held, on_held_day, "left_anti")
    refused.write.mode("errorifexists").parquet(refused_path)
    by_partition(rows, "day").write.mode("append").partitionBy("month", "day").parquet(path)


def read_days(spark: SparkSession, path: str) -> DataFrame:
    """A table of day partitions, with the month as text."""
    return spark.read.parquet(path).withColumns({"month": F.col("month").cast("string"), "day": F.col("day").cast("date")})
