"""Merge offsets and key shifting (all one-pass aggregates or projections)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantfold.functions.keys import DEFAULT_STEP, offset_from_max, shift_key
from tenantfold.functions.lists import shift_path_ids


def key_offset(target: DataFrame, key: str = "user_id", step: int = DEFAULT_STEP) -> DataFrame:
    """One row: the largest target key and the offset for shifting the other tenant above it."""
    return target.agg(F.max(F.col(key)).cast("long").alias(f"max_{key}")).select(
        F.col(f"max_{key}"), offset_from_max(F.col(f"max_{key}"), step).alias("key_offset")
    )


def offset_value(target: DataFrame, key: str = "user_id", step: int = DEFAULT_STEP) -> int:
    """The offset as a Python int (a single aggregate reaches the driver)."""
    return int(key_offset(target, key, step).first()["key_offset"])


def shift_keys(df: DataFrame, cols: list[str], offset: int | Column, keep: tuple = ()) -> DataFrame:
    """Add ``offset`` to every listed key column; NULL stays NULL and 0 becomes the offset.

    Values listed in ``keep`` (such as a 0 that marks a root) are left as they are.
    """
    def shifted(c: str) -> Column:
        moved = shift_key(c, offset)
        return F.when(F.col(c).isin(list(keep)), F.col(c).cast("long")).otherwise(moved) if keep else moved

    return df.withColumns({c: shifted(c) for c in cols})


def stamp_origin(df: DataFrame, col: str, value: str, where: Column | None = None) -> DataFrame:
    """Overwrite ``col`` with a constant marking where the rows came from (only where ``where`` holds)."""
    stamped = F.lit(value).cast(df.schema[col].dataType)
    return df.withColumn(col, stamped if where is None else F.when(where, stamped).otherwise(F.col(col)))


def shift_paths(df: DataFrame, cols: list[str], offset: int | Column, delim: str = "_") -> DataFrame:
    """Add ``offset`` to every ID of each listed path column."""
    return df.withColumns({c: shift_path_ids(c, offset, delim) for c in cols})


def next_key_floor(
    merged_keys: list[DataFrame],
    source_keys: list[DataFrame],
    source_next: int | None = None,
    step: int = DEFAULT_STEP,
) -> DataFrame:
    """The next key that is safe to issue after a merge.

    Parquet has no auto-increment counter, so each side's counter is taken as its
    largest key or foreign key plus one. The result is the merged counter plus the
    distance from the source counter down to the largest live source key, plus one
    step, rounded to the step: keys of deleted source members stay unused, so new
    members cannot inherit the orphan rows those members left behind.

    ``merged_keys`` and ``source_keys`` are one-column frames of key values.
    """

    def tagged(frames: list[DataFrame], side: str) -> list[DataFrame]:
        return [f.select(F.lit(side).alias("side"), F.col(f.columns[0]).cast("long").alias("k")) for f in frames]

    parts = tagged(merged_keys, "merged") + tagged(source_keys, "source")
    keys = parts[0]
    for p in parts[1:]:
        keys = keys.unionByName(p)
    maxima = keys.agg(
        F.max(F.when(F.col("side") == "merged", F.col("k"))).alias("merged_max"),
        F.max(F.when(F.col("side") == "source", F.col("k"))).alias("source_max"),
    )
    src_next = F.lit(source_next).cast("long") if source_next is not None else F.col("source_max") + 1
    gap = src_next - F.col("source_max") + F.lit(step)
    rounded_gap = F.round(gap / F.lit(step)).cast("long") * F.lit(step)
    return maxima.select(
        (F.col("merged_max") + 1).alias("merged_counter"),
        F.col("source_max"),
        src_next.alias("source_counter"),
        (F.col("merged_max") + 1 + rounded_gap).alias("next_key"),
    )
