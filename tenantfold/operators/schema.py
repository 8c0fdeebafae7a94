"""Column changes and schema comparison, applied as projections over whole tables."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType


def _dtype(dtype: str | DataType) -> DataType:
    return DataType.fromDDL(dtype) if isinstance(dtype, str) else dtype


def add_or_modify_column(df: DataFrame, name: str, dtype: str | DataType, default=None,
                         comment: str | None = None, after: str | None = None) -> DataFrame:
    """Add and backfill a missing column, or retype an existing one (a value that does not fit raises).

    A new column goes last unless ``after`` names a column; an existing one stays put
    unless ``after`` is given.
    """
    dt = _dtype(dtype)
    meta = {"comment": comment} if comment else {}
    if name in df.columns:
        value = F.col(name).cast(dt)
    else:
        value = F.lit(default).cast(dt)
    value = value.alias(name, metadata=meta) if meta else value.alias(name)
    others = [c for c in df.columns if c != name]
    if after is not None:
        if after not in others:
            raise ValueError(f"column {after!r} not found")
        pos = others.index(after) + 1
    elif name in df.columns:
        pos = df.columns.index(name)
    else:
        pos = len(others)
    cols = [F.col(c) for c in others]
    cols.insert(pos, value)
    return df.select(*cols)


def drop_column(df: DataFrame, name: str) -> DataFrame:
    """Remove a column if present."""
    return df.drop(name) if name in df.columns else df


def compare_columns(spark: SparkSession, source: StructType | None, target: StructType | None) -> DataFrame:
    """One row per column of either side: ``column_name``, ``in_source``, ``in_target``, ``same_type``."""
    src = {f.name: f.dataType for f in (source.fields if source else [])}
    tgt = {f.name: f.dataType for f in (target.fields if target else [])}
    names = list(src) + [n for n in tgt if n not in src]
    rows = [
        (n, n in src, n in tgt, (src[n] == tgt[n]) if (n in src and n in tgt) else None)
        for n in names
    ]
    return spark.createDataFrame(rows, "column_name string, in_source boolean, in_target boolean, same_type boolean")


def columns_fit(source: StructType, target: StructType, strict: bool) -> bool:
    """Whether every source column exists in the target and, if ``strict``, has the same type."""
    tgt = {f.name: f.dataType for f in target.fields}
    return all(f.name in tgt and (not strict or tgt[f.name] == f.dataType) for f in source.fields)


def align_columns(df: DataFrame, rules: list[dict]) -> DataFrame:
    """Apply column rules (``name``, ``dtype``, optional ``default``/``after``/``comment``) in order."""
    out = df
    for rule in rules:
        out = add_or_modify_column(out, rule["name"], rule["dtype"], rule.get("default"),
                                   rule.get("comment"), rule.get("after"))
    return out


_BOUNDS = {"tinyint": 7, "smallint": 15, "int": 31, "bigint": 63}


def fits(value: Column, dtype: str) -> Column:
    """Whether a type can hold a value unchanged; NULL and the empty string always fit."""
    if match := re.fullmatch(r"(?:var)?char\((\d+)\)", dtype):
        return F.char_length(value.cast("string")) <= int(match[1])  # characters, not bytes; blanks at the end count
    if dtype in _BOUNDS:
        wide, limit = value.cast("decimal(38,10)"), F.lit(1 << _BOUNDS[dtype]).cast("decimal(38,0)")
        return (wide >= -limit) & (wide < limit) & (wide == F.floor(wide))
    exact = value.cast("decimal(38,10)")
    return exact.try_cast(dtype).isNotNull() & (exact.try_cast(dtype).cast("decimal(38,10)") == exact)


def unfit_values(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """One row per column of ``types``: how many values it has, and how many the type cannot hold unchanged."""
    counts = df.agg(*(
        F.struct(
            F.lit(name).alias("column_name"), F.lit(dtype).alias("target_type"), F.count(name).alias("filled"),
            F.count_if(F.col(name).isNotNull() & ~F.coalesce(fits(F.col(name), dtype), F.lit(False))).alias("unfit"),
        ).alias(name)
        for name, dtype in types.items()
    ))
    return counts.select(F.inline(F.array(*types)))
