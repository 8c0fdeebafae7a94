"""Predicate-scoped bulk changes: scope, update, delete, insert-ignore and a dry run.

A change is scoped by a key column and a predicate. The key bounds are the least
and greatest key over the rows matching the predicate; only rows whose key lies
between them are in scope, and, when ``recheck`` is on (the default), only those
that also match the apply predicate (the first predicate unless another is given).
Without the recheck every row between the bounds is in scope, matching or not.
Rows with a NULL key are never in scope. The bounds are two scalars computed by
one aggregate; the scope itself is a column expression, so it fuses into the
scan and the filter reaches Parquet.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantfold.operators.ids import assign_ids_above


def _pred(where: str | Column | None) -> Column | None:
    if where is None:
        return None
    return F.expr(where) if isinstance(where, str) else where


@dataclass(frozen=True)
class Scope:
    """A resolved scope: the key bounds and the row predicate."""

    key: str
    lo: object
    hi: object
    flag: Column  # true for rows in scope; may be NULL where a predicate is NULL

    @property
    def empty(self) -> bool:
        return self.lo is None


def matching_scope(key: str, where) -> Scope:
    """All rows that match one predicate and have a key: no bounds are needed, and nothing is read."""
    return Scope(key, None, None, F.col(key).isNotNull() & _pred(where))


def resolve_scope(df: DataFrame, key: str, where=None, apply_where=None, recheck: bool = True) -> Scope:
    """Bounds and predicate of a bulk change (one aggregate reaches the driver)."""
    first, second = _pred(where), _pred(apply_where)
    if first is None:
        if second is not None:
            raise ValueError("an apply predicate needs a first predicate")
        return Scope(key, None, None, F.lit(True))
    lo, hi = df.filter(first).agg(F.min(key), F.max(key)).first()
    if lo is None:
        return Scope(key, None, None, F.lit(False))
    flag = F.col(key).between(F.lit(lo), F.lit(hi))
    if recheck:
        flag = flag & (second if second is not None else first)
    return Scope(key, lo, hi, flag)


def select_scope(df: DataFrame, scope: Scope) -> DataFrame:
    """Rows a change would touch (a plain filter, so the key bounds reach the Parquet scan)."""
    return df.filter(scope.flag)


def update_where(df: DataFrame, assignments: list[tuple[str, Column]], scope: Scope) -> DataFrame:
    """Apply a SET list to rows in scope; later assignments see earlier ones."""
    out = df.withColumn("_in_scope", F.coalesce(scope.flag, F.lit(False)))
    for col, value in assignments:
        out = out.withColumn(col, F.when(F.col("_in_scope"), value.cast(df.schema[col].dataType)).otherwise(F.col(col)))
    return out.drop("_in_scope")


def delete_where(df: DataFrame, scope: Scope) -> DataFrame:
    """Rows that remain after deleting the scope; rows whose predicate is NULL stay."""
    return df.filter(~F.coalesce(scope.flag, F.lit(False)))


def in_subquery(df: DataFrame, col: str, keys: DataFrame, name: str) -> DataFrame:
    """Add ``name``: whether ``col IN (subquery)``, true, false or NULL as in SQL."""
    members = keys.select(F.col(keys.columns[0]).alias("_k")).distinct()
    some, nulls = members.agg(F.count(F.lit(1)), F.count_if(F.col("_k").isNull())).first()
    if not some:
        return df.withColumn(name, F.lit(False))
    hits = members.where("_k is not null").withColumn("_hit", F.lit(True))
    found = F.when(F.col("_hit"), True).when(F.col(col).isNotNull() & F.lit(not nulls), False)
    return df.join(hits, F.col(col) == F.col("_k"), "left").withColumn(name, found).drop("_k", "_hit")


def filter_by_subquery(df: DataFrame, col: str, keys: DataFrame, negate: bool = False) -> DataFrame:
    """``col IN (subquery)`` or ``col NOT IN (subquery)`` with SQL NULL semantics."""
    if negate:
        return in_subquery(df, col, keys, "_in").filter(~F.col("_in")).drop("_in")
    members = keys.select(F.col(keys.columns[0]).alias("_k")).distinct()  # a key may repeat in a large share of the rows
    return df.join(members, F.col(col) == F.col("_k"), "left_semi")


def held_in(rows: DataFrame, held: DataFrame, columns: list[str], negate: bool = False) -> DataFrame:
    """Rows of which ``held`` has a row equal in every one of ``columns`` (negated: has none).

    Values themselves are compared, so a microsecond or a trailing space makes rows differ; NULL equals NULL.
    """
    other = held.select(*(F.col(c).alias(f"_held_{c}") for c in columns))
    same = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_held_{c}")) for c in columns))
    return rows.join(other, same, "left_anti" if negate else "left_semi")


def insert_ignore(target: DataFrame, rows: DataFrame, key: str | list[str], surrogate: str | None = None,
                  keep_surrogate: bool = True) -> DataFrame:
    """Rows of ``rows`` to insert: key not in ``target`` and first of its key in the input.

    The key is one column or several. Rows with a NULL in it always insert. Returns only
    the new rows. With ``keep_surrogate=False`` the ``surrogate`` column is renumbered
    after the target's largest value (dense, in ``surrogate`` order).
    """
    keys = [key] if isinstance(key, str) else list(key)
    whole = reduce(and_, (F.col(k).isNotNull() for k in keys))
    null_rows = rows.filter(~whole)
    taken = target.select(*(F.col(k).alias(f"_taken_{k}") for k in keys))
    fresh = (
        rows.filter(whole)
        .join(taken, reduce(and_, (F.col(k) == F.col(f"_taken_{k}") for k in keys)), "left_anti")
        .dropDuplicates(keys)
    )
    out = fresh.unionByName(null_rows)
    if surrogate is not None and not keep_surrogate:
        top = target.agg(F.max(surrogate)).first()[0]
        out = assign_ids_above(out, top, surrogate, [surrogate]).drop(f"old_{surrogate}")
    return out


def preview_change(df: DataFrame, scope: Scope, width: int) -> DataFrame:
    """Dry run: rows in scope per fixed-width key range from the lower bound, empty ranges included."""
    spark = df.sparkSession
    if scope.empty:
        return spark.createDataFrame([], "range_start bigint, range_end bigint, rows bigint")
    lo, hi = int(scope.lo), int(scope.hi)
    key = F.col(scope.key).cast("long")
    counts = (
        select_scope(df, scope)
        .groupBy(F.floor((key - F.lit(lo)) / F.lit(width)).cast("long").alias("_i"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    n_ranges = (hi - lo) // width + 1
    ranges = spark.range(0, n_ranges).select(F.col("id").alias("_i"))
    return ranges.join(counts, "_i", "left").select(
        (F.lit(lo) + F.col("_i") * F.lit(width)).cast("long").alias("range_start"),
        (F.lit(lo) + F.col("_i") * F.lit(width) + F.lit(width - 1)).cast("long").alias("range_end"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
    )
