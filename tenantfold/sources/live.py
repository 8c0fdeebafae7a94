"""Live tables partitioned by a period, changed one partition at a time.

A retention run only rewrites the partitions that hold rows it removes. One
aggregate over the partitions that can hold such rows (the scan is pruned on the
partition column) finds the affected partitions and how many rows go; the
surviving rows of those partitions are written to a staging folder, partially
emptied partitions are replaced from it in one dynamic-overwrite write, and fully
emptied ones are cleared. Untouched partitions are never rewritten, and no folder
is rewritten while it is being read. A note in the table's folder names the staging
folder while partitions are replaced, so a stopped removal can be completed from it.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tenantfold.functions.keys import row_hash
from tenantfold.operators import changes
from tenantfold.sources import fs

MS_PER_DAY = 86_400_000
_CHANGE = "_CHANGE"  # notes a removal in progress; readers skip names that begin with an underscore


def utc_day_of_millis(col: str | Column) -> Column:
    """UTC calendar day of an epoch-millisecond column, without consulting the session time zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_from_unix_date(F.floor(c / F.lit(MS_PER_DAY)).cast("int"))


def by_partition(df: DataFrame, partition_col: str, partitions: int | None = None) -> DataFrame:
    """Rows dealt so that each task writes whole partitions, and a large partition takes several tasks.

    Spark sizes the tasks once the rows are shuffled, so ``df`` is evaluated once. Given a number of ``partitions``,
    it deals ranges of rows to that many tasks, and first evaluates ``df`` to find their bounds.
    """
    if partitions is None:
        return df.hint("rebalance", partition_col)
    return df.withColumn("_spread", row_hash(df)).repartitionByRange(partitions, partition_col, "_spread").drop("_spread")


@dataclass
class LiveTable:
    spark: SparkSession
    path: str
    partition_col: str
    owned: bool = False  # created by this run, so emptied partition folders may simply be removed
    _listed: DataFrame | None = field(default=None, repr=False, compare=False)

    @classmethod
    def stage(cls, df: DataFrame, path: str, partition_col: str, partition_value: Column,
              partitions: int | None = None) -> "LiveTable":
        """Write ``df`` as a new live table partitioned by ``partition_value``.

        Rows are brought together by partition value first, so every partition gets
        few, full files, and a period holding a large share of the rows is written by
        several tasks rather than one (see :func:`by_partition`).
        """
        rows = by_partition(df.withColumn(partition_col, partition_value), partition_col, partitions)
        rows.write.mode("errorifexists").partitionBy(partition_col).parquet(path)
        return cls(df.sparkSession, path, partition_col, owned=True)

    def read(self) -> DataFrame:
        """The table as of now. Its many folders are listed once between two changes."""
        if self._listed is None:
            self._listed = self.spark.read.parquet(self.path)
        return self._listed

    def rows(self) -> DataFrame:
        """The table's rows without the partition column."""
        return self.read().drop(self.partition_col)

    @staticmethod
    def _text(value) -> str:
        if value is None:
            return "__HIVE_DEFAULT_PARTITION__"
        return value.isoformat() if isinstance(value, date) else str(value)

    def _partition_path(self, name: str) -> str:
        return f"{self.path}/{self.partition_col}={name}"

    def _within(self, names: list[str]) -> Column:
        """Whether a row lies in one of the partitions with these folder names; NULL has one too."""
        text = F.coalesce(F.col(self.partition_col).cast("string"), F.lit(self._text(None)))
        return text.isin(names)

    def append(self, df: DataFrame, partition_value: Column) -> int:
        """Add rows to their partitions; returns how many."""
        counted = Observation()
        rows = by_partition(df.withColumn(self.partition_col, partition_value), self.partition_col)
        rows.observe(counted, F.count(F.lit(1)).alias("n")).write.mode("append").partitionBy(self.partition_col).parquet(self.path)
        self._listed = None
        return int(counted.get["n"])

    def remove(self, flag: Callable[[DataFrame], DataFrame], prune: Column | None, staging: str) -> int:
        """Delete the rows that ``flag`` marks, rewriting only the partitions that hold them.

        ``flag(df)`` returns ``df`` with a boolean ``_doomed`` column (NULL counts as
        false). It is applied twice, first to count and then to save the rows that stay
        in partitions that lose some, so pass one that is cheap and marks the same rows
        each time. ``prune`` is a predicate on the partition column bounding where doomed
        rows can be.
        Returns the number of rows removed.
        """
        part = self.partition_col
        df = self.read()
        candidates = df.filter(prune) if prune is not None else df
        doomed = F.coalesce(F.col("_doomed"), F.lit(False))
        counts = flag(candidates).groupBy(part).agg(F.count_if(doomed).alias("_n"), F.count_if(~doomed).alias("_left"))
        counts = counts.filter(F.col("_n") > 0).collect()
        if not counts:
            return 0
        emptied = [self._text(r[0]) for r in counts if not r["_left"]]
        partly = [self._text(r[0]) for r in counts if r["_left"]]
        keep = flag(df.filter(self._within(partly))).filter(~doomed).drop("_doomed")
        keep.write.mode("errorifexists").partitionBy(part).parquet(staging)
        return self._change(partly, emptied, staging, sum(int(r["_n"]) for r in counts))

    def remove_held(self, in_scope: Callable[[DataFrame], DataFrame], held: DataFrame, prune: Column | None, staging: str) -> int:
        """Delete rows in scope of which ``held`` has an equal row; returns how many.

        ``in_scope(df)`` returns ``df`` with a boolean ``_scope`` column. Rows in scope that stay are kept in
        ``staging`` (see :meth:`not_removed`). Only partitions that lose rows are written again.
        """
        part, df = self.partition_col, self.read()
        marked = in_scope(df if prune is None else df.filter(prune))
        scope = marked.filter("_scope").drop("_scope")
        columns = [c for c in df.columns if c in held.columns and c != part]
        changes.held_in(scope, held, columns, negate=True).write.mode("errorifexists").parquet(f"{staging}/scope")
        stay = self.spark.read.schema(scope.schema).parquet(f"{staging}/scope")
        staying = {r[0]: r["count"] for r in stay.groupBy(part).count().collect()}  # here and below, one row per partition
        sizes = marked.groupBy(part).agg(F.count_if("_scope").alias("scope"), F.count_if(~F.col("_scope")).alias("outside")).collect()
        losing = [r for r in sizes if r["scope"] > staying.get(r[0], 0)]
        if not losing:
            return 0
        partly = [self._text(r[0]) for r in losing if r["outside"] or r[0] in staying]
        emptied = [self._text(r[0]) for r in losing if not r["outside"] and r[0] not in staying]
        mixed = [self._text(r[0]) for r in losing if r["outside"]]  # the others hold nothing but rows in scope
        outside = in_scope(df.filter(self._within(mixed))).filter("not _scope").drop("_scope")
        kept = by_partition(stay.filter(self._within(partly)), part)
        outside.unionByName(kept).write.mode("errorifexists").partitionBy(part).parquet(f"{staging}/rows")
        return self._change(partly, emptied, f"{staging}/rows", sum(r["scope"] - staying.get(r[0], 0) for r in losing))

    @staticmethod
    def not_removed(spark: SparkSession, staging: str) -> DataFrame:
        """Rows in scope of a :meth:`remove_held` that it left in place."""
        return spark.read.parquet(f"{staging}/scope")

    def finish_change(self) -> int:
        """Complete a removal that was stopped while partitions were being replaced; returns the rows it removed."""
        note = f"{self.path}/{_CHANGE}"
        change = json.loads(fs.read_text(self.spark, note)) if fs.exists(self.spark, note) else {"done": True}
        return 0 if change["done"] else self._replace(change)

    def _change(self, partly: list[str], emptied: list[str], staging: str, removed: int) -> int:
        change = {"partly": partly, "emptied": emptied, "staging": staging, "removed": removed, "done": False}
        # from here on the rows that stay are safe in the staging folder, and this note leads back to them
        fs.write_text(self.spark, f"{self.path}/{_CHANGE}", json.dumps(change))
        return self._replace(change)

    def _replace(self, change: dict) -> int:
        """Put the rows that stay in place of the affected partitions. Doing so again gives the same table."""
        schema = self.read().schema
        if change["partly"]:
            keep = self.spark.read.schema(schema).parquet(change["staging"])
            keep.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(self.partition_col).parquet(self.path)
        if change["emptied"]:
            self._clear(change["emptied"], T.StructType([f for f in schema if f.name != self.partition_col]))
        self._listed = None
        fs.write_text(self.spark, f"{self.path}/{_CHANGE}", json.dumps(change | {"done": True}))
        return change["removed"]

    def _clear(self, names: list[str], schema: T.StructType) -> None:
        """Empty whole partitions: remove them if this run created the table, else overwrite them with no rows."""
        if self.owned:
            for name in names:
                fs.remove_within(self.spark, self._partition_path(name), self.path)
            return
        empty = self.spark.createDataFrame([], schema)
        with ThreadPoolExecutor(max_workers=8) as pool:
            list(pool.map(lambda name: empty.write.mode("overwrite").parquet(self._partition_path(name)), names))
