"""Dense surrogate IDs without funnelling rows through one task.

A global ``row_number()`` over an unpartitioned window runs in a single task, and
``monotonically_increasing_id`` is neither dense nor stable. Instead the rows are
range-partitioned on the order key and sorted inside each partition, so each
row's position inside its partition is known; that layout is checkpointed (so it
cannot change between the two passes, and survives executor loss), per-partition
row counts are turned into starting offsets (one small row per partition,
broadcast), and every row's number is its partition's offset plus its position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenantfold.functions.keys import row_hash
from tenantfold.runtime import cut_lineage


def dense_sequence(df: DataFrame, order_by: list[str], seq_col: str = "_seq", partitions: int | None = None) -> DataFrame:
    """Add ``seq_col`` = 1, 2, 3, ... following ``order_by`` (ties in any order).

    A hash of the whole row breaks ties, so a value shared by a large share of the
    rows is still spread over many range partitions; identical rows stay together,
    and they are interchangeable anyway.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tie = row_hash(df)
    keys = [*order_by, "_tie"]
    ordered = (
        df.withColumn("_tie", tie)
        .repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        # monotonically_increasing_id is (partition index << 33) + position within the partition
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("long"), 33))
    )
    ordered = cut_lineage(ordered)
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    # one row per partition: the number of rows in all earlier partitions
    offsets = counts.select(
        "_part",
        (F.sum("_cnt").over(_running()) - F.col("_cnt")).alias("_offset"),
    )
    return (
        ordered.join(F.broadcast(offsets), "_part")
        .withColumn(seq_col, F.col("_offset") + F.col("_pos") + 1)
        .drop("_part", "_pos", "_offset", "_tie")
    )


def _running():
    from pyspark.sql import Window

    # ``counts`` has one row per partition, so this small window is bounded by the partition count
    return Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)


def assign_ids_above(source: DataFrame, target_max_id, id_col: str, order_by: list[str]) -> DataFrame:
    """Replace ``id_col`` with ``target_max_id + k`` for the k-th row in ``order_by`` order; keeps ``old_<id_col>``."""
    base = F.coalesce(F.lit(target_max_id).cast("long"), F.lit(0).cast("long"))
    seq = dense_sequence(source, order_by)
    return seq.withColumn(f"old_{id_col}", F.col(id_col)).withColumn(id_col, base + F.col("_seq")).drop("_seq")


def assign_ids_below(source: DataFrame, target_min_id, id_col: str, order_by: list[str], empty_start: int = 1_000_000) -> DataFrame:
    """Replace ``id_col`` with ``start - k`` for the k-th row, where ``start`` is the target's smallest ID.

    With an empty target the IDs count down from ``empty_start - 1``. IDs may go below zero.
    """
    start = F.coalesce(F.lit(target_min_id).cast("long"), F.lit(empty_start).cast("long"))
    seq = dense_sequence(source, order_by)
    return seq.withColumn(f"old_{id_col}", F.col(id_col)).withColumn(id_col, start - F.col("_seq")).drop("_seq")
