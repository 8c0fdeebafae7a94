"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A side is shipped to every task only when its measured bytes stay below this.
BROADCAST_BYTES = 32 << 20


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table of a dataset folder."""
    return spark.read.parquet(f"{root}/documents.parquet")


def partitions(spark: SparkSession) -> int:
    """How many tasks a shuffle of this session is dealt to."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def shipped_if_small(stored: DataFrame, row_bytes, limit: int = BROADCAST_BYTES) -> DataFrame:
    """``stored`` as a broadcast side if its bytes, summed from ``row_bytes``, stay below ``limit``; else for a shuffle join.

    Pass a checkpointed or otherwise cheap table: it is read once for the sum.
    """
    size = stored.agg(F.sum(row_bytes.cast("long"))).first()[0] or 0
    return F.broadcast(stored) if size <= limit else stored


def unclashing(df: DataFrame, *kept: str) -> DataFrame:
    """``df`` with all columns but ``kept`` renamed, so that none is taken for a result column of an operator."""
    return df.toDF(*(c if c in kept else f"_column{i}" for i, c in enumerate(df.columns)))
