"""Session-level helpers: where a job may write, and cutting lineage safely.

Jobs never write next to their inputs. Every run gets a fresh folder below the
session's checkpoint directory (``spark.checkpoint.dir``), which on a cluster is a
shared location that survives the loss of any executor. Only when no checkpoint
directory is configured and Spark runs in local mode do we create one in the
system temporary folder; a cluster session without one is refused.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output of this session."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder before running jobs"
            )
        root = tempfile.mkdtemp(prefix="tenantfold-ckpt-")
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, empty folder for one run of one job."""
    return f"{checkpoint_root(spark)}/tenantfold/{label}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and drop its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
