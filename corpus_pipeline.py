"""From raw documents to token blocks: the stages that prepare a corpus for training a language model.

Each stage takes (spark, docs, sf_dir), the documents that the stage before it left and the folder with the
other tables, and returns documents with the same columns; the last one encodes them. Between stages, the
documents are written as Parquet, so a stopped run loses one stage at most, and no plan grows too long.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantfold.llm import decontamination, mixing, near_duplicates, quality, tables, token_output
from tenantfold.runtime import run_folder


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    return quality.keep_good(docs, quality.trained_on(spark, sf_dir))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put documents in an order in which every stretch holds the sources in their target shares."""
    return mixing.mix_sources(docs).drop("slot", "place")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token blocks in the order of the stored documents, and report where each document lies in them."""
    folder = run_folder(spark, "tokens")
    file = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("int")
    order = [file, F.col("_metadata.row_index")]
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_output.TOKENIZER)
    token_output.write_tokens(docs, folder, path, order=order)
    return token_output.read_tokens(spark, folder)


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", drop_copies),
    ("benchmark decontamination", drop_benchmark_texts),
    ("source mixing", mix),
    ("token output", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a dataset folder."""
    docs = tables.documents(spark, sf_dir)
    folder = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES[:-1]):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return STAGES[-1][1](spark, docs, sf_dir)
