"""Interleaving the sources of a corpus so that every stretch of it holds them in their target shares.

The documents of a source form blocks of equal size, about ``BLOCKS`` in the whole corpus. With share w, block k of a
source may start at time k/w and must be placed by time (k+1)/w; of the blocks that may start, the one with the
earliest deadline takes each slot (Pfair scheduling). Both times come from the exact share, over the whole run. So as
long as all sources last, none is ever a whole block ahead of its share or behind it, however large the corpus is.
The schedule is worked out from the few numbers that describe the sources, and every document then looks up the slot
of its block.

All documents are kept. When a source is used up, its slots fall away and the others go on in their
proportions. Everything that touches documents is DataFrame expressions. Defined results for unusual input:
documents without a source form a source of their own; without an id, they come first in their source; rows
that share id and source stay side by side; other columns are passed through, unless named ``slot`` or
``place``, which are replaced; an empty table stays empty.
"""

from __future__ import annotations

import heapq
import json
from fractions import Fraction
from math import lcm

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantfold.llm import tables
from tenantfold.operators.ids import dense_sequence
from tenantfold.runtime import cut_lineage

BLOCKS = 100_000
FLATTENING = 0.5  # targets are row counts to this power: large sources are held back, small ones brought forward


def schedule(weights: list[float], blocks: list[int]) -> list[list[int]]:
    """For each source, the slots of its blocks. Slots stay free where no source has a block that may start."""
    exact = [Fraction(w) for w in weights]
    scale = lcm(*(w.denominator for w in exact))
    shares = [int(w * scale) for w in exact]  # whole numbers, so that times are exact
    total = sum(shares)
    waiting = [(0, i) for i, n in enumerate(blocks) if n]  # (release, source)
    ready: list[tuple[int, int]] = []  # (deadline, source)
    slots: list[list[int]] = [[] for _ in blocks]
    now = 0
    while waiting or ready:
        if not ready:
            now = max(now, waiting[0][0])
        while waiting and waiting[0][0] <= now:
            _, i = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(len(slots[i]) + 1) * total // shares[i]), i))
        _, i = heapq.heappop(ready)
        slots[i].append(now)
        if len(slots[i]) < blocks[i]:
            heapq.heappush(waiting, (len(slots[i]) * total // shares[i], i))
        now += 1
    return slots


def mix_sources(
    docs: DataFrame, weights: dict[str, float] | None = None, block_rows: int | None = None, flattening: float = FLATTENING
) -> DataFrame:
    """``docs`` in mixed order, with the ``slot`` of each document's block and its ``place`` in the block.

    ``weights`` are targets by source; by default, and for sources it leaves out, the number of rows to the
    power ``flattening`` counts. ``block_rows`` is the size of a block, if it is not to follow from the corpus.
    """
    spark = docs.sparkSession
    keys = docs.select("source", "doc_id").distinct()
    ranked = dense_sequence(keys, ["source", "doc_id"])
    first = ranked.groupBy("source").agg(F.min("_seq").alias("first"), F.count(F.lit(1)).alias("n"))
    sources = first.orderBy("source").collect()  # one row per source
    if not sources:
        return docs.drop("slot", "place").withColumns({"slot": F.lit(0).cast("long"), "place": F.lit(0)})
    targets = [(weights or {}).get(s["source"], s["n"] ** flattening) for s in sources]
    if min(targets) <= 0:
        raise ValueError("target weights must be positive")
    block_rows = block_rows or -(-sum(s["n"] for s in sources) // BLOCKS)
    slots = schedule(targets, [-(-s["n"] // block_rows) for s in sources])
    plan = [{"source": s["source"], "first": s["first"], "slots": own} for s, own in zip(sources, slots)]
    table = spark.range(1).select(
        F.inline(F.from_json(F.lit(json.dumps(plan)), "array<struct<source string, first bigint, slots array<bigint>>>"))
    )
    number = F.col("_seq") - F.col("first")
    placed = cut_lineage(
        ranked.alias("r")
        .join(F.broadcast(table.alias("t")), F.col("r.source").eqNullSafe(F.col("t.source")))
        .select(
            F.col("r.source").alias("_source"),
            F.col("r.doc_id").alias("_id"),
            F.get("slots", F.floor(number / block_rows).cast("int")).alias("slot"),
            (number % block_rows).cast("int").alias("place"),
        )
    )
    placed = tables.shipped_if_small(placed, 40 + F.coalesce(F.octet_length("_source"), F.lit(0)))
    rest = docs.drop("slot", "place")
    plain = tables.unclashing(rest, "doc_id", "source")
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_source"))
    return (
        plain.join(placed, same)
        .drop("_id", "_source")
        .toDF(*rest.columns, "slot", "place")
        .repartitionByRange(tables.partitions(spark), "slot", "place")
        .sortWithinPartitions("slot", "place")
    )


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in mixed order, with the slot and place that the schedule gives them."""
    return mix_sources(tables.documents(spark, root))
