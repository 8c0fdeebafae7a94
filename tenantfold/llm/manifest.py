"""A Merkle manifest of a dataset: one digest for all of it, and for every document a proof that it belongs.

A leaf is the digest of one row. Within a group (a language, say) leaves are ranked by id, and every node covers an
interval of ranks: two neighbouring intervals make a parent, until one node covers the group. The tops of all groups
are the leaves of one more tree, whose top is the root of the dataset.

Trees are built in bands of ``BAND`` levels. A node of one band covers exactly one bucket of ranks of the band below,
so all intervals inside a bucket are worked out in one small piece of work of at most 2**``BAND`` digests, and each
node is joined with the node that contains it by bucket. The siblings of a node are what is left of its parent's
interval without its own. So a proof needs as many joins as there are bands, not levels, and no task holds a group.

A proof lists, from the leaf to the root, the sibling of every interval on the way: ``<`` or ``>`` for the side on
which it stands, then its digest; an empty text where a node had no sibling. Folding a row's digest with its proof
gives the root if, and only if, the row is unchanged.

Defined results for unusual input: a null value is told apart from every text; rows without an id come first in
their group, and rows that share an id are ordered by their digests; a null group is a group of its own, before all
others; very long texts are hashed whole; columns that are not named in ``columns`` do not count; an empty table has
an empty manifest. An id names one document: of rows that share one, only those like the first verify.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantfold.operators.ids import dense_sequence
from tenantfold.runtime import cut_lineage

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
BAND = 8


def row_digest(columns: tuple[str, ...] = COLUMNS) -> Column:
    """The digest of a row: each value as its length in bytes, a colon and itself; ``-`` for a null."""
    texts = [F.col(c).cast("string") for c in columns]
    framed = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*framed), 256)


def _joined(digests: list[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def intervals(digests: list[str], levels: int) -> tuple[list[list[str]], str]:
    """The siblings of every leaf on so many levels, and the digest on top of them."""
    proofs, nodes, span = [[] for _ in digests], digests, 1
    for _ in range(levels):
        for rank, proof in enumerate(proofs):
            own = rank // span
            other = own ^ 1  # the rest of the parent's interval
            proof.append(("<" if other < own else ">") + nodes[other] if other < len(nodes) else "")
        nodes = [_joined(nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
        span *= 2
    return proofs, nodes[0]


_BUCKET = "tree string, bucket long, total long, leaves array<struct<id: long, leaf: string, proof: array<string>>>, top string"
_LEAVES = pa.list_(pa.struct([("id", pa.int64()), ("leaf", pa.string()), ("proof", pa.list_(pa.string()))]))


def _buckets(batches, band: int):
    """Every bucket of ranks with the proofs of its leaves up to the node that covers it."""
    for batch in batches:
        rows = batch.to_pydict()
        proven, tops = [], []
        for total, leaves in zip(rows["total"], rows["leaves"]):
            # the last band ends where one node covers the whole tree
            proofs, top = intervals([leaf["digest"] for leaf in leaves], min(band, (total - 1).bit_length()))
            proven.append([{"id": leaf["id"], "leaf": leaf["digest"], "proof": proof} for leaf, proof in zip(leaves, proofs)])
            tops.append(top)
        columns = [*(batch.column(c) for c in ("tree", "bucket", "total")), pa.array(proven, _LEAVES), pa.array(tops, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["tree", "bucket", "total", "leaves", "top"])


def prove(leaves: DataFrame, band: int = BAND) -> DataFrame:
    """(tree, rank, id, leaf, proof, top) for ``leaves`` (tree, rank, total, digest, id), ranked 0, 1, ... in each of their trees."""
    bands, nodes = [], leaves
    while True:
        bucket = F.shiftright("rank", band).alias("bucket")
        grouped = nodes.groupBy("tree", bucket, "total").agg(F.array_sort(F.collect_list(F.struct("rank", "digest", "id"))).alias("leaves"))
        built = cut_lineage(grouped.mapInArrow(lambda batches: _buckets(batches, band), _BUCKET))
        bands.append(built)
        if not built.where(F.col("total") > 1 << band).limit(1).count():
            break
        # a tree that one bucket covers is done; it stays as the single leaf of the bands above
        above = F.ceil(F.col("total") / (1 << band)).alias("total")
        nodes = built.select("tree", F.col("bucket").alias("rank"), above, F.col("top").alias("digest"), F.lit(None).cast("long").alias("id"))
    proven = None
    for built in reversed(bands):
        each = built.select("tree", "bucket", "top", F.posexplode("leaves").alias("place", "own"))
        each = each.select("tree", "bucket", "top", (F.shiftleft("bucket", band) + F.col("place")).alias("rank"), "own.*")
        if proven is not None:
            outer = proven.select(F.col("tree").alias("_tree"), F.col("rank").alias("_rank"), F.col("proof").alias("_rest"), F.col("top").alias("_top"))
            each = each.join(outer, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("bucket") == F.col("_rank")))
            each = each.withColumns({"proof": F.concat("proof", "_rest"), "top": F.col("_top")})
        proven = each.select("tree", "rank", "id", "leaf", "proof", "top")
    return proven


def build_manifest(docs: DataFrame, group: str = "lang", columns: tuple[str, ...] = COLUMNS, band: int = BAND) -> DataFrame:
    """(doc_id, leaf, subroot, root, proof) for every row of ``docs``; see the top of the module."""
    leaves = docs.select(F.col(group).cast("string").alias("tree"), F.col("doc_id").cast("long").alias("id"), row_digest(columns).alias("digest"))
    ranked = dense_sequence(leaves, ["tree", "id", "digest"])
    trees = ranked.groupBy("tree").agg(F.min("_seq").alias("first"), F.count(F.lit(1)).alias("total")).withColumnRenamed("tree", "_tree")
    ranked = ranked.join(trees, F.col("tree").eqNullSafe(F.col("_tree"))).select("tree", "id", "digest", "total", (F.col("_seq") - F.col("first")).alias("rank"))
    within = prove(ranked, band)

    tops = cut_lineage(dense_sequence(within.where("rank = 0").select("tree", "top"), ["tree"]))
    whole = tops.select(F.lit("").alias("tree"), (F.col("_seq") - 1).alias("rank"), F.lit(tops.count()).cast("long").alias("total"), F.col("top").alias("digest"), F.col("_seq").alias("id"))
    above = prove(whole, band).select(F.col("id").alias("_seq"), F.col("proof").alias("upper"), F.col("top").alias("root"))
    upper = tops.join(above, "_seq").select(F.col("tree").alias("_tree"), "upper", "root")
    return within.join(upper, F.col("tree").eqNullSafe(F.col("_tree"))).select(
        F.col("id").alias("doc_id"), "leaf", F.col("top").alias("subroot"), "root", F.concat("proof", "upper").alias("proof")
    )


def fold(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a leaf and a proof lead to."""
    def parent(own: Column, sibling: Column) -> Column:
        other = F.substring(sibling, 2, 64)
        return F.sha2(F.when(F.startswith(sibling, F.lit("<")), F.concat(other, own)).otherwise(F.concat(own, other)), 256)

    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf, parent)


def siblings(proof: Column | str) -> Column:
    """The digests of a proof, end to end."""
    return F.array_join(F.transform(proof, lambda sibling: F.substring(sibling, 2, 64)), "")


def verify(docs: DataFrame, manifest: DataFrame, columns: tuple[str, ...] = COLUMNS) -> DataFrame:
    """``manifest`` columns with ``folded_root`` and ``verified`` for every row of ``docs``; unknown ids do not verify."""
    known = manifest.groupBy("doc_id").agg(F.min_by(F.struct("leaf", "subroot", "root", "proof"), "leaf").alias("known"))
    now = docs.select(F.col("doc_id").cast("long").alias("id"), row_digest(columns).alias("now"))
    folded = now.join(known, F.col("id").eqNullSafe(F.col("doc_id")), "left").select(F.col("id").alias("doc_id"), "known.*", fold("now", "known.proof").alias("folded_root"))
    return folded.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
