"""Removal of passages that already occur earlier in the corpus.

Every run of ``window`` successive words gets a Rabin-Karp hash. Spark deals the hashes to tasks,
each of which finds, for the hashes it holds, the earliest place (smallest document id, then smallest
position) and reports all later ones. A second shuffle brings the reported places of a document together;
they merge into maximal intervals, and the words in them are removed.

Hashes travel packed, one binary value for each batch of texts and bucket, and a batch reports
repeats inside itself at once, so a passage that a large share of the rows holds adds one entry per
batch to its bucket, not one per row.

Defined results for unusual input: a null or empty text has no words and stays empty; a text shorter
than the window is never cut; documents without an id are returned as they are and never count as an
earlier place; rows that share an id count as one document. Columns beside the id and the text are
passed through, whatever their names, unless named like a result column, which replaces them.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantfold.llm import tables, words
from tenantfold.runtime import cut_lineage

WINDOW = 20


def repeated_intervals(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, starts, ends): the word intervals of each document that windows seen earlier cover, as int arrays."""
    buckets = 2 * tables.partitions(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null")
    dealt = texts.mapInArrow(lambda batches: _hashed(batches, window, buckets), _PLACES)
    later = dealt.groupBy("bucket").applyInArrow(lambda group: _later_places(group, buckets), _PLACES)
    return later.groupBy("bucket").applyInArrow(
        lambda group: _merged(group, window), "doc_id long, starts array<int>, ends array<int>"
    )


def remove_repeats(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``kept_text`` (the words that stay, joined by one space), ``n_words`` and ``n_removed``."""
    intervals = cut_lineage(repeated_intervals(docs, window, id_col, text_col))
    intervals = tables.shipped_if_small(intervals, 24 + 8 * F.size("starts"))
    rest = docs.drop("kept_text", "n_words", "n_removed")
    names = [f"_c{i}" for i in range(len(rest.columns))]  # free of clashes with the interval columns
    at = {name: names[i] for i, name in enumerate(rest.columns)}
    joined = rest.toDF(*names).join(
        intervals.toDF("_id", "_starts", "_ends"), F.col(at[id_col]).cast("long") == F.col("_id"), "left"
    ).drop("_id")
    schema = ", ".join(f"{n} {t}" for n, t in joined.dtypes if n not in ("_starts", "_ends"))
    cut = joined.mapInArrow(
        lambda batches: _cut(batches, at[text_col]), f"{schema}, kept_text string, n_words long, n_removed long"
    )
    return cut.toDF(*rest.columns, "kept_text", "n_words", "n_removed")


def deduplicated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its word count, how many words repeat an earlier passage, and a digest of what stays."""
    return remove_repeats(tables.documents(spark, root).select("doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


# Places of windows: document ids and positions, their low and high halves apart, which compress better.
_PLACES = "bucket int, hashes binary, ids binary, low binary, high binary"


def _hashed(batches, window: int, buckets: int):
    """Per batch and bucket: the hashes of windows at their first place in the batch; later places come without hashes."""
    for batch in words.slices(batches):
        ids = batch.column("doc_id").to_numpy()
        data, offsets = words.buffer(batch.column("text"))
        starts, stops, counts = words.spans(data, offsets)
        row, position = words.places(counts)
        hashes = words.runs(words.hashes(data, starts, stops), window)
        if not len(hashes):
            continue
        whole = np.flatnonzero(row[: len(hashes)] == row[window - 1 :])
        hashes, doc, position = hashes[whole], ids[row[whole]], position[whole].astype(np.uint32)
        known = _not_first(hashes, doc, position)
        bucket = ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)
        for chosen, full in ((np.flatnonzero(~known), True), (np.flatnonzero(known), False)):
            order = chosen[np.argsort(bucket[chosen], kind="stable")]
            if len(order):
                yield _packed(bucket[order], hashes[order] if full else None, doc[order], position[order])


def _packed(bucket, hashes, doc, position) -> pa.RecordBatch:
    begins = np.flatnonzero(np.diff(bucket, prepend=-1))
    sizes = np.diff(np.append(begins, len(bucket)))
    return pa.RecordBatch.from_arrays(
        [
            pa.array(bucket[begins]),
            words.packed(hashes, sizes * 8) if hashes is not None else pa.array([b""] * len(sizes), pa.binary()),
            words.packed(doc, sizes * 8),
            words.packed((position & np.uint32(0xFFFF)).astype(np.uint16), sizes * 2),
            words.packed((position >> np.uint32(16)).astype(np.uint16), sizes * 2),
        ],
        ["bucket", "hashes", "ids", "low", "high"],
    )


def _not_first(hashes: np.ndarray, doc: np.ndarray, position: np.ndarray) -> np.ndarray:
    """Which windows have an equal one at an earlier place."""
    order = np.argsort(hashes)
    equal = hashes[order[1:]] == hashes[order[:-1]]
    shared = order[np.append(equal, False) | np.insert(equal, 0, False)] if len(order) else order
    shared = shared[np.lexsort((position[shared], doc[shared], hashes[shared]))]
    first = np.flatnonzero(np.diff(hashes[shared], prepend=~hashes[shared[:1]]) != 0)
    lead = np.repeat(shared[first], np.diff(np.append(first, len(shared))))
    later = np.zeros(len(hashes), bool)
    later[shared] = (doc[shared] != doc[lead]) | (position[shared] != position[lead])
    return later


def _read(group: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, document ids and positions of a bucket; entries without hashes come last."""
    group = group.take(np.argsort(pc.binary_length(group.column("hashes")).to_numpy() == 0, kind="stable"))
    joined = lambda name, dtype: np.frombuffer(b"".join(group.column(name).to_pylist()), dtype)
    position = joined("low", np.uint16) | joined("high", np.uint16).astype(np.uint32) << np.uint32(16)
    return joined("hashes", np.uint64), joined("ids", np.int64), position


def _later_places(group: pa.Table, buckets: int) -> pa.Table:
    """The places in one bucket whose window also starts earlier, packed anew by document."""
    hashes, doc, position = _read(group)
    later = np.ones(len(doc), bool)
    later[: len(hashes)] = _not_first(hashes, doc[: len(hashes)], position[: len(hashes)])
    doc, position = doc[later], position[later]
    bucket = (words.mix(doc.view(np.uint64)) % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    return pa.Table.from_batches([_packed(bucket[order], None, doc[order], position[order])])


def _merged(group: pa.Table, window: int) -> pa.Table:
    """Windows of a document that touch or overlap become one interval."""
    _, doc, position = _read(group)
    order = np.lexsort((position, doc))
    doc, position = doc[order], position[order].astype(np.int32)
    new_doc = np.insert(doc[1:] != doc[:-1], 0, True)[: len(doc)]
    opens = new_doc | np.insert(np.diff(position) > window, 0, True)[: len(doc)]
    closes = np.append(opens[1:], True)[: len(doc)]
    lists = np.append(np.flatnonzero(new_doc[opens]), np.count_nonzero(opens)).astype(np.int32)
    column = lambda values: pa.ListArray.from_arrays(lists, pa.array(values))
    return pa.table(
        {"doc_id": doc[new_doc], "starts": column(position[opens]), "ends": column(position[closes] + np.int32(window))}
    )


def _cut(batches, text: str):
    for batch in words.slices(batches, text):
        kept, total, removed = [], [], []
        columns = (batch.column(name).to_pylist() for name in ("_starts", "_ends"))
        for value, starts, ends in zip(batch.column(text).cast(pa.binary()).to_pylist(), *columns):
            parts = (value or b"").split()  # on bytes, split() knows exactly the six ASCII blanks
            total.append(len(parts))
            if starts:
                stay = np.ones(len(parts), bool)
                for a, b in zip(starts, ends):
                    stay[a:b] = False
                parts = list(compress(parts, stay.tolist()))
            removed.append(total[-1] - len(parts))
            kept.append(b" ".join(parts))
        rest = batch.drop_columns(["_starts", "_ends"])
        columns = [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())]
        yield pa.RecordBatch.from_arrays([*rest.columns, *columns], [*rest.schema.names, "kept_text", "n_words", "n_removed"])
