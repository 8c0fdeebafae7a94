"""Groups of documents whose word shingles largely agree.

Two documents are linked if their sets of ``SHINGLE``-word shingles have a Jaccard similarity of at least
``percent`` hundredths; groups are the connected components of these links. The work goes in steps:

1. Each set gets a HyperMinHash sketch: shingles fall into registers by hash, and a register keeps the leading
   zeros and the next bits of its smallest hash. Documents with equal sets are one class from here on.
2. Registers form bands. Classes that agree on a band are candidates. A band is led by its smallest class; each
   class is tied to the smallest leader of its bands, and so are its other leaders, each pair of leaders once.
3. Inside the groups that these ties form, pairs not yet in one component are compared if they share one of their
   rarest shingles, as all similar pairs do and texts with common boilerplate do not: first by an estimate from the
   registers, corrected for chance agreement, then on their full sets. A group too large for one task is dealt in
   parts, and what stays apart from its largest component is compared with all of it.

Two linked documents share no band, and could be missed, less than once in a million pairs: the lower ``percent`` is,
the fewer registers make a band.

Words are split at ASCII white space, with A-Z in lower case. Defined results for unusual input: a text with
fewer words than a shingle is one shingle; a null text, or one without words, has none and is linked with
nothing; documents without an id are in no group; rows that share an id share a group if their texts do or are
alike; other columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantfold.llm import tables, words
from tenantfold.llm.components import components
from tenantfold.runtime import cut_lineage

SHINGLE = 5
PERCENT = 80
REGISTERS = 352
MISSED = 1e-6  # the share of linked pairs that may have no band in common
TASK_SHINGLES = 2_000_000  # of one group that a single task compares

_MANTISSA = 10
# Chance that registers of unrelated sets agree: a third share their leading zeros, and few of those the next bits.
_CHANCE = 1 / 3 / 2**_MANTISSA
_SKETCH = "doc_id long, n_shingles long, set_a long, set_b long, registers binary"


def shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text, end to end in the order of texts, and how many each has."""
    data, offsets = words.buffer(texts)
    starts, stops, counts = words.spans(data, offsets)
    hashes = words.hashes(words.lower_ascii(data), starts, stops)
    row, position = words.places(counts)
    runs = words.runs(hashes, length)
    whole = np.flatnonzero(row[: len(runs)] == row[length - 1 :]) if len(runs) else np.empty(0, int)
    sets, rows = [runs[whole]], [row[whole]]
    for n in range(1, length):  # shorter texts are one shingle
        short = np.flatnonzero((counts[row] == n) & (position == 0))
        if len(short):
            sets.append(words.runs(hashes, n)[short] ^ np.uint64(n))
            rows.append(row[short])
    sets, rows = np.concatenate(sets), np.concatenate(rows)
    order = np.argsort(words.mix(sets + rows.astype(np.uint64)), kind="stable")
    same = (sets[order[1:]] == sets[order[:-1]]) & (rows[order[1:]] == rows[order[:-1]])
    first = order[np.insert(~same, 0, True)[: len(order)]]
    first = first[np.argsort(rows[first], kind="stable")]
    return sets[first], np.bincount(rows[first], minlength=len(texts))


def _probes() -> np.ndarray:
    """Where an empty register looks for a value, attempt by attempt."""
    tries = np.arange(48 * REGISTERS, dtype=np.uint64).reshape(48, REGISTERS)
    return (words.mix(tries + np.uint64(1 << 40)) % np.uint64(REGISTERS)).astype(np.int64)


_PROBES = _probes()


def registers(sets: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """HyperMinHash sketches: a row of 16-bit registers for each set; those of empty sets are 0."""
    rows = np.repeat(np.arange(len(counts)), counts)
    hashed = words.mix(sets + np.uint64(0x5851F42D4C957F2D))
    slot = rows * REGISTERS + (hashed >> np.uint64(40)).astype(np.int64) % REGISTERS
    low = hashed & np.uint64((1 << 40) - 1)
    order = np.lexsort((low, slot))
    slot, low = slot[order], low[order]
    first = np.insert(slot[1:] != slot[:-1], 0, True)[: len(slot)]
    slot, low = slot[first], low[first].astype(np.float64) + 0.5
    fraction, exponent = np.frexp(low)  # low = fraction * 2**exponent, with a fraction from 0.5 to 1
    zeros = (40 - exponent).clip(0, 62)
    out = np.zeros(len(counts) * REGISTERS, np.uint16)
    out[slot] = ((zeros + 1) << _MANTISSA) | ((fraction * 2 - 1) * (1 << _MANTISSA)).astype(np.int64)
    # An empty register takes the value of another, by a fixed sequence, so equal sets stay equal.
    filled = out.copy()
    empty = np.flatnonzero((out == 0) & np.repeat(counts > 0, REGISTERS))
    for probe in _PROBES:
        if not len(empty):
            break
        filled[empty] = out[empty // REGISTERS * REGISTERS + probe[empty % REGISTERS]]
        empty = empty[filled[empty] == 0]
    if len(empty):  # very small sets: the next register with a value, going round
        known = np.flatnonzero(out)
        begins = np.searchsorted(known, empty // REGISTERS * REGISTERS)
        after = np.searchsorted(known, empty)
        inside = (after < len(known)) & (known[np.minimum(after, len(known) - 1)] // REGISTERS == empty // REGISTERS)
        filled[empty] = out[known[np.where(inside, after, begins)]]
    return filled.reshape(len(counts), REGISTERS)


def band_rows(percent: int) -> int:
    """The most registers a band can have, so that pairs of this similarity miss each other at most once in ``1 / MISSED``."""
    return next((r for r in range(16, 1, -1) if (1 - (percent / 100) ** r) ** (REGISTERS // r) < MISSED), 1)


def estimate(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Jaccard similarity of one sketch to each of many, without the agreement that chance brings."""
    return ((one == many).mean(axis=1) - _CHANCE) / (1 - _CHANCE)


def find_groups(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT, task_shingles: int = TASK_SHINGLES) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs``.

    ``component_id`` is the smallest id in the group, and ``kept`` says whether the row has that id.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketched = cut_lineage(texts.mapInArrow(lambda batches: _sketched(batches, shingle), _SKETCH))
    key = ["n_shingles", "set_a", "set_b"]
    classes = cut_lineage(
        sketched.where("doc_id is not null and n_shingles > 0")
        .groupBy(*key)
        .agg(F.min("doc_id").alias("class"), F.min_by("registers", "doc_id").alias("registers"))
    )
    names = components(_links(texts, classes, shingle, percent, task_shingles)).withColumnRenamed("node", "class")
    named = cut_lineage(classes.drop("registers").join(names, "class", "left"))
    named = tables.shipped_if_small(named.select(*key, F.coalesce("component", "class").alias("component")), F.lit(40))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return sketched.drop("registers").join(named, key, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``docs`` without the documents that are alike to one with a smaller id, directly or over others."""
    dropped = cut_lineage(find_groups(docs, shingle, percent).where("not kept").select(F.col("doc_id").alias("dropped")).distinct())
    dropped = tables.shipped_if_small(dropped, F.lit(16))
    return docs.join(dropped, F.col("doc_id") == F.col("dropped"), "left_anti")


def grouped_documents(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document, by three-word shingles and a similarity of 0.85 or more."""
    return find_groups(tables.documents(spark, root), shingle=3, percent=85)


def _links(texts: DataFrame, classes: DataFrame, shingle: int, percent: int, task_shingles: int) -> DataFrame:
    """(a, b): links that hold every group of similar classes together."""
    # a smaller set has no room for a difference
    roomy = classes.where(F.col("n_shingles") * (100 - percent) >= percent).select("class", "registers")
    rows = band_rows(percent)
    bands = roomy.mapInArrow(lambda batches: _bands(batches, rows), "band long, class long")
    shared = bands.groupBy("band").agg(F.min("class").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    led = bands.join(shared.select("band", "first"), "band").groupBy("class").agg(F.collect_set("first").alias("leaders"))
    smallest = F.array_min("leaders").alias("a")
    ties = led.select(smallest, F.col("class").alias("b")).union(led.select(smallest, F.explode("leaders").alias("b")))
    groups = components(ties.where("a != b").distinct())

    sized = groups.join(classes.select(F.col("class").alias("node"), "n_shingles"), "node")
    parts = sized.groupBy("component").agg(F.ceil(F.sum("n_shingles") / task_shingles).cast("int").alias("parts"))
    placed = cut_lineage(sized.join(parts, "component").withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int")))
    everywhere = F.when(F.col("node") == F.col("component"), F.sequence(F.lit(0), F.col("parts") - 1)).otherwise(F.array("part"))
    few = 4 * tables.partitions(texts.sparkSession)
    task = F.when(F.col("parts") == 1, F.pmod(F.xxhash64("component"), F.lit(few))).otherwise(F.xxhash64("component", "part"))
    first = placed.withColumn("part", F.explode(everywhere)).select(
        task.alias("task"), "component", "node", F.col("node").alias("name"), F.lit(True).alias("asks")
    )
    links = _compared(texts, first, shingle, percent)
    large = placed.where("parts > 1")
    if not large.limit(1).count():
        return links

    links = cut_lineage(links)
    names = components(links).toDF("node", "name")
    large = large.join(names, "node", "left").withColumn("name", F.coalesce("name", "node"))
    counts = large.groupBy("component", "name").count().groupBy("component").agg(F.max_by("name", F.struct("count", "name")).alias("main"))
    apart = large.join(counts, "component").where("name != main").drop("main")
    blocks = apart.groupBy("component").agg(F.ceil(F.sum("n_shingles") / task_shingles).cast("int").alias("blocks"))
    row = ["component", "node", "name"]
    own_block = F.pmod(F.xxhash64("node", F.lit(1)), "blocks").cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    targets = large.join(blocks, "component").select(*row, "part", each("blocks").alias("block"), F.lit(False).alias("asks"))
    asking = apart.join(blocks, "component").select(*row, each("parts").alias("part"), own_block.alias("block"), F.lit(True).alias("asks"))
    second = targets.union(asking).select(F.xxhash64("component", "part", "block").alias("task"), *row, "asks")
    return links.union(_compared(texts, second, shingle, percent))


def _compared(texts: DataFrame, tasks: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links found by comparing, in every task, the rows that ask with all rows of their group."""
    tasks = tables.shipped_if_small(cut_lineage(tasks), F.lit(48))
    return (
        texts.join(tasks, F.col("doc_id") == F.col("node"))
        .select("task", "component", "node", "name", "asks", "text")
        .groupBy("task")
        .applyInArrow(lambda group: _linked(group, shingle, percent), "a long, b long")
    )


def _sketched(batches, shingle: int):
    for batch in words.slices(batches):
        sets, counts = shingle_sets(batch.column("text"), shingle)
        ends = np.cumsum(counts)
        sums = []
        for values in (sets, words.mix(sets)):
            total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])
            sums.append(pa.array((total[ends] - total[ends - counts]).view(np.int64)))
        sketch = words.packed(registers(sets, counts), np.full(len(counts), 2 * REGISTERS))
        columns = [batch.column("doc_id"), pa.array(counts.astype(np.int64)), *sums, sketch]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_a", "set_b", "registers"])


def _bands(batches, rows: int):
    count = REGISTERS // rows
    for batch in batches:
        sketches = np.frombuffer(b"".join(batch.column("registers").to_pylist()), np.uint16).reshape(-1, REGISTERS)
        sketches = sketches[:, : count * rows].reshape(-1, count, rows).astype(np.uint64)
        keys = np.arange(1, count + 1, dtype=np.uint64)
        for part in range(0, rows, 4):  # four registers fill a number
            keys = words.mix(keys ^ sum(sketches[:, :, part + i] << np.uint64(16 * i) for i in range(min(4, rows - part))))
        classes = np.repeat(batch.column("class").to_numpy(), count)
        yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), pa.array(classes)], ["band", "class"])


def _linked(group: pa.Table, shingle: int, percent: int) -> pa.Table:
    # Which links are found first depends on the order of rows, and a repeated task must find the same.
    group = group.sort_by([(c, "ascending") for c in ("component", "node", "asks", "text")]).combine_chunks()
    sets, counts = shingle_sets(group.column("text").combine_chunks(), shingle)
    sketches = registers(sets, counts)
    ends = np.cumsum(counts)
    node, name, asks, component = (group.column(c).to_numpy() for c in ("node", "name", "asks", "component"))
    edges = np.flatnonzero(np.diff(component, prepend=component[:1] - 1, append=component[-1:] + 1))
    links: list[tuple[int, int]] = []
    for a, b in zip(edges, edges[1:]):
        own = sets[ends[a] - counts[a] : ends[b - 1]]
        found = _spanning_links(own, counts[a:b], sketches[a:b], name[a:b], asks[a:b], percent)
        links += [(node[a + i], node[a + j]) for i, j in found]
    return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([x for _, x in links], pa.int64())})


class _Rarest:
    """Which rows of a group share one of their rarest shingles: all pairs that are similar enough do.

    Two sets with a similarity of t have a shingle in common among the ``size - ceil(t * size) + 1`` rarest of each.
    """

    def __init__(self, sets: np.ndarray, counts: np.ndarray, percent: int):
        row, begins = np.repeat(np.arange(len(counts)), counts), np.cumsum(counts) - counts
        frequency = np.bincount(sets)
        order = np.lexsort((sets, frequency[sets], row))
        rare = np.arange(len(sets)) - begins[row] < (counts + (-percent * counts) // 100 + 1)[row]
        shingle, row = sets[order][rare], row[rare]
        shared = np.bincount(shingle, minlength=len(frequency))[shingle] > 1
        self.shingle, self.row = shingle[shared], row[shared]
        by_shingle = np.argsort(self.shingle, kind="stable")
        self.rows_of = self.row[by_shingle]
        self.first, self.last = (np.searchsorted(self.shingle[by_shingle], self.shingle, side) for side in ("left", "right"))
        self.of_row = np.searchsorted(self.row, np.arange(len(counts) + 1))

    def near(self, row: int) -> np.ndarray:
        own = range(self.of_row[row], self.of_row[row + 1])
        return np.unique(np.concatenate([self.rows_of[self.first[i] : self.last[i]] for i in own])) if own else np.empty(0, np.int64)


def _spanning_links(sets, counts, sketches, name, asks, percent: int) -> list[tuple[int, int]]:
    """Links between rows of one group: enough to join all that are linked, skipping pairs already joined."""
    _, sets = np.unique(sets, return_inverse=True)
    _, label = np.unique(name, return_inverse=True)
    begins, rarest = np.cumsum(counts) - counts, _Rarest(sets, counts, percent)
    marked = np.zeros(len(sets), bool)
    links = []
    for row in np.flatnonzero(asks & (counts > 0)):
        other = rarest.near(row)
        other = other[label[other] != label[row]]
        size, sizes = counts[row], counts[other]
        other = other[(np.minimum(sizes, size) * 100 >= percent * np.maximum(sizes, size)) & (sizes > 0)]
        # six standard deviations of the estimate, which has no more independent registers than shingles
        margin = 6 * (0.25 / min(size, REGISTERS)) ** 0.5
        other = other[estimate(sketches[row], sketches[other]) >= percent / 100 - margin] if len(other) else other
        if not len(other):
            continue
        mine = sets[begins[row] : begins[row] + size]
        marked[mine] = True
        sizes = counts[other]
        firsts = np.cumsum(sizes) - sizes
        theirs = sets[np.repeat(begins[other] - firsts, sizes) + np.arange(sizes.sum())]
        common = np.add.reduceat(marked[theirs].astype(np.int64), firsts)
        marked[mine] = False
        for found in other[100 * common >= percent * (size + sizes - common)]:
            if label[found] != label[row]:
                links.append((row, found))
                label[label == label[found]] = label[row]
    return links
