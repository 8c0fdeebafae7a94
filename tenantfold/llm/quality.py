"""Text quality as a sum of lookup tables: a generalised additive model with pairwise interactions.

Each text is described by a few measures of its characters, words and repeats. Every measure is cut into
bins, and boosting visits the measures in turn, each time adding a very shallow tree over one measure to
that measure's table. Then the pairs of measures that explain most of what is left get tables of their own,
grown the same way. A score is the sum of one entry per table, so the model can be read entry by entry, and
scoring a batch is a few array additions.

The model is fitted on at most ``sample_rows`` labelled texts, chosen by a hash of their ids; scoring reads
every text in full. Defined results for unusual input: a null text is scored like an empty one; repeated
rows score alike; with no usable labels, every text gets 0.5; other columns are passed through, and a column
named ``score`` is replaced.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantfold.llm import tables, words

SAMPLE_ROWS = 20_000
GOOD = 0.7

MEASURES = (
    "words", "word_bytes", "capitals", "symbols", "shouts", "bars", "digits", "line_feeds", "stops",
    "distinct_words", "distinct_triples", "echoes",
)


def _share(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


_CAPITALS, _SMALL = _share(bytes(range(65, 91))), _share(bytes(range(97, 123)))
_COUNTED = {
    "symbols": _share(b"#$%&*<>{}[]~^_=\\/+@"), "shouts": _share(b"!?"), "bars": _share(b"|"),
    "digits": _share(b"0123456789"), "line_feeds": _share(b"\n"), "stops": _share(b".,;:"),
}


def measures(texts: pa.Array) -> np.ndarray:
    """A row per text, with a column for each of :data:`MEASURES`."""
    data, offsets = words.buffer(texts)
    starts, stops, counts = words.spans(data, offsets)
    hashes = words.hashes(data, starts, stops)
    row, _ = words.places(counts)
    total = np.maximum(counts, 1)

    def per_text(table: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(table[data], dtype=np.int64)])
        return sums[offsets[1:]] - sums[offsets[:-1]]

    def distinct(runs: np.ndarray, rows: np.ndarray) -> np.ndarray:
        _, first = np.unique(words.mix(runs + rows.astype(np.uint64)), return_index=True)
        return np.bincount(rows[first], minlength=len(counts))

    triples = words.runs(hashes, 3)
    whole = np.flatnonzero(row[: len(triples)] == row[2:]) if len(triples) else np.empty(0, int)
    echo = row[1:][(hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])]
    capitals = per_text(_CAPITALS)
    columns = {
        "words": np.log1p(counts),
        "word_bytes": np.bincount(row, stops - starts, len(counts)) / total,
        "capitals": capitals / np.maximum(capitals + per_text(_SMALL), 1),
        "distinct_words": distinct(hashes, row) / total,
        "distinct_triples": distinct(triples[whole], row[whole]) / np.maximum(counts - 2, 1),
        "echoes": np.bincount(echo, minlength=len(counts)) / total,
    } | {name: per_text(table) / total for name, table in _COUNTED.items()}
    return np.stack([columns[name] for name in MEASURES], axis=1)


@dataclass
class AdditiveModel:
    """Bin edges of each measure, a table for each measure, and tables for pairs of measures."""

    start: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def bins(self, values: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, values[:, i], "right") for i, e in enumerate(self.edges)], axis=1)

    def score(self, values: np.ndarray) -> np.ndarray:
        """The probability of a good text, for rows of measures."""
        total = np.full(len(values), self.start)
        if self.edges:
            at = self.bins(values)
            for i, table in enumerate(self.tables):
                total += table[at[:, i]]
            for (i, j), table in self.pairs.items():
                total += table[at[:, i], at[:, j]]
        return 1 / (1 + np.exp(-total))


def fit(
    values: np.ndarray, good: np.ndarray, bins: int = 32, rounds: int = 150, pairs: int = 4, rate: float = 0.1
) -> AdditiveModel:
    """Boost tables for rows of measures with labels 0 and 1."""
    if len(good) == 0 or good.min() == good.max():
        return AdditiveModel(0.0 if len(good) == 0 else float(np.log((good.sum() + 1) / (len(good) - good.sum() + 1))))
    mean = good.mean()
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in values.T]
    model = AdditiveModel(float(np.log(mean / (1 - mean))), edges, [np.zeros(len(e) + 1) for e in edges])
    at, total = model.bins(values), np.full(len(good), model.start)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return good - chance, chance * (1 - chance)

    for _ in range(rounds):
        for i, table in enumerate(model.tables):
            step = rate * _two_cuts(*(np.bincount(at[:, i], w, len(table)) for w in slopes()))
            table += step
            total += step[at[:, i]]

    def sums(i: int, j: int) -> list[np.ndarray]:
        shape = len(model.tables[i]), len(model.tables[j])
        return [np.bincount(at[:, i] * shape[1] + at[:, j], w, shape[0] * shape[1]).reshape(shape) for w in slopes()]

    gains = {(i, j): _quadrants(*sums(i, j))[0] for i, j in combinations(range(len(edges)), 2)}
    for pair in sorted(gains, key=gains.get, reverse=True)[:pairs]:
        model.pairs[pair] = np.zeros([len(model.tables[i]) for i in pair])
    for _ in range(rounds // 3):
        for (i, j), table in model.pairs.items():
            step = rate * _quadrants(*sums(i, j))[1]
            table += step
            total += step[at[:, i], at[:, j]]
    return model


_CALM = 5.0  # added to every leaf's weight, so that leaves with few rows stay near 0


def _two_cuts(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The values, per bin, of the tree with the best cut and then the best further cut."""
    cuts = [0, len(slope)]
    for _ in range(2):
        best = (1e-9, None)
        for a, b in zip(cuts, cuts[1:]):
            s, w = np.cumsum(slope[a:b]), np.cumsum(weight[a:b])
            if b - a > 1:
                gain = s[:-1] ** 2 / (w[:-1] + _CALM) + (s[-1] - s[:-1]) ** 2 / (w[-1] - w[:-1] + _CALM) - s[-1] ** 2 / (w[-1] + _CALM)
                best = max(best, (float(gain.max()), a + 1 + int(gain.argmax())), key=lambda x: x[0])
        if best[1] is None:
            break
        cuts = sorted([*cuts, best[1]])
    return np.concatenate([np.full(b - a, slope[a:b].sum() / (weight[a:b].sum() + _CALM)) for a, b in zip(cuts, cuts[1:])])


def _quadrants(slope: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """Gain and values of the best tree that cuts both measures once."""
    if min(slope.shape) < 2:
        return 0.0, np.zeros(slope.shape)
    corner = [np.cumsum(np.cumsum(x, 0), 1) for x in (slope, weight)]
    parts = []
    for c in corner:
        a, left, top = c[:-1, :-1], c[:-1, -1:], c[-1:, :-1]
        parts.append(np.stack([a, left - a, top - a, c[-1, -1] - left - top + a]))
    leaves = parts[0] / (parts[1] + _CALM)
    gain = (parts[0] * leaves).sum(0)
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    out = np.empty(slope.shape)
    out[: i + 1, : j + 1], out[: i + 1, j + 1 :], out[i + 1 :, : j + 1], out[i + 1 :, j + 1 :] = leaves[:, i, j]
    return float(gain[i, j]), out


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> AdditiveModel:
    """Fit on up to ``sample_rows`` rows of ``labels`` (doc_id, quality) whose text is in ``docs``."""
    chosen = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    texts = docs.select(F.col("doc_id").alias("id"), "text").join(F.broadcast(chosen), F.col("id") == F.col("doc_id"))
    shape = ", ".join(f"{name} double" for name in ("good", *MEASURES))
    rows = texts.select("text", "quality").mapInArrow(_labelled, shape).toPandas().to_numpy()
    rows = rows[np.lexsort(rows.T)]  # the order in which tasks end must not change the model
    return fit(rows[:, 1:], rows[:, 0])


def score_texts(docs: DataFrame, model: AdditiveModel, text_col: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with ``score``, the probability that a text is good."""
    rest = [c for c in docs.columns if c != "score" and (keep_text or c != text_col)]
    rows = docs.select(F.struct(F.lit(0).alias("_"), *(c for c in rest if c != text_col)).alias("row"), F.col(text_col).alias("text"))
    shape = f"row {dict(rows.dtypes)['row']}" + ", text string" * keep_text + ", score double"
    scored = rows.mapInArrow(lambda batches: _scored(batches, model, keep_text), shape)
    return scored.select(*(F.col("text" if c == text_col else f"row.`{c}`").alias(c) for c in rest), "score")


def keep_good(docs: DataFrame, model: AdditiveModel, threshold: float = GOOD) -> DataFrame:
    """``docs`` without the texts that score below ``threshold``."""
    plain = tables.unclashing(docs, "text")
    return score_texts(plain, model).where(F.col("score") >= threshold).drop("score").toDF(*docs.columns)


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """Whether a document belongs to the quarter whose labels are never learnt from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def trained_on(spark: SparkSession, root: str) -> AdditiveModel:
    """The model of a dataset folder, fitted on its labels outside the held-out quarter."""
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", "quality").where(~held_out())
    return train(tables.documents(spark, root), labels)


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document, by a model that has not seen the labels of the held-out quarter."""
    docs = tables.documents(spark, root).select("doc_id", "text")
    scored = score_texts(docs, trained_on(spark, root), keep_text=False)
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted")
    )


def _labelled(batches):
    for batch in words.slices(batches):
        columns = [batch.column("quality").to_numpy().astype(float), *measures(batch.column("text")).T]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in map(np.ascontiguousarray, columns)], ["good", *MEASURES])


def _scored(batches, model: AdditiveModel, keep_text: bool):
    for batch in words.slices(batches):
        score = pa.array(model.score(measures(batch.column("text"))))
        kept = ["row", "text"] if keep_text else ["row"]
        yield pa.RecordBatch.from_arrays([*map(batch.column, kept), score], [*kept, "score"])
