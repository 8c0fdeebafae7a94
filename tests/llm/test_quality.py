"""The additive model: held-out accuracy, measures of odd texts, and defined results without labels."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tenantfold.llm import quality


def test_measures_count_what_they_say():
    texts = pa.array(["One two\ntwo. | #", None, "", "  ", "word " * 50_000, "ÄÖ é"])
    got = dict(zip(quality.MEASURES, quality.measures(texts).T))
    assert got["words"][0] == pytest.approx(np.log(6))
    assert got["distinct_words"].tolist() == [1.0, 0, 0, 0, 1 / 50_000, 1.0]
    assert got["echoes"][4] == pytest.approx(49_999 / 50_000)
    assert got["capitals"][0] == pytest.approx(1 / 9)
    assert np.isfinite(quality.measures(texts)).all()


def test_pairs_learn_what_single_tables_cannot():
    rng = np.random.default_rng(1)
    values = rng.random((4000, 3))
    good = ((values[:, 0] > 0.5) ^ (values[:, 1] > 0.5)).astype(float)
    model = quality.fit(values[:3000], good[:3000])
    assert ((model.score(values[3000:]) > 0.5) == good[3000:]).mean() > 0.95


def test_without_labels(spark):
    assert quality.fit(np.empty((0, 12)), np.empty(0)).score(np.zeros((1, 12))).tolist() == [0.5]
    docs = spark.createDataFrame([(1, None, "x"), (None, "", "y")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    got = quality.score_texts(docs, quality.train(docs, labels)).collect()
    assert [r.score for r in got] == [0.5, 0.5] and got[0].__fields__ == ["doc_id", "text", "score"]


def test_held_out_accuracy(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = quality.scored_documents(spark, sf001).where("held_out").join(labels, "doc_id").select("predicted", "quality").toPandas()
    assert len(rows) > 50
    assert (rows.predicted == rows.quality).mean() > 0.97
    assert quality.scored_documents(spark, sf001).where(F.col("score").isNull()).count() == 0
