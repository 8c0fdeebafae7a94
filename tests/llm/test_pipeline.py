"""The whole way from documents to token blocks."""

from __future__ import annotations

import corpus_pipeline


def test_stages_take_effect(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    docs, counts = documents, [documents.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001)
        assert docs.columns == documents.columns
        docs = docs.checkpoint()
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] > counts[3] == counts[4]

    encoded = corpus_pipeline.run(spark, sf001).orderBy("start").collect()
    assert len(encoded) == counts[4]
    assert [r.start for r in encoded[1:]] == [r.start + r.n_tokens for r in encoded[:-1]]
    source = {r.doc_id: r.source for r in docs.select("doc_id", "source").collect()}
    assert {r.doc_id for r in encoded} == set(source)
    assert [source[r.doc_id] for r in encoded] == [r.source for r in docs.select("source").collect()]
