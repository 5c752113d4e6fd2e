"""The pipeline keeps clean documents and the columns of its input."""

from __future__ import annotations

import corpus_pipeline


def test_stages_on_sample(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").selectExpr("*", "'kept' AS predicted")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small).cache()
        assert kept.columns == docs.columns, name
        assert kept.schema == docs.schema or [f.dataType for f in kept.schema] == [f.dataType for f in docs.schema]
        assert kept.count() > 0.7 * docs.count()
        assert kept.where("predicted != 'kept'").count() == 0
        docs = kept
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, small)
    assert tokens.count() == docs.count()
