"""The pipeline over the small tables: every stage takes effect and the result can be decoded."""

from __future__ import annotations

import os

import corpus_pipeline
from voltframe.llm.sentencepiece_codec import decode_tokens, read_model


def test_stages_in_turn(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    seen = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stage(spark, docs, sf001)
        if name != "tokens":
            assert docs.columns == before.columns
        docs = spark.createDataFrame(docs.toPandas(), docs.schema)
        seen.append(docs.count())
    toxic, unique, masked, mixed, tokens = seen[1:]
    assert seen[0] > toxic > unique == masked and mixed == tokens > 0
    assert decode_tokens(docs, read_model()).where("text is null").count() == 0
