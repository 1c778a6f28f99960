"""From raw documents to training tokens, one operator of the library after the other.

Every stage takes the session, the documents that the stage before it kept, and the
folder of the input tables. Its result is written and read back before the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from voltframe.llm import mixing, minhash_dedup, secret_scan, sentencepiece_codec, toxicity
from voltframe.llm.frames import stored
from voltframe.session import read_table


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity stays below the threshold."""
    lexicon = toxicity.fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.keep_harmless(docs, lexicon)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose texts have a similarity of 0.8 or more."""
    return minhash_dedup.drop_near_duplicates(docs, 0.8)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of every secret."""
    return secret_scan.mask_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return sentencepiece_codec.encode_texts(docs, sentencepiece_codec.read_model())


STAGES = [
    ("toxicity", reject_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline_{name}")
    return docs
