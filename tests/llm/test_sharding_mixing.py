"""Shards and mixtures against their defining properties, on rows built here."""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from voltframe.llm.mixing import mix, mixed_documents
from voltframe.llm.sharding import assign_shards

SCHEMA = "doc_id long, text string, source string, bucket string, rank int"


def rows():
    out = [(i, "word " * (i % 37), "hot" if i % 3 else f"s{i % 5}", "b", 1) for i in range(900)]
    out += [(None, None, None, "b", 1), (5, "é" * 10, None, None, None), (5, "é" * 10, None, None, None)]
    return out + [(10_000, "long " * 30_000, "s1", "b", 2)]


def test_shards_hold_the_same_mixture(spark):
    docs = spark.createDataFrame(rows(), SCHEMA)
    got = assign_shards(docs, 8).collect()
    assert len(got) == len(rows())
    counts = Counter(r["shard"] for r in got)
    assert set(counts) == set(range(8)) and max(counts.values()) - min(counts.values()) <= 1
    for shard, n in counts.items():
        assert sorted(r["slot"] for r in got if r["shard"] == shard) == list(range(n))
    sources = Counter((r["source"], r["shard"]) for r in got)
    for source, n in Counter(r["source"] for r in got).items():
        assert all(abs(sources[source, shard] - n / 8) <= 2 for shard in range(8))
    want = Counter((r[0], len((r[1] or "").encode()) + 1, zlib.crc32((r[1] or "").encode())) for r in rows())
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in got) == want


def test_small_sources_spread_over_all_shards(spark):
    many = [(i, "word", f"s{i}" if i < 800 else "large", None, None) for i in range(4_000)]
    got = assign_shards(spark.createDataFrame(many, SCHEMA), 8).where("source != 'large'").groupBy("shard").count().collect()
    assert len(got) == 8 and all(60 <= r["count"] <= 140 for r in got)


def water_fill(sizes, weights, epochs):
    target, held = {}, set()
    while True:
        rest = sum(sizes.values()) - sum(epochs * sizes[s] for s in held)
        free = sum(weights[s] for s in sizes if s not in held)
        target = {s: epochs * sizes[s] if s in held else rest * weights[s] / free for s in sizes}
        above = {s for s in sizes if target[s] > epochs * sizes[s] + 1e-9}
        if not above:
            return target
        held |= above


def least_miss(parts, target):
    """How near whole repetitions and any choice of the documents come to the target."""
    sums = 1
    for size in parts:
        sums |= sums << size
    rest = target % sum(parts) if sum(parts) else 0
    return min(abs(rest - i) for i, bit in enumerate(reversed(bin(sums)[2:])) if bit == "1")


@pytest.mark.parametrize("share", [0.3, 0.7])
def test_a_very_long_document_leaves_no_gap(spark, share):
    """Sources of one text with 60,000 words and 400 with 100 words."""
    texts = [(1000 * s + i, "word " * (100 if i else 60_000), f"s{s}") for s in range(8) for i in range(401)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, source string")
    got = mix(docs, weight=F.lit(1), share=share).groupBy("source").agg(F.sum("taken").alias("taken")).collect()
    assert len(got) == 8 and all(abs(r["taken"] - share * 100_000) <= 100 for r in got)


def test_mix_meets_water_filled_targets(spark):
    docs = spark.createDataFrame(rows(), SCHEMA)
    got = mix(docs, weight=F.col("source_rank") % 3 + 1).collect()
    assert len(got) == len(rows())
    sizes = defaultdict(int)
    for r in rows():
        sizes[r[2]] += len(re.findall(r"[^\x20\x09-\x0d]+", r[1] or ""))
    order = sorted((s for s in sizes if s is not None)) + [None]
    target = water_fill(sizes, {s: i % 3 + 1 for i, s in enumerate(order)}, 3)
    taken = defaultdict(int)
    for r in got:
        assert r["source_size"] == sizes[r["source"]]
        assert r["target"] == pytest.approx(target[r["source"]])
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[r["source"]] += r["taken"]
    for s in sizes:
        parts = [r["size"] for r in got if r["source"] == s]
        assert abs(taken[s] - target[s]) <= 2 + least_miss(parts, target[s])
    again = mix(docs.repartition(7), weight=F.col("source_rank") % 3 + 1).collect()
    assert sorted(map(str, again)) == sorted(map(str, got))


def test_mixed_documents_repeat_rows(spark):
    docs = spark.createDataFrame([(i, "a b c", "x" if i else "y") for i in range(40)], "doc_id long, text string, source string")
    out = Counter(r["doc_id"] for r in mixed_documents(docs, weight=F.lit(1)).collect())
    assert out[0] == 3 and 36 <= sum(n for i, n in out.items() if i) <= 38


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert assign_shards(docs).count() == 0
    assert mix(docs).count() == 0
