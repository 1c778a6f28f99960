"""Language-model scores: exact counts and baseline, a proper distribution, and held-out gain."""

from __future__ import annotations

import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from voltframe.llm.language_model import (
    FEWEST_CONTEXTS,
    STRENGTH,
    Bucket,
    Corpus,
    Totals,
    draw_tables,
    language_model_report,
    score_texts,
)


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def test_counts_baseline_and_gain(spark, sf001):
    docs = {r["doc_id"]: r["text"] for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).collect()}
    held = {i for i in docs if zlib.crc32(str(i).encode()) % 5 == 1}
    count = Counter(t for i, text in docs.items() if i not in held for t in tokens(text))
    total, words = sum(count.values()), len(count)
    got = language_model_report(spark, sf001).collect()
    assert {r["doc_id"] for r in got} == set(docs) and len(got) == len(docs)
    for r in got:
        found = tokens(docs[r["doc_id"]])
        base = sum(math.log10((count[t] + 0.5) / (total + 0.5 * (words + 1))) for t in found)
        assert (r["n_tokens"], r["train_tokens"], r["held_out"]) == (len(found), total, r["doc_id"] in held)
        assert r["n_known"] == sum(count[t] > 0 for t in found)
        assert r["base_score"] == pytest.approx(base, rel=1e-9) and r["score"] < 0
    new = [r for r in got if r["held_out"]]
    assert sum(r["score"] for r in new) > sum(r["base_score"] for r in new) + 0.02 * sum(r["n_tokens"] for r in new)


def test_probabilities_add_up():
    """After a sweep, the known words and the unknown one have a probability of 1 in every context."""
    pairs, context = np.array([3, 1, 2, 1]), np.array([0, 1, 2, 1, 0, 2, 2], np.uint16)
    bucket = Bucket(0, pairs, np.full(4, -1, np.int16), context, np.array([50, 3, 1, 7, 2, 2, 0]))
    customers = np.bincount(context, weights=bucket.count, minlength=FEWEST_CONTEXTS)
    corpus, history = Corpus(65, 4, customers, np.zeros(0), 0.7, 0.6), []
    for _ in range(3):
        *_, (tables, seats, parent_tables) = bucket.sweeps(corpus, history)
        sums = np.bincount(context, weights=tables, minlength=FEWEST_CONTEXTS)
        history.append(Totals(sums, float(parent_tables.sum()), np.zeros(0), np.zeros(0)))
    parent = bucket.parent(corpus, history[-1], seats, parent_tables)
    unknown = bucket.parent(corpus, history[-1], 0, 0)
    assert parent.sum() + unknown == pytest.approx(1)
    for c in range(3):
        own = context == c
        back = (STRENGTH + corpus.discount * sums[c]) / (STRENGTH + customers[c])
        kept = (bucket.count[own] - corpus.discount * tables[own]).sum() / (STRENGTH + customers[c])
        assert kept + back * (parent.sum() + unknown) == pytest.approx(1)


def test_odd_rows(spark):
    rows = [(None, "x y", False), (1, "x y", False), (1, "x y", False), (2, "long " * 50_000, True), (3, None, True)]
    got = score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")).collect()
    assert sorted((str(r["doc_id"]), r["n_tokens"]) for r in got) == [("1", 3), ("1", 3), ("2", 50_001), ("3", 1), ("None", 3)]
    assert score_texts(spark.createDataFrame([], "doc_id long, text string, held_out boolean")).count() == 0
    assert score_texts(spark.createDataFrame(rows[3:], "doc_id long, text string, held_out boolean")).where(F.col("score") == 0).count() == 2


def test_tables_follow_their_distribution():
    """Against seats drawn customer by customer and weighted by how likely the sequence is."""
    draw = np.random.default_rng(0)
    d, pull = 0.6, 0.7
    weight = {1: np.prod([k - d for k in range(1, 4)])}
    weight[2] = 4 * (1 - d) * (2 - d) * pull + 3 * (1 - d) ** 2 * pull
    weight[3], weight[4] = 6 * (1 - d) * pull**2, pull**3
    found = Counter(draw_tables(np.full(200_000, 4), np.full(200_000, pull), d, draw).tolist())
    for t, w in weight.items():
        assert found[t] / 200_000 == pytest.approx(w / sum(weight.values()), abs=0.01)
    large = draw_tables(np.full(100, 5_000_000), np.full(100, 0.5), d, draw)
    assert (large >= 1).all() and large.mean() < 60
