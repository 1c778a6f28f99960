"""Near-duplicate components against all pairs of full sets."""

from __future__ import annotations

import os
import random
import re

import pytest

import corpus_pipeline
from voltframe.llm.graph import components
from voltframe.llm.minhash_dedup import drop_near_duplicates, find_near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0d]+")


def shingles(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def brute_force(rows, percent=85):
    sets = {i: shingles(t) for i, t in rows}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {i: (len(sets[i]), root(i)) for i in ids}


def made_up_rows():
    draw = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    base = [draw.choices(words, k=150) for _ in range(12)]
    rows = []
    for i in range(240):
        text = list(base[i % 12] if i % 2 else base[0])
        for _ in range(draw.randrange(5)):
            text[draw.randrange(150)] = draw.choice(words)
        rows.append((i, " ".join(text)))
    odd = ["", None, " \n", "One two", "one  TWO", "one two three", "É one two three four", "é one two three four", "x " * 60_000]
    return rows + [(1000 + i, t) for i, t in enumerate(odd)]


def test_components_match_all_pairs(spark):
    rows = made_up_rows()
    got = find_near_duplicates(spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, posts int"))
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got.collect()}
    assert found == brute_force(rows)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got.collect())


def test_similarity_can_be_chosen(spark):
    """Copies between 0.80 and 0.85 are linked at 0.8 only."""
    rows = made_up_rows() + [(2000 + i, " ".join(f"{i // 2}v{k + i % 2 * 11}" for k in range(104))) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for percent in (80, 85):
        found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in find_near_duplicates(docs, percent / 100).collect()}
        assert found == brute_force(rows, percent)
        assert (found[2001][1] == 2000) == (percent == 80)


def test_pipeline_drops_copies_from_080(spark):
    texts = [" ".join(f"v{k + shift}" for k in range(104)) for shift in (0, 11)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r["doc_id"] for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()] == [0]


def test_documents_match_all_pairs(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in find_near_duplicates(docs).collect()}
    assert found == brute_force([(r["doc_id"], r["text"]) for r in docs.collect()])


def test_one_of_each_group_stays(spark):
    rows = [(2, "a b c"), (1, "A b c"), (3, "d"), (None, "d"), (4, None), (5, "e f"), (5, "e f")]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r["doc_id"]) for r in kept)) == ["1", "3", "4", "5", "None"]
    assert find_near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("links", [[], [(1, 1)], [(i, i + 1) for i in range(60)], [(9, i) for i in range(8)] + [(70, 60)]])
def test_components_of_links(spark, links):
    found = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    if len(links) == 60:
        assert found == {i: 0 for i in range(61)}
    elif len(links) > 1:
        assert found == {i: 0 for i in [*range(8), 9]} | {60: 60, 70: 60}
    else:
        assert found == {}
