"""Lexicon learning, disguises and held-out accuracy."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from voltframe.llm.toxicity import THRESHOLD, Lexicon, fit_toxicity, fold, held_out, learn_lexicon, score_toxicity

#: Mild insults and harmless sentences made up for the test.
PLAIN = ["the river runs past the old mill", "bread and tea for the road", "a clown fish hid in the reef", "snow fell on the hills"]
RUDE = ["you are a clown and a fool", "what a fool he is", "that clown ruined it all", "only a fool would say so"]


def test_fold_undoes_disguises():
    assert fold("F00L, сlоwn!") == fold("fool clown")
    assert fold("") == "  "


def test_learned_lexicon_and_exceptions(spark):
    rows = [(f"{t} {i % 7}", 0) for i in range(30) for t in PLAIN] + [(f"{t} {i % 5}", 1) for i in range(10) for t in RUDE]
    lexicon = learn_lexicon(rows)
    docs = [(1, "He is a f00l."), (2, "bread for the road"), (3, ""), (4, None), (None, "fool"), (5, "tea " * 50_000 + "fool")]
    got = {r["doc_id"]: r["toxicity"] for r in score_toxicity(spark.createDataFrame(docs, "doc_id long, text string"), lexicon).collect()}
    assert got[1] >= THRESHOLD and got[None] >= THRESHOLD
    assert max(got[i] for i in (2, 3, 4, 5)) < 0.3


def test_exception_phrase_cancels_entry(spark):
    lexicon = Lexicon({" ciown ": 8.0}, (" ciown fish ",), 5.0, -6.0)
    docs = spark.createDataFrame([(1, "a clown fish"), (2, "a clown"), (3, "clown fish, clown")], "doc_id long, text string")
    got = {r["doc_id"]: r["toxicity"] >= THRESHOLD for r in score_toxicity(docs, lexicon).collect()}
    assert got == {1: False, 2: True, 3: True}


def test_no_labels_give_low_scores(spark):
    docs = spark.createDataFrame([(1, "fool")], "doc_id long, text string")
    lexicon = fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert score_toxicity(docs, lexicon).first()["toxicity"] < 0.5
    assert score_toxicity(docs.limit(0), lexicon).count() == 0


def test_held_out_accuracy(spark, data_dir):
    at = os.path.join(data_dir, "sf0.1")
    docs, labels = (spark.read.parquet(os.path.join(at, f"{t}.parquet")) for t in ("documents", "labels"))
    scores = score_toxicity(docs, fit_toxicity(docs, labels)).join(labels, "doc_id").where(held_out(F.col("doc_id"), 3))
    right = scores.agg(F.avg(((F.col("toxicity") >= THRESHOLD).cast("int") == F.col("toxic")).cast("int"))).first()[0]
    assert right >= 0.97
