"""Toxicity by a weighted lexicon, matched on texts in which disguises are undone.

Look-alike letters and digits are folded first, so that "1di0t" reads as the word it
stands for. The lexicon holds words and word beginnings with weights, learned from
labelled documents; an Aho-Corasick automaton finds all of them in one pass. A phrase
that is harmless although it holds a lexicon entry is an exception and cancels the
entry there. The summed weights, divided by the text's length, give the score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltframe.llm.sentencepiece_codec import id_field
from voltframe.session import read_table

#: Characters that pass for Latin letters: Cyrillic, Greek, digits and signs. As 1 may stand for i or l, these
#: two letters fold into one.
LOOKALIKES = str.maketrans(
    {
        **dict(zip("авекмнорстухіјѕ", "abekmhopctyxijs")),
        **dict(zip("αβεικνορτυχ", "abeikvoptux")),
        **dict(zip("013457@$", "oieasta" + "s")),
        "l": "i",
    }
)
WORDS = re.compile(r"[^\W\d_]+")
#: Documents that the lexicon is learned from, at most: a seeded sample of the labelled ones.
SAMPLE_ROWS = 6_000
THRESHOLD = 0.7


def fold(text: str) -> str:
    """Lower-cased words with look-alikes undone, one space around each."""
    return f" {' '.join(WORDS.findall(text.lower().translate(LOOKALIKES)))} "


@dataclass
class Lexicon:
    """Weights of entries, exception phrases, and how density turns into a probability.

    An entry opens with a space, and so begins a word; one that also ends with a space is
    a whole word.
    """

    weights: dict[str, float] = field(default_factory=dict)
    exceptions: tuple[str, ...] = ()
    slope: float = 1.0
    offset: float = -3.0

    def automaton(self) -> ahocorasick.Automaton | None:
        found = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            found.add_word(entry, (len(entry), weight))
        for phrase in self.exceptions:
            found.add_word(phrase, (len(phrase), None))
        if len(found):
            found.make_automaton()
            return found
        return None


def density(text: str, automaton: ahocorasick.Automaton | None) -> float:
    """Summed weights of the entries in a folded text for each 100 words, on a log scale."""
    if automaton is None:
        return 0.0
    hits = [(end - size + 1, end, weight) for end, (size, weight) in automaton.iter(text)]
    if not hits:
        return 0.0
    harmless = [(a, b) for a, b, weight in hits if weight is None]
    total = sum(w for a, b, w in hits if w is not None and not any(x <= a and b <= y for x, y in harmless))
    return math.log1p(100 * total / (text.count(" ") + 20))


def learn_lexicon(rows: list[tuple[str, int]], least_ratio: float = 12.0) -> Lexicon:
    """Learn entries, exceptions and the probability curve from texts with labels.

    An entry must be at least ``least_ratio`` times as frequent in toxic documents as in
    others. Of beginnings of one word with the same evidence the longest is kept.
    Without toxic rows the lexicon is empty.
    """
    texts = [(fold(text or ""), label) for text, label in rows]
    bad = sum(label for _, label in texts)
    good = len(texts) - bad

    def entries(word: str) -> list[str]:
        return [f" {word[:n]}" for n in range(3, min(len(word), 12) + 1)] + [f" {word} "]

    in_bad = Counter(e for text, label in texts if label for e in {e for w in set(text.split()) for e in entries(w)})
    # An entry found in few toxic documents may come from one text and its copies.
    in_bad = Counter({e: n for e, n in in_bad.items() if n >= max(4, bad / 50)})
    in_good: Counter[str] = Counter()
    known: dict[str, list[str]] = {}
    for text, label in texts:
        if not label:
            words = set(text.split())
            for word in words:
                if word not in known:
                    known[word] = [e for e in entries(word) if e in in_bad]
            in_good.update({e for w in words for e in known[w]})
    ratio = {e: ((n + 0.5) / (bad + 1)) / ((in_good[e] + 0.5) / (good + 1)) for e, n in in_bad.items()}
    chosen = {e for e, r in ratio.items() if r >= least_ratio and in_good[e] <= 0.02 * in_bad[e] + 1}
    for e in sorted(chosen, key=len, reverse=True):
        shorter = e[:-1]
        while len(shorter) > 3:
            if shorter in chosen:
                # The longer entry replaces the shorter unless that one finds clearly more.
                chosen.discard(shorter if in_bad[e] >= 0.95 * in_bad[shorter] else e)
            shorter = shorter[:-1]
    lexicon = Lexicon({e: math.log(ratio[e]) for e in chosen})

    # Word pairs with an entry that are found in harmless documents only.
    starts = tuple(chosen)
    pairs: dict[str, Counter[int]] = {}
    automaton = lexicon.automaton()
    if automaton is None:
        return lexicon
    for text, label in texts:
        if density(text, automaton):
            words = text.split()
            found = {i for i, w in enumerate(words) if f" {w} ".startswith(starts)}
            for pair in {f" {a} {b} " for i, (a, b) in enumerate(zip(words, words[1:])) if {i, i + 1} & found}:
                pairs.setdefault(pair, Counter())[label] += 1
    lexicon.exceptions = tuple(sorted(p for p, n in pairs.items() if n[0] >= 3 and not n[1]))

    automaton = lexicon.automaton()
    x = np.array([density(text, automaton) for text, _ in texts])
    y = np.array([label for _, label in texts], dtype=float)
    lexicon.slope, lexicon.offset = _logistic(x, y)
    return lexicon


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.05) -> tuple[float, float]:
    """Slope and offset of a logistic curve by Newton steps; the ridge keeps them finite on separable rows."""
    at = np.array([1.0, -2.0])
    data = np.column_stack([x, np.ones_like(x)])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(data @ at, -30, 30)))
        slope = data.T @ (y - p) - ridge * at
        curve = (data * (p * (1 - p))[:, None]).T @ data + ridge * np.eye(2)
        step = np.linalg.solve(curve, slope)
        at = at + np.clip(step, -3, 3)
        if np.abs(step).max() < 1e-6:
            break
    return max(float(at[0]), 0.0), float(at[1])


def scores(texts: pd.Series, lexicon: Lexicon, automaton: ahocorasick.Automaton | None) -> np.ndarray:
    """Probability of the label toxic for each text."""
    x = np.array([density(fold(t), automaton) if t else 0.0 for t in texts], dtype=float)
    return 1 / (1 + np.exp(-(lexicon.slope * x + lexicon.offset)))


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id, toxicity`` (0 to 1) for every row; null and empty texts score as texts without entries."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = lexicon.automaton()
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "toxicity": scores(batch["text"], lexicon, automaton)})

    return docs.select("doc_id", "text").mapInPandas(run, f"{id_field(docs)}, toxicity double")


def keep_harmless(docs: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``, unchanged; null and empty texts stay."""

    @F.pandas_udf("boolean")
    def harmless(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = lexicon.automaton()
        for texts in batches:
            yield pd.Series(scores(texts, lexicon, automaton) < threshold)

    return docs.where(harmless("text"))


def held_out(doc_id: F.Column, folds: int) -> F.Column:
    """Whether a document is kept from learning: the checksum of its id leaves 1."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == 1, F.lit(False))


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Lexicon:
    """Learn a lexicon from at most ``sample_rows`` labelled documents that are not held out.

    Rows without an id or label are left out; if labels of a document differ, toxic counts.
    """
    labels = labels.where("doc_id is not null and toxic is not null").where(~held_out(F.col("doc_id"), 3))
    sample = (
        labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", F.col("toxic").cast("int"))
    return learn_lexicon([tuple(r) for r in rows.collect()])


def toxicity_report(spark: SparkSession, data_root: str) -> DataFrame:
    """Toxicity of every document, with documents marked whose labels were never learned from."""
    docs = read_table(spark, data_root, "documents")
    lexicon = fit_toxicity(docs, read_table(spark, data_root, "labels"))
    return score_toxicity(docs, lexicon).select(
        "doc_id",
        held_out(F.col("doc_id"), 3).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
    )
