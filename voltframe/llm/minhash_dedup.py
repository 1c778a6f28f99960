"""Near-duplicate documents by an inverted join over MinHash signature coordinates.

A document is the set of its word shingles. Its signature has one minimum hash per
coordinate, and two documents agree on a coordinate with the probability of their
Jaccard similarity. Documents are posted under the coordinate-value pairs of a short
prefix of the signature; similar documents all but surely meet there. Of the other
coordinates one bit each is kept. They are skipped until two documents have met, and
then counted: only pairs with enough colliding bits go on to the full sets, which
confirm every link.

Equal sets are one class from the start. In each posting list all members first meet
the member that collides most elsewhere, the middle of a family of copies; then only
members of different components still have to meet. A large family therefore costs a
pair per member, not a pair per pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltframe.llm.frames import free_name, pieces, stored
from voltframe.llm.graph import components
from voltframe.session import read_table

SHINGLE = 5
#: Least similarity of a link, unless another is asked for.
SIMILARITY = 0.85
#: Chance that two documents at the least similarity share no posted coordinate.
POST_MISS = 1 / 50_000
#: Coordinates of which one bit is kept, in words of 64.
WORDS = 8
#: Chance that too few kept bits of two documents at the least similarity collide.
BIT_MISS = 1 / 2_500

_draw = np.random.default_rng(5)
_POSITION = _draw.integers(1, 2**63, SHINGLE, dtype=np.uint64) | np.uint64(1)
_BIT = (_draw.integers(1, 2**32, 64 * WORDS, dtype=np.uint32) | np.uint32(1))[:, None]
_POST_SEED = 6
BITS = [f"bits_{i}" for i in range(WORDS)]


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a text.

    Words are runs of characters other than ASCII white space, with A to Z lower-cased.
    Fewer words than a shingle has count as one; no words give an empty set.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    width = min(SHINGLE, len(words))
    parts = len(words) - width + 1
    mixed = np.full(parts, np.uint64(width))
    for i in range(width):
        mixed += hashes[i : i + parts] * _POSITION[i]
    mixed ^= mixed >> np.uint64(31)
    mixed *= np.uint64(0x9E3779B97F4A7C15)
    return np.unique(mixed ^ (mixed >> np.uint64(29)))


def posted_coordinates(similarity: float) -> int:
    """How many coordinates are posted, so that similar documents meet on one of them."""
    return max(1, math.ceil(math.log(POST_MISS) / math.log(max(1 - similarity, POST_MISS))))


def least_matches(similarity: float) -> int:
    """Colliding bits that keep a pair; a bit collides if the coordinate does, and else half of the time."""
    bits, chance = 64 * WORDS, (1 + similarity) / 2
    below = 0.0
    for n in range(bits + 1):
        below += math.comb(bits, n) * chance**n * (1 - chance) ** (bits - n)
        if below > BIT_MISS:
            return n
    return bits


def post_factors(count: int) -> np.ndarray:
    """Odd factors that mix the shingles for each posted coordinate."""
    draw = np.random.default_rng(_POST_SEED)
    return (draw.integers(1, 2**63, count, dtype=np.uint64) | np.uint64(1))[:, None]


def signature(shingles: np.ndarray, factors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest hashes on the posted coordinates, and one bit of the smallest hash on each other one."""
    posts = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    least = np.full(len(_BIT), np.iinfo(np.uint32).max, np.uint32)
    for i in range(0, len(shingles), 1024):
        part = shingles[i : i + 1024]
        mixed = part * factors
        posts = np.minimum(posts, (mixed ^ (mixed >> np.uint64(32))).min(axis=1))
        least = np.minimum(least, ((part >> np.uint64(32)).astype(np.uint32) * _BIT).min(axis=1))
    # A second mix makes the kept bit independent of how small the minimum is.
    bit = (least * np.uint32(0x9E3779B1)) >> np.uint32(31)
    return posts.view(np.int64), np.packbits(bit.astype(np.uint8)).view(np.int64)


def sketch(docs: DataFrame, coordinates: int) -> DataFrame:
    """``doc_id, n_shingles, set_hash, set_sum, posts`` and the kept bits per row; equal sets have equal hashes."""
    factors = post_factors(coordinates)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in pieces(batches):
            sets = [shingle_set(t) for t in batch["text"]]
            signatures = [signature(s, factors) for s in sets]
            bits = np.array([b for _, b in signatures]).reshape(-1, WORDS)
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(s) for s in sets],
                    "set_hash": [int(np.bitwise_xor.reduce(s).view(np.int64)) if len(s) else 0 for s in sets],
                    "set_sum": [int((s * s).sum(dtype=np.uint64).view(np.int64)) for s in sets],
                    "posts": [p for p, _ in signatures],
                    **{name: bits[:, i] for i, name in enumerate(BITS)},
                }
            )

    schema = "doc_id long, n_shingles long, set_hash long, set_sum long, posts array<long>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, ", ".join([schema, *[f"{b} long" for b in BITS]]))


def alike(similarity: float) -> F.Column:
    """Whether a pair with the columns of both members, the second's ending in ``_b``, may be similar enough."""
    bits = sum((F.bit_count(F.col(b).bitwiseXOR(F.col(f"{b}_b"))) for b in BITS), F.lit(0))
    least = Fraction(str(similarity))
    small, large = F.least("n_shingles", "n_shingles_b"), F.greatest("n_shingles", "n_shingles_b")
    return (least.denominator * small >= least.numerator * large) & (bits <= 64 * WORDS - least_matches(similarity))


def other(df: DataFrame, *names: str) -> DataFrame:
    """The columns under the names that they have for the second member of a pair."""
    return df.select(*[F.col(c).alias(f"{c}_b") for c in names])


def confirmed(met: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``(a, b)`` whose full sets are similar enough."""
    met = stored(met, "met")

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in pieces(batches):
            found = [shingle_set(t).view(np.int64) for t in batch["text"]]
            yield pd.DataFrame({"class_id": batch["doc_id"], "shingles": found})

    wanted = met.select(F.col("a").alias("doc_id")).union(met.select("b")).distinct()
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(wanted, "doc_id", "left_semi")
    full = stored(texts.mapInPandas(sets, "class_id long, shingles array<long>"), "shingle_sets")
    full_side = lambda name: full.select(F.col("class_id").alias(name), F.col("shingles").alias(f"s{name}"))
    common = F.size(F.array_intersect("sa", "sb"))
    every = F.size("sa") + F.size("sb") - common
    least = Fraction(str(similarity))
    enough = least.denominator * common >= least.numerator * every
    return met.join(full_side("a"), "a").join(full_side("b"), "b").where(enough).select("a", "b")


def find_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Documents are linked if their shingle sets have a Jaccard similarity of ``similarity``
    or more; ``component_id`` is the smallest id reachable by links, and the document that
    has it is kept. Null, empty and blank texts are linked with nothing. Rows without
    an id have no component and are kept. Ids are expected to be unique; rows that
    repeat one are described one by one.
    """
    coordinates = posted_coordinates(similarity)
    sketches = stored(sketch(docs, coordinates), "sketches")
    keys = ["set_hash", "set_sum", "n_shingles"]
    classes = stored(
        sketches.where("n_shingles > 0 and doc_id is not null")
        .groupBy(*keys)
        .agg(F.min("doc_id").alias("class_id"), *[F.first(c).alias(c) for c in ("posts", *BITS)]),
        "classes",
    )
    member = ["class_id", "n_shingles", "posts", *BITS]
    posted = classes.select("class_id", F.posexplode("posts").alias("coordinate", "value"))
    lists = posted.groupBy("coordinate", "value").agg(F.count("*").alias("members")).where("members > 1")
    posted = stored(posted.join(lists, ["coordinate", "value"]), "postings")

    # Every member meets the middle of the list that it shares most postings with.
    weight = posted.groupBy("class_id").agg(F.sum("members").alias("weight"))
    middle = F.max(F.struct("weight", (-F.col("class_id")).alias("id")))
    middles = posted.join(weight, "class_id").groupBy("coordinate", "value").agg(middle.alias("middle"))
    met = posted.join(middles.select("coordinate", "value", (-F.col("middle.id")).alias("middle")), ["coordinate", "value"])
    met = met.where("class_id != middle").groupBy("class_id", "middle").agg(F.count("*").alias("shared"))
    best = met.groupBy("class_id").agg(F.max(F.struct("shared", (-F.col("middle")).alias("id"))).alias("best"))
    pairs = best.select("class_id", (-F.col("best.id")).alias("class_id_b"))
    pairs = pairs.join(classes.select(*member), "class_id").join(other(classes, *member), "class_id_b").where(alike(similarity))
    links = stored(confirmed(pairs.select(F.col("class_id").alias("a"), F.col("class_id_b").alias("b")), docs, similarity), "links_to_middle")

    # Members of one component need not meet again.
    named = components(links).withColumnRenamed("node", "class_id")
    open_lists = posted.join(named, "class_id", "left").withColumn("component", F.coalesce("component", "class_id"))
    mixed = open_lists.groupBy("coordinate", "value").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    rest = open_lists.join(mixed.where("low != high"), ["coordinate", "value"]).select("coordinate", "value", "class_id", "component")
    rest = stored(rest.join(classes.select(*member), "class_id"), "open_lists")
    second = other(rest, "coordinate", "value", "component", *member)
    same_list = (F.col("coordinate") == F.col("coordinate_b")) & (F.col("value") == F.col("value_b"))
    apart = (F.col("class_id") < F.col("class_id_b")) & (F.col("component") != F.col("component_b"))
    # A pair that shares several lists is taken in the first of them.
    first = F.coalesce(*[F.when(F.col("posts")[i] == F.col("posts_b")[i], i) for i in range(coordinates)])
    pairs = rest.join(second, same_list & apart & alike(similarity) & (F.col("coordinate") == first))
    pairs = pairs.select(F.col("class_id").alias("a"), F.col("class_id_b").alias("b"))
    links = links.unionByName(confirmed(pairs, docs, similarity))

    named = components(links).withColumnRenamed("node", "class_id")
    found = classes.join(named, "class_id", "left").select(*keys, F.coalesce("component", "class_id").alias("component_id"))
    out = sketches.join(found, keys, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return out.select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The rows of ``docs`` without the documents that have a near duplicate with a smaller id.

    Of rows that repeat an id, one with the smallest text stays.
    """
    gone = find_near_duplicates(docs, similarity).where("not kept").select("doc_id").distinct()
    kept = docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    order, first = free_name(docs, "row_order"), Window.partitionBy("doc_id").orderBy("text")
    several = kept.join(repeated, "doc_id", "left_semi").withColumn(order, F.row_number().over(first))
    return kept.join(repeated, "doc_id", "left_anti").unionByName(several.where(F.col(order) == 1).drop(order)).select(*docs.columns)


def near_duplicate_report(spark: SparkSession, data_root: str) -> DataFrame:
    """Near-duplicate component of every document, over whole texts."""
    return find_near_duplicates(read_table(spark, data_root, "documents"), 0.85)
