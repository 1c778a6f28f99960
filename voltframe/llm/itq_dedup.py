"""Near-duplicate vectors by iterative quantisation and multi-index Hamming tables.

A rotation is learned that turns vectors into balanced binary codes: it alternates
between taking the signs of the rotated vectors and finding the rotation that brings
the vectors closest to their signs. The codes are cut into substrings, one table for
each; similar vectors agree on at least one substring. Vectors that share a table's
bucket are compared by their original components, in blocks of bounded size, which
give sums and links to one representative but never a row for each pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltframe.llm.frames import pieces, stored
from voltframe.llm.graph import components
from voltframe.llm.vectors import matrix, unit_rows, valid_vectors
from voltframe.session import read_table

COSINE = 0.9
#: Vectors that the rotations are learned from, at most; every vector is indexed.
SAMPLE_ROWS = 8_192
#: Chance to miss a pair at the least similarity in all tables.
MISS = 0.02
#: Pairs that are made at the least similarity, to see in how many tables such pairs meet.
TRIAL_PAIRS = 2_000
#: Up to this many vectors of one length share one bucket, without codes.
FEW = 256
#: Comparisons that cost as much as posting a vector in one more table.
POSTING = 64
#: Rows of a bucket that are compared with each other, or with as many others, by one call.
BLOCK = 2_048


def learn_rotation(sample: np.ndarray, seed: int, rounds: int = 30) -> np.ndarray:
    """Orthogonal rotation of centred unit vectors whose signs lose least; each seed gives another one."""
    draw = np.random.default_rng(seed)
    rotation = np.linalg.qr(draw.normal(size=(sample.shape[1],) * 2))[0]
    for _ in range(rounds):
        signs = np.where(sample @ rotation >= 0, 1.0, -1.0)
        left, _, right = np.linalg.svd(sample.T @ signs)
        rotation = left @ right
    return rotation


def trial_pairs(sample: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors of the sample and partners at exactly the given cosine.

    The first half of the partners lies in random directions, the second half towards
    other vectors of the sample.
    """
    draw = np.random.default_rng(len(sample))
    first = sample[draw.integers(len(sample), size=2 * TRIAL_PAIRS)]
    toward = draw.normal(size=first.shape)
    toward[TRIAL_PAIRS:] = sample[draw.integers(len(sample), size=TRIAL_PAIRS)] + 1e-9 * toward[TRIAL_PAIRS:]
    toward -= (toward * first).sum(axis=1, keepdims=True) * first
    toward /= np.maximum(np.linalg.norm(toward, axis=1, keepdims=True), 1e-300)
    return first, cosine * first + math.sqrt(max(0.0, 1 - cosine**2)) * toward


def substring_width(rows: int, agree: float) -> int:
    """Bits of a substring that find pairs with the least work, if similar vectors agree on a bit with this chance.

    Substrings grow with the logarithm of the rows, so that buckets keep their size.
    """
    widest = min(24, max(8, round(math.log2(max(rows, 1))) - 6))
    tables = lambda width: math.log(MISS) / math.log1p(-min(agree**width, 1 - MISS))
    return min(range(1, widest + 1), key=lambda width: tables(width) * (POSTING + rows / 2**width))


def learn_tables(sample: np.ndarray, rows: int, cosine: float = COSINE) -> tuple[np.ndarray, np.ndarray, int]:
    """Centre, directions of all bits, and bits of a substring, for ``rows`` vectors like the sample's unit vectors.

    Similar vectors stand at a wider angle once the centre is taken off. Tables are
    therefore added until enough pairs at the least similarity meet in one of them.
    """
    centre = sample.mean(axis=0)
    first, second = (side - centre for side in trial_pairs(sample, cosine))
    turns = [learn_rotation(sample - centre, 0)]
    same = (first @ turns[0] >= 0) == (second @ turns[0] >= 0)
    lengths = np.linalg.norm(first, axis=1) * np.linalg.norm(second, axis=1)
    angles = np.arccos(np.clip((first * second).sum(axis=1) / np.maximum(lengths, 1e-300), -1, 1))
    # Vectors near the centre stand at the widest angles and need the most tables.
    width = substring_width(rows, 1 - np.quantile(angles, 0.95) / math.pi)
    met, tables = np.zeros(len(first), bool), 0
    while True:
        while same.shape[1] >= width:
            met |= same[:, :width].all(axis=1)
            same, tables = same[:, width:], tables + 1
            if min(met[:TRIAL_PAIRS].mean(), met[TRIAL_PAIRS:].mean()) >= 1 - MISS:
                return centre, np.hstack(turns)[:, : width * tables], width
        turns.append(learn_rotation(sample - centre, len(turns)))
        same = np.hstack([same, (first @ turns[-1] >= 0) == (second @ turns[-1] >= 0)])


def link_vectors(df: DataFrame, cosine: float = COSINE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row with an id.

    Vectors are linked if their cosine, in double precision, is at least ``cosine``.
    Vectors that cannot be compared have no links. Vectors of different length are
    never linked. Equal vectors are compared once, as one.
    """
    vectors = valid_vectors(df).withColumn("size", F.size("embedding"))
    classes = stored(
        vectors.groupBy("embedding", "size").agg(F.min("vec_id").alias("class_id"), F.count("*").alias("copies")), "vector_classes"
    )
    models = {}
    for size, rows in classes.groupBy("size").count().where(F.col("count") > FEW).collect():
        order = F.xxhash64("class_id")
        chosen = classes.where(F.col("size") == size).orderBy(order, "class_id").limit(SAMPLE_ROWS).select("embedding").toPandas()
        sample = unit_rows(matrix(chosen["embedding"]))
        models[size] = learn_tables(sample, rows, cosine)

    def post(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in pieces(batches):
            for size, part in batch.groupby("size"):
                if size not in models:
                    yield pd.DataFrame({"class_id": part["class_id"], "keys": [np.zeros(1, np.int32)] * len(part)})
                    continue
                centre, rotation, width = models[size]
                unit = unit_rows(matrix(part["embedding"]))
                bits = ((unit - centre) @ rotation >= 0).reshape(len(part), -1, width)
                keys = bits @ (1 << np.arange(width))
                yield pd.DataFrame({"class_id": part["class_id"], "keys": list(keys.astype(np.int32))})

    keys = stored(classes.mapInPandas(post, "class_id long, keys array<int>"), "vector_codes")
    posted = keys.select("class_id", F.posexplode("keys").alias("bucket_table", "bucket"))
    posted = posted.join(classes.select("class_id", "size"), "class_id")
    bucket = ["size", "bucket_table", "bucket"]
    counts = posted.groupBy(*bucket).agg(F.count("*").alias("members")).where("members > 1")
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    posted = posted.join(counts, bucket).withColumns(
        {"blocks": blocks, "own": F.pmod(F.xxhash64("class_id"), blocks).cast("int")}
    )
    # A block meets itself and every other block of its bucket once.
    posted = posted.withColumn("meets", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    posted = posted.select(
        "class_id", *bucket, "own", F.least("own", "meets").alias("low"), F.greatest("own", "meets").alias("high")
    )
    full = posted.join(classes.select("class_id", "copies", "embedding"), "class_id").join(keys, "class_id")

    def compare(part: pd.DataFrame) -> pd.DataFrame:
        """Link counts, and a representative within what is linked here, for the rows of several buckets."""
        out = []
        for (_, table, _, low, high), rows in part.groupby([*bucket, "low", "high"], sort=False):
            if len(rows) < 2:
                continue
            unit = unit_rows(matrix(rows["embedding"]))
            linked = unit @ unit.T >= cosine
            np.fill_diagonal(linked, False)
            if low != high:
                own = rows["own"].to_numpy()
                linked &= own[:, None] != own[None, :]
            a, b = np.nonzero(linked)
            if not len(a):
                continue
            codes = np.array(rows["keys"].tolist())
            # A pair that meets in several tables counts in the first.
            new = np.concatenate(
                [(codes[a[i : i + 65536], :table] != codes[b[i : i + 65536], :table]).all(axis=1) for i in range(0, len(a), 65536)]
            )
            a, b = a[new], b[new]
            ids, copies = rows["class_id"].to_numpy(), rows["copies"].to_numpy()
            links = np.bincount(a, weights=copies[b], minlength=len(rows)).astype(np.int64)
            least = ids.copy()
            while True:
                before = least.copy()
                np.minimum.at(least, a, before[b])
                if (least == before).all():
                    break
            some = links > 0
            out.append(pd.DataFrame({"class_id": ids[some], "links": links[some], "first_id": least[some]}))
        return pd.concat(out) if out else pd.DataFrame({"class_id": [], "links": [], "first_id": []}).astype("int64")

    postings = keys.agg(F.sum(F.size("keys")).alias("n")).first()["n"] or 0
    parts = max(64, postings // 20_000)
    group = F.pmod(F.xxhash64(*bucket, "low", "high"), F.lit(parts)).alias("part")
    found = stored(full.groupBy(group).applyInPandas(compare, "class_id long, links long, first_id long"), "vector_links")
    links = found.groupBy("class_id").agg(F.sum("links").alias("links"))
    named = components(found.select(F.col("class_id").alias("a"), F.col("first_id").alias("b")).distinct())
    classes = (
        classes.join(links, "class_id", "left")
        .join(named.withColumnRenamed("node", "class_id"), "class_id", "left")
        .select(
            "embedding",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "class_id").alias("component_id"),
        )
    )
    compared = vectors.join(classes, "embedding").select("vec_id", "n_links", "component_id")
    every = df.select(F.col("vec_id").cast("long")).where("vec_id is not null").distinct()
    component = F.coalesce("component_id", "vec_id")
    return every.join(compared, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept")
    )


def vector_duplicates_report(spark: SparkSession, data_root: str) -> DataFrame:
    """Links and component of every embedding."""
    return link_vectors(read_table(spark, data_root, "embeddings"))
