"""Nearest neighbours through randomly rotated one-bit codes.

Vectors are centred, turned by a random rotation and reduced to the signs of their
components, packed into words. With two correction scalars per vector the packed bits
give an unbiased estimate of its inner product with a query, and a bound on the
error. Only vectors whose upper bound reaches the best lower bounds are compared by
their original components. Queries and vectors meet in blocks of bounded size.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltframe.llm.vectors import matrix, valid_vectors
from voltframe.session import read_table

NEIGHBOURS = 20
#: Widths of the error bound in standard deviations; 3 miss one estimate in several hundred.
BOUND = 3.0
#: Bits that a query's components are rounded to.
QUERY_BITS = 6
QUERY_BLOCK, VECTOR_BLOCK = 2_048, 16_384


def rotation(size: int, seed: int = 11) -> np.ndarray:
    """A random rotation; every task builds the same one."""
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0]


def packed(bits: np.ndarray) -> np.ndarray:
    """Rows of bits as rows of 64-bit words."""
    padded = np.zeros((len(bits), -(-bits.shape[1] // 64) * 64), np.uint8)
    padded[:, : bits.shape[1]] = bits
    return np.packbits(padded, axis=1).view(np.uint64)


class Codes:
    """One-bit codes of vectors around a centre, with their correction scalars."""

    def __init__(self, vectors: np.ndarray, centre: np.ndarray) -> None:
        self.centre, self.turn = centre, rotation(vectors.shape[1])
        rest = vectors - centre
        self.norms = np.linalg.norm(rest, axis=1)
        turned = (rest / np.maximum(self.norms, 1e-300)[:, None]) @ self.turn
        self.bits = packed(turned > 0)
        self.ones = np.bitwise_count(self.bits).sum(axis=1)
        # Inner product of each unit vector with its own code.
        self.own = np.maximum(np.abs(turned).sum(axis=1) / math.sqrt(vectors.shape[1]), 1e-12)
        self.base = vectors @ centre

    def estimate(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Estimated inner products of one query with all vectors, and the bounds of their errors."""
        size = len(query)
        rest = query - self.centre
        turned = rest @ self.turn
        low, step = turned.min(), max(np.ptp(turned) / (2**QUERY_BITS - 1), 1e-300)
        levels = np.rint((turned - low) / step).astype(np.int64)
        total = np.zeros(len(self.bits))
        for i in range(QUERY_BITS):
            plane = packed(((levels >> i) & 1)[None, :])
            total += np.bitwise_count(self.bits & plane).sum(axis=1, dtype=np.int64) * 2.0**i
        signed = 2 * (step * total + low * self.ones) - (step * levels.sum() + low * size)
        estimate = signed / (math.sqrt(size) * self.own)
        spread = np.sqrt(np.maximum(1 - self.own**2, 0)) / self.own / math.sqrt(max(size - 1, 1))
        error = BOUND * spread * np.linalg.norm(rest) + step * math.sqrt(size) / self.own
        return self.base + rest @ self.centre + self.norms * estimate, self.norms * error


def nearest_in_block(queries: pd.DataFrame, vectors: pd.DataFrame, centre: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` largest inner products of each query within one block of vectors."""
    order = np.argsort(vectors["vec_id"].to_numpy(), kind="stable")
    ids, data = vectors["vec_id"].to_numpy()[order], matrix(vectors["embedding"])[order]
    codes, found = Codes(data, centre), []
    for query_id, query in zip(queries["query_id"], matrix(queries["embedding"])):
        estimate, error = codes.estimate(query)
        others = ids != query_id
        lower = np.where(others, estimate - error, -np.inf)
        least = np.partition(lower, len(lower) - k)[len(lower) - k] if len(lower) > k else -np.inf
        near = np.flatnonzero(others & (estimate + error >= least))
        score = (data[near] * query).sum(axis=1)
        best = np.lexsort((ids[near], -score))[:k]
        found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[near[best]], "score": score[best]}))
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors with the largest inner product.

    Both tables have ``vec_id, embedding``. A query does not find the row with its own
    id. Vectors that are null, zero, or hold null or non-finite components take no part,
    and queries meet only vectors of their own length. Ties go to the smaller id.
    """
    vectors, queries = (valid_vectors(t).withColumn("size", F.size("embedding")) for t in (vectors, queries))
    sizes = {r["size"]: r["rows"] for r in vectors.groupBy("size").agg(F.count("*").alias("rows")).collect()}
    means = (
        vectors.select("size", F.posexplode("embedding").alias("at", "x")).groupBy("size", "at").agg(F.avg("x").alias("x")).collect()
    )
    centres = {s: np.array([r["x"] for r in sorted(means, key=lambda r: r["at"]) if r["size"] == s]) for s in sizes}
    v_blocks = max(1, -(-max(sizes.values(), default=0) // VECTOR_BLOCK))
    q_blocks = max(1, -(-queries.count() // QUERY_BLOCK))
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n))
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    left = queries.withColumns({"q": block(q_blocks), "v": each(v_blocks)}).withColumnRenamed("vec_id", "query_id")
    right = vectors.withColumns({"v": block(v_blocks), "q": each(q_blocks)})

    def search(near: pd.DataFrame, all_rows: pd.DataFrame) -> pd.DataFrame:
        if near.empty or all_rows.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return nearest_in_block(near, all_rows, centres[int(near["size"].iloc[0])], k)

    cell = ["size", "q", "v"]
    found = left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def neighbours_report(spark: SparkSession, data_root: str) -> DataFrame:
    """The 20 nearest rows of every embedding whose id is divisible by 20."""
    vectors = read_table(spark, data_root, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
