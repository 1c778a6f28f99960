"""What the vector operators share: valid rows, and numpy blocks of them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def valid_vectors(df: DataFrame) -> DataFrame:
    """``vec_id, embedding`` (doubles) of the rows that can be compared.

    Left out are rows without an id, and vectors that are null, empty, zero, or hold a
    null or non-finite component. Of rows that repeat an id, the smallest vector counts.
    """
    vector = F.col("embedding").cast("array<double>")
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    some = F.exists(vector, lambda x: x != 0)
    rows = df.select(F.col("vec_id").cast("long"), vector.alias("embedding"))
    return rows.where(F.col("vec_id").isNotNull() & ~bad & some).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def matrix(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    return np.array(vectors.tolist(), dtype=float).reshape(len(vectors), -1)


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; the largest component is divided out first, so that no length is lost to rounding."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
