"""Order, running sums and checksums of sequences that may be longer than one task can hold."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltframe.llm.frames import stored

EMPTY_SHA256 = hashlib.sha256().hexdigest()


def sorted_parts(rows: DataFrame, group: str, order: list[str], name: str) -> DataFrame:
    """The rows, stored with ``part``: the table is sorted as a whole and cut into parts of similar size.

    Parts follow the order of group and rows, so that a long group spans several of them.
    """
    return stored(rows.repartitionByRange(group, *order).withColumn("part", F.spark_partition_id()), name)


def carried_sums(rows: DataFrame, group: str, order: list[str], sums: dict[str, Column]) -> DataFrame:
    """Add running sums, the current row included, along each group of ``sorted_parts``.

    Each part is summed by itself; only its totals are carried on to the next.
    """
    keys = [group, "part"]
    earlier = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(*keys).agg(*[F.sum(value).alias(name) for name, value in sums.items()])
    carried = totals.select(*keys, *[F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"_{name}") for name in sums])
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = rows.join(carried, keys).withColumns({name: F.col(f"_{name}") + F.sum(value).over(within) for name, value in sums.items()})
    return summed.drop(*[f"_{name}" for name in sums])


def runs(keys: np.ndarray) -> list[tuple[int, int]]:
    """First and last-plus-one positions of equal neighbours."""
    cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
    return [(a, b) for a, b in zip(cuts, cuts[1:]) if a < b]


def checksums(rows: DataFrame, group: str, separator: str) -> DataFrame:
    """``sha256`` of the column ``piece`` of each group, joined by the separator.

    The rows of a group must follow each other in one partition. Such a sum can only be
    taken from front to back, but a task holds no more than one batch at a time.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, digest = None, None
        for batch in batches:
            keys, found = batch[group].to_numpy(), []
            for a, b in runs(keys):
                text = separator.join(batch["piece"].iloc[a:b])
                if digest is not None and keys[a] == current:
                    digest.update((separator + text).encode("utf-8", "replace"))
                    continue
                if digest is not None:
                    found.append((current, digest.hexdigest()))
                current, digest = keys[a], hashlib.sha256(text.encode("utf-8", "replace"))
            yield pd.DataFrame(found, columns=[group, "sha256"])
        if digest is not None:
            yield pd.DataFrame([(current, digest.hexdigest())], columns=[group, "sha256"])

    kind = rows.schema[group].dataType.simpleString()
    return rows.select(group, "piece").mapInPandas(run, f"{group} {kind}, sha256 string")
