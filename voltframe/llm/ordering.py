"""Running totals over long ordered groups, split into buckets so that no group has to fit one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Buckets that a group is split into; only their totals are ordered as a whole.
BUCKETS = 4096


def hash_bucket(key: str) -> Column:
    """Bucket of a 64-bit hash; rows ordered by bucket, then key, are in one random order."""
    return F.shiftrightunsigned(key, 52).cast("int")


def total_before(df: DataFrame, group: list[str], bucket: str, order: list[str], value: Column, into: str) -> DataFrame:
    """Add ``into``: the sum of ``value`` over the rows of the group that come earlier.

    Rows are ordered by ``bucket``, then ``order``. The group columns must not be null.
    """
    keys = [*group, bucket]
    earlier = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    totals = df.groupBy(*keys).agg(F.sum(value).alias("_total"))
    offsets = totals.select(*keys, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.join(offsets, keys)
        .withColumn(into, F.col("_offset") + F.coalesce(F.sum(value).over(within), F.lit(0)))
        .drop("_offset")
    )
