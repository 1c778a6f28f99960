"""Ordered operations over hourly and daily series.

A series has at most 25 rows a day, so its length is set by the calendar: gap fills
and running sums are plain windows over one series, and the data grows by the number
of series. Two kinds of work are split further, into blocks of time:

* bounded frames (lookbacks and horizons), whose arrays are many times larger than
  their rows: each row is copied into the neighbouring block when it lies within the
  frame's reach of the boundary, so every frame is complete inside its own block;
* filling forward along one timeline that all series share: the last value of earlier
  blocks fills what the block itself cannot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltframe.session import cut_lineage

BLOCK = "_block"


def with_block(df: DataFrame, order_col: str, block_size: int) -> DataFrame:
    """Add the block number ``floor(order / block_size)``."""
    return df.withColumn(BLOCK, F.floor(F.col(order_col) / F.lit(block_size)).cast("bigint"))


def fill_gaps(df: DataFrame, keys: Sequence[str], order_col: str, cols: Sequence[str]) -> DataFrame:
    """Fill NULLs with the last earlier non-null value of the same series, then leading
    NULLs with the first later one; a column NULL throughout stays NULL.

    ``order_col`` must be unique within a series.
    """
    # After the last earlier value only gaps at the start are left, which all take the first value of the
    # series. Both frames run over one sort.
    series = Window.partitionBy(*keys).orderBy(order_col)
    upto = series.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = series.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return df.withColumns(
        {c: F.coalesce(F.last(c, ignorenulls=True).over(upto), F.first(c, ignorenulls=True).over(whole)) for c in cols}
    )


def fill_timeline(df: DataFrame, order_col: str, col: str, block_size: int) -> DataFrame:
    """Fill NULLs of ``col`` with its last earlier non-null value along one timeline.

    The timeline is cut into blocks of ``block_size``, so no task holds all of it; only
    one value for each block is carried over. ``order_col`` must be numeric and unique.
    """
    # Read twice, for the blocks and for what they hand on.
    blocked = cut_lineage(with_block(df, order_col, block_size))
    ends = blocked.groupBy(BLOCK).agg(F.max_by(col, F.when(F.col(col).isNotNull(), F.col(order_col))).alias("_end"))
    before = Window.orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(BLOCK, F.last("_end", ignorenulls=True).over(before).alias("_carried"))
    inside = Window.partitionBy(BLOCK).orderBy(order_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = blocked.withColumn(col, F.last(col, ignorenulls=True).over(inside)).join(carried, BLOCK)
    return filled.withColumn(col, F.coalesce(col, "_carried")).drop("_carried", BLOCK)


def running_sums(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], sums: dict[str, Column]) -> DataFrame:
    """Add running totals (inclusive of the current row) in ``order_cols`` order.

    ``sums`` maps output names to the summed values.
    """
    upto = Window.partitionBy(*keys).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumns({name: F.sum(value).over(upto) for name, value in sums.items()})


def halo_blocks(df: DataFrame, order_col: str, block_size: int, reach_back: int, reach_ahead: int) -> DataFrame:
    """Copy rows into every block whose frames can reach them.

    A frame of an origin ``t`` spans ``t - reach_back`` .. ``t + reach_ahead``.
    Row ``r`` is needed by origins ``r - reach_ahead`` .. ``r + reach_back``; it is
    emitted once for each block those origins fall in, with ``_home`` true in its
    own block. Partition windows by ``(keys, _block)`` and keep ``_home`` rows:
    every frame is then complete within its block.
    """
    b = F.lit(block_size)
    o = F.col(order_col)
    first_block = F.floor((o - F.lit(reach_ahead)) / b).cast("bigint")
    last_block = F.floor((o + F.lit(reach_back)) / b).cast("bigint")
    home = F.floor(o / b).cast("bigint")
    return df.withColumn(BLOCK, F.explode(F.sequence(first_block, last_block))).withColumn(
        "_home", F.col(BLOCK) == home
    )
