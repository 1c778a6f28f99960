"""Published system data: load and renewable output per area and market hour.

Rows are published and later revised; the latest publication of an hour is
valid. Repeated identical rows are one publication.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYSTEM_MEASURES = ["demand", "demand_forecast", "wind_generation", "wind_forecast", "pv_generation", "res_forecast"]
SYSTEM_KEYS = ["area", "delivery_date", "hour"]


def latest_system(rows: DataFrame) -> DataFrame:
    """One row per area, day and hour: the latest publication, with its version count.

    ``versions`` keeps the distinct publication times seen, so later merges can
    count versions exactly; it holds one entry per revision of one hour.
    """
    latest = F.max_by(F.struct(*SYSTEM_MEASURES), F.col("published_at"))
    agg = rows.groupBy(*SYSTEM_KEYS).agg(
        latest.alias("_m"),
        F.max("published_at").alias("published_at"),
        F.array_sort(F.collect_set("published_at")).alias("versions"),
    )
    return agg.select(
        *SYSTEM_KEYS,
        *[F.col("_m")[c].alias(c) for c in SYSTEM_MEASURES],
        F.col("published_at").cast("timestamp_ntz").alias("published_at"),
        "versions",
        F.size("versions").cast("bigint").alias("n_versions"),
    )


def merge_system(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert newly published rows into a stored system table (output of ``latest_system``).

    The later publication wins per key; version sets are united.
    """
    new = latest_system(incoming)
    both = existing.select(*new.columns).unionByName(new)
    latest = F.max_by(F.struct(*SYSTEM_MEASURES), F.col("published_at"))
    agg = both.groupBy(*SYSTEM_KEYS).agg(
        latest.alias("_m"),
        F.max("published_at").alias("published_at"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("versions")))).alias("versions"),
    )
    return agg.select(
        *SYSTEM_KEYS,
        *[F.col("_m")[c].alias(c) for c in SYSTEM_MEASURES],
        "published_at",
        "versions",
        F.size("versions").cast("bigint").alias("n_versions"),
    )
