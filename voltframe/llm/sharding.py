"""Proportional stratified interleaving: every shard holds the same mixture of sources.

Rows of a source are shuffled by a seeded hash and ranked. A row's fractional rank,
(rank + offset) / rows of its source, spreads each source evenly over the interval from
0 to 1. The offset is a seeded fraction of the source's own, so that many sources of a
few rows spread as well. Sorting all rows by it interleaves the sources in proportion, so
that equal cuts give shards with the same mixture and with row counts at most one apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voltframe.llm.frames import stored
from voltframe.llm.ordering import BUCKETS, hash_bucket, total_before
from voltframe.session import read_table

N_SHARDS = 8
#: Number of different offsets of sources.
OFFSETS = 1 << 20


def assign_shards(docs: DataFrame, n_shards: int = N_SHARDS, seed: int = 17) -> DataFrame:
    """``doc_id, source, size, text_crc32, shard, slot`` for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus 1; a null text counts as none and has the
    checksum of an empty text. ``slot`` numbers the rows of a shard from 0 in training
    order. Rows without a source form a source of their own. Repeated rows each get
    a slot. Only ids, sources and sizes are shuffled, never texts.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id",
        "source",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    rows = stored(
        rows.withColumns(
            {
                "stratum": F.coalesce(F.concat(F.lit("="), "source"), F.lit("")),
                "key": F.xxhash64(F.lit(seed), "doc_id", "text_crc32"),
            }
        ),
        "shard_rows",
    )
    ranked = total_before(
        rows.withColumn("bucket", hash_bucket("key")), ["stratum"], "bucket", ["key", "doc_id", "size"], F.lit(1), "rank"
    )
    sizes = rows.groupBy("stratum").agg(F.count("*").alias("rows"))
    offset = F.pmod(F.xxhash64(F.lit(seed), "stratum"), F.lit(OFFSETS)) / OFFSETS
    fraction = (F.col("rank") + offset) / F.col("rows")
    mixed = ranked.join(sizes, "stratum").withColumn("fraction", fraction)
    mixed = mixed.withColumns({"bucket": F.floor(F.col("fraction") * BUCKETS).cast("int"), "all": F.lit(0)})
    placed = total_before(mixed, ["all"], "bucket", ["fraction", "key", "doc_id", "stratum"], F.lit(1), "position")
    total = rows.agg(F.count("*").alias("total"))
    shard = F.floor(F.col("position") * n_shards / F.col("total"))
    first = F.ceil(shard * F.col("total") / n_shards)
    return placed.join(F.broadcast(total)).select(
        "doc_id",
        "source",
        "size",
        "text_crc32",
        shard.cast("int").alias("shard"),
        (F.col("position") - first).cast("long").alias("slot"),
    )


def shard_report(spark: SparkSession, data_root: str) -> DataFrame:
    """Shard and slot of every document, with row counts of the shards at most one apart."""
    return assign_shards(read_table(spark, data_root, "documents")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )
