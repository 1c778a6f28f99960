"""Mixing sources to target weights by capped water-filling.

Every source should give words in proportion to its weight, but none may be read more
than ``max_epochs`` times. Sources that would exceed that are held there, and what they
leave over goes to the others by weight until no source is above its cap. A source's
target then splits into whole repetitions of all its documents and a fractional one,
for which documents are drawn in a seeded order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltframe.llm.frames import free_name, stored, word_count
from voltframe.llm.ordering import BUCKETS, hash_bucket, total_before
from voltframe.session import read_table

MAX_EPOCHS = 3.0
#: Parts of a source that meet its sums apart from each other, so that a large one spreads over many tasks.
PARTS = 64


def fill_targets(sources: DataFrame, share: float = 1.0, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to a table with one row per source: ``source_size`` and ``weight``.

    With sources ordered by cap / weight, those that are held at their cap come first, so
    the water level follows from running sums. The window holds one row per source.
    Weights must be positive; a source without words has target 0.
    """
    cap = F.col("source_size") * max_epochs
    order = Window.orderBy(cap / F.col("weight"), "stratum")
    before, every = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    total = F.sum("source_size").over(every) * share
    capped = F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    # The level if this source and all later ones are below their caps.
    level = (total - capped) / open_weight
    fits = sources.withColumns({"_level": level, "_fits": level <= cap / F.col("weight")})
    found = F.min(F.when(F.col("_fits"), F.struct((cap / F.col("weight")).alias("at"), "stratum", "_level"))).over(every)
    return (
        fits.withColumn("_found", found["_level"])
        .withColumn("target", F.coalesce(F.least(cap, F.col("_found") * F.col("weight")), cap).cast("double"))
        .drop("_level", "_fits", "_found")
    )


def by_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Rows with the columns of their source, from a table with one row for each ``stratum``."""
    parts = sources.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    return rows.withColumn("part", F.pmod("key", F.lit(PARTS)).cast("int")).join(parts, ["stratum", "part"])


def draw_rows(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """``row`` of the documents that fill each source's ``need`` in the seeded order.

    A document that is larger than what is still needed is passed over. Each round takes
    all up to the next such document, until nothing more fits. Documents without which
    their source could not fill the need come first.
    """
    needed = F.col("source_size") - F.col("size") < F.col("need")
    left = by_source(rows, sources.select("stratum", "source_size", "need")).where("size > 0 and size <= need")
    left = left.select(
        "row", "stratum", "key", "doc_id", "size", (hash_bucket("key") + F.when(needed, 0).otherwise(BUCKETS)).alias("bucket"), F.col("need").alias("rest")
    )
    drawn = None
    while True:
        ordered = total_before(left, ["stratum"], "bucket", ["key", "doc_id"], F.col("size"), "before")
        tried = stored(ordered.withColumn("fits", F.col("before") + F.col("size") <= F.col("rest")).drop("before"), "mix_tried")
        found = tried.where("fits").select("row")
        drawn = found if drawn is None else drawn.unionByName(found)
        taken = F.sum(F.when(F.col("fits"), F.col("size")).otherwise(0))
        rests = tried.groupBy("stratum").agg((F.first("rest") - taken).alias("rest"))
        left = by_source(tried.where("not fits").drop("fits", "rest"), rests).where("size <= rest").drop("part")
        if left.isEmpty():
            return drawn


def mix(
    docs: DataFrame,
    weight=None,
    share: float = 1.0,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 23,
) -> DataFrame:
    """``doc_id, source, size, source_size, target, times, taken`` for every row of ``docs``.

    ``weight`` is a column over the table of sources (``source``, ``source_size``, and
    ``source_rank`` from 0 by code point, null last); without it, sources weigh
    ``source_size ** 0.7``, which lifts small ones. ``times`` says how often the mix
    takes the document, ``taken`` how many words that gives. The seeded order is
    followed, without documents that would pass the target, until no other fits; one last
    document whose size comes nearest to the rest is added if that helps, and others make
    room for it. Documents without words are
    taken as often as their source's whole repetitions. Rows without a source form one
    source. Repeated rows are separate documents.
    """
    rows = docs.select(
        "doc_id",
        "source",
        word_count(F.col("text")).alias("size"),
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("stratum"),
    )
    key = F.xxhash64(F.lit(seed), "doc_id", "size")
    rows = stored(rows.withColumns({"key": key, "row": F.monotonically_increasing_id()}), "mix_rows")
    by_code_point = Window.orderBy(F.col("source").asc_nulls_last())
    sources = (
        rows.groupBy("stratum", "source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source_rank", F.row_number().over(by_code_point) - 1)
    )
    if weight is None:
        weight = F.pow(F.greatest("source_size", F.lit(1)), 0.7)
    sources = fill_targets(sources.withColumn("weight", weight), share, max_epochs).withColumn(
        "epochs", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    )
    sources = sources.withColumns(
        {
            "whole": F.floor("epochs").cast("int"),
            "need": (F.col("epochs") - F.floor("epochs")) * F.col("source_size"),
        }
    ).select("stratum", "source_size", "target", "whole", "need")

    drawn = rows.join(draw_rows(rows, sources).withColumn("extra", F.lit(1)), "row", "left")
    drawn = stored(by_source(drawn.withColumn("extra", F.coalesce("extra", F.lit(0))), sources), "mix_drawn")
    taken = F.sum(F.col("size") * F.col("extra"))
    left = drawn.groupBy("stratum").agg(taken.alias("drawn_size"), (F.first("need") - taken).alias("rest"))
    miss = F.abs(F.col("rest") - F.col("size"))
    over = (F.col("size") - F.col("rest")).alias("over")
    last = (
        by_source(drawn.where("extra = 0 and size > 0").drop("part"), left)
        .where(miss < F.col("rest"))
        .groupBy("stratum", "part")
        .agg(F.min(F.struct(miss.alias("miss"), "key", "doc_id", "row", over, "drawn_size")).alias("last"))
        .groupBy("stratum")
        .agg(F.min("last").alias("last"))
    )
    last = stored(last.select("stratum", "last.row", "last.over", "last.drawn_size"), "mix_last")
    # What the last document gives too much, others give back.
    surplus = last.select("stratum", F.col("drawn_size").alias("source_size"), F.col("over").alias("need"))
    back = draw_rows(drawn.where("extra = 1").select("row", "stratum", "key", "doc_id", "size"), surplus)
    changes = last.select("row", F.lit(1).alias("change")).unionByName(back.select("row", F.lit(-1).alias("change")))
    times = F.col("whole") + F.col("extra") + F.coalesce("change", F.lit(0))
    return drawn.join(changes, "row", "left").select(
        "doc_id", "source", "size", "source_size", "target", times.alias("times"), (F.col("size") * times).alias("taken")
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` as the mix takes them: some not at all, others up to ``max_epochs`` times.

    Rows that repeat an id are taken as often as the first of them; rows without an id once.
    """
    times = free_name(docs, "times")
    plan = mix(docs, **options).where("doc_id is not null").groupBy("doc_id").agg(F.max("times").alias(times))
    counted = docs.join(plan, "doc_id", "left").withColumn(times, F.coalesce(times, F.lit(1)))
    repeats = F.explode(F.array_repeat(F.lit(0), F.col(times)))
    return counted.withColumn(times, repeats).select(*docs.columns)


def mixing_report(spark: SparkSession, data_root: str) -> DataFrame:
    """How many words the mix takes from each document when sources weigh 1, 2, 3, 1, 2, 3 and so on."""
    docs = read_table(spark, data_root, "documents")
    return mix(docs, weight=F.col("source_rank") % 3 + 1).select(
        "doc_id", "size", "source_size", "target", F.col("taken").cast("long").alias("taken"), "source"
    )
