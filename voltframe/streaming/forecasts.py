"""Incremental scoring of forecast submissions as they arrive.

State under ``table_root``, partitioned by delivery day:

* ``submissions``: the log of all arrived rows, of which the latest issued per
  model, area, target, day, step and quantile counts;
* ``partials``: per model, area, target and day, the sums the scorecard needs
  (pairs, squared and absolute errors, sign hits, shorting revenue).

A micro-batch rebuilds only the days it touches, so a late resubmission
replaces the earlier one and a replayed batch changes nothing. The scorecard
is the sum of the partials: its cost depends on days x series, not on rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from voltframe.functions.scalar import is_hit, payoff
from voltframe.plans.evaluation import SUBMISSION_KEY, actuals_long, point_pairs
from voltframe.streaming.upsert import batch_name, log_rows, logged_rows, overwrite_partitions

SUBMISSION_SCHEMA = (
    "forecast_id BIGINT, model STRING, area STRING, zone STRING, target STRING, delivery_date DATE, step INT, "
    "quantile DOUBLE, f DOUBLE, scale DOUBLE, issued_at TIMESTAMP_NTZ"
)
GROUP = ["model", "area", "target"]


def upsert_batch(batch: DataFrame, table_root: str, actuals: DataFrame, name: str) -> None:
    """Log one micro-batch of submissions and rebuild the touched days' partial scores.

    ``actuals`` is the hourly market price table (``area, delivery_date, hour`` and prices).
    """
    spark = batch.sparkSession
    touched = batch.select("delivery_date").distinct()
    log_rows(batch, f"{table_root}/submissions", "delivery_date", name)
    both = logged_rows(spark, f"{table_root}/submissions", SUBMISSION_SCHEMA, "delivery_date", touched)
    latest = both.groupBy(*SUBMISSION_KEY).agg(
        F.max_by(F.struct(*[c for c in both.columns if c not in SUBMISSION_KEY]),
                 F.struct("issued_at", "forecast_id")).alias("_r")
    ).select(*SUBMISSION_KEY, "_r.*")

    days = actuals.join(touched, "delivery_date", "left_semi")
    pairs = latest.withColumn("hour", F.col("step") + 1).join(
        actuals_long(days), ["area", "delivery_date", "hour", "target"], "left"
    )
    e = F.col("y") - F.col("f")
    partials = point_pairs(pairs).groupBy(*GROUP, "delivery_date").agg(
        F.count("*").alias("n"),
        F.sum(e * e).alias("sse"),
        F.sum(F.abs(e)).alias("sae"),
        F.count_if(is_hit(F.col("f"), F.col("y"))).alias("hits"),
        F.sum(payoff(F.col("f"), F.col("y"))).alias("revenue"),
    )
    overwrite_partitions(partials, f"{table_root}/partials", "delivery_date", touched)


def run_scoring_stream(spark: SparkSession, landing: str, table_root: str, checkpoint: str, actuals: DataFrame,
                       files_per_batch: int = 1) -> StreamingQuery:
    """Consume every file now in ``landing`` (resuming from ``checkpoint``) and stop."""
    source = spark.readStream.schema(SUBMISSION_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    query = (
        source.writeStream.foreachBatch(lambda df, epoch: upsert_batch(df, table_root, actuals, batch_name(checkpoint, epoch)))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def scorecard(spark: SparkSession, table_root: str) -> DataFrame:
    """n, RMSE, MAE, sign accuracy and shorting revenue per model, area and target from the partials."""
    p = spark.read.parquet(f"{table_root}/partials")
    agg = p.groupBy(*GROUP).agg(
        F.sum("n").alias("n"), F.sum("sse").alias("_sse"), F.sum("sae").alias("_sae"),
        F.sum("hits").alias("_hits"), F.sum("revenue").alias("revenue"),
    ).where(F.col("n") > 0)
    return agg.select(
        *GROUP, "n",
        F.sqrt(F.col("_sse") / F.col("n")).alias("rmse"),
        (F.col("_sae") / F.col("n")).alias("mae"),
        (F.col("_hits") / F.col("n")).alias("sign_accuracy"),
        "revenue",
    )
