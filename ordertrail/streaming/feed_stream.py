"""Validate and load deliveries continuously as their raw lines arrive.

Lines are staged per micro-batch under ``batch_id=<delivery>/_epoch=<batch>``
(dynamic overwrite, so a replayed micro-batch replaces its own lines). After
each micro-batch, every delivery it touched is judged again on all of its
staged lines and its outcome is rewritten in the delivery store, replacing
the earlier outcome of that delivery. Once the stream is drained, the store
equals what the batch loader writes for the whole feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertrail.plans.feed import judgements, load_deliveries
from ordertrail.schemas import FEED_LINES
from ordertrail.session import run_dir, shared_dir
from ordertrail.sources.tables import conform
from ordertrail.streaming.sources import run_available, start_batches, table_stream


def delivery_loader(spark: SparkSession, staging: str, store: str):
    def handle(batch: DataFrame, epoch: int) -> None:
        rows = batch.select(*FEED_LINES.fieldNames()).withColumn("_epoch", F.lit(epoch).cast("bigint"))
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id", "_epoch")
            .parquet(staging)
        )
        touched = batch.select("batch_id").distinct()
        staged = conform(spark.read.parquet(staging), FEED_LINES).join(touched, "batch_id", "left_semi")
        load_deliveries(spark, staged, store)

    return handle


def stream_deliveries(spark: SparkSession, folder: str, work: str, max_files: int | None = None) -> str:
    """Drain the feed-line stream into the delivery store; return the store's path."""
    shared_dir(spark)
    staging = f"{work}/staged_lines"
    store = f"{work}/deliveries"
    q = start_batches(
        table_stream(spark, folder, "feed_lines", max_files),
        delivery_loader(spark, staging, store),
        f"{work}/_progress/feed",
    )
    run_available([q])
    return store


def feed_load_stream(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Load the feed as a stream and return the judgement of every delivery."""
    work = work or run_dir(spark, "feed-stream")
    return judgements(spark, stream_deliveries(spark, folder, work))
