"""Keep the best records and the export current as records and lines stream in.

Records and lines arrive through one streaming query (the two sources are
unioned), and every micro-batch updates two tables in the shared work folder:

- order records go through the trailing window (when one is given) and are
  merged into a keyed table holding the best record per business key. The
  merge takes the best of the stored record and the batch's records, which
  is commutative and idempotent: the result does not depend on arrival
  order, a late record never displaces a better one, and a replayed batch
  changes nothing.
- order lines are appended per micro-batch into their own partition
  (``_epoch=<batch id>``), written with dynamic overwrite, so a replayed
  batch replaces its own lines instead of doubling them.

The export, summary, funnel and checks are ordinary batch jobs over the two
tables, and the summary, funnel and check counts are rewritten after every
micro-batch: a record replaced as best for its key takes its lines out of
every result, and a line whose record never arrives never appears.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertrail.operators import aggregates, checks, dedup, funnel, lines
from ordertrail.functions.exprs import cutoff_literal, trailing_cutoff
from ordertrail.plans.period import PERIOD_DAYS, PERIOD_END
from ordertrail.schemas import ITEM_COLUMNS, ORDER_ITEMS, ORDER_RECORDS, RECORD_COLUMNS
from ordertrail.session import run_dir, shared_dir
from ordertrail.sources.keyed import read_upserted, upsert_keyed
from ordertrail.sources.tables import read_table
from ordertrail.sources.versions import commit, current_version, new_version
from ordertrail.streaming.sources import run_available, start_batches, table_stream

KEY = "external_id"
BUCKETS = 16


def _table_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException:
        return False


def best_records_merger(spark: SparkSession, table: str, window=None):
    """A micro-batch handler merging the batch's best records into ``table``."""

    def handle(batch: DataFrame, epoch: int) -> None:
        rows = batch.select(*RECORD_COLUMNS)
        if rows.isEmpty():
            return
        if window is not None:
            rows = rows.where(F.col("date") >= window)
        upsert_keyed(
            spark,
            dedup.best_records(rows),
            table,
            KEY,
            BUCKETS,
            lambda both: dedup.best_records(both.select(*RECORD_COLUMNS)),
            epoch,
        )

    return handle


def lines_appender(table: str):
    """A micro-batch handler storing the batch's lines under its own epoch."""

    def handle(batch: DataFrame, epoch: int) -> None:
        if batch.isEmpty():
            return
        (
            batch.select(*ITEM_COLUMNS)
            .withColumn("_epoch", F.lit(epoch).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("_epoch")
            .parquet(table)
        )

    return handle


def stream_best_records(
    spark: SparkSession,
    folder: str,
    work: str,
    as_of: dt.date | str | None = None,
    days: int | None = None,
    max_files: int | None = None,
) -> str:
    """Drain the order-record stream into the keyed best-record table; return its path.

    The best record per key is a stateful streaming aggregation: Spark's
    state store keeps the current best of every key (and restores it from
    the checkpoint after a restart), and in update mode each micro-batch
    emits only the keys whose best changed, which are then upserted into
    the keyed table. No watermark bounds the state, because every key
    stays live; on a cluster a RocksDB state store keeps that state off
    the heap.
    """
    shared_dir(spark)
    stream = table_stream(spark, folder, "order_records", max_files)
    if days is not None:
        stream = stream.where(F.col("date") >= cutoff_literal(trailing_cutoff(as_of, days)))
    table = f"{work}/best_records"
    q = (
        dedup.best_records(stream)
        .writeStream.outputMode("update")
        .foreachBatch(best_records_merger(spark, table))
        .option("checkpointLocation", f"{work}/_progress/records")
        .trigger(availableNow=True)
        .start()
    )
    run_available([q])
    return table


def _tagged(stream: DataFrame, kind: str, columns: list[str], types: dict[str, str]) -> DataFrame:
    """A stream in the shared intake layout: ``kind`` plus every record and line column."""
    present = set(columns)
    return stream.select(
        F.lit(kind).alias("kind"),
        *[F.col(c) if c in present else F.lit(None).cast(t).alias(c) for c, t in types.items()],
    )


def intake_handler(spark: SparkSession, best: str, items: str, window, refresh=None):
    """Merge one micro-batch of records and lines, then refresh the maintained results.

    Records and lines of the same micro-batch are handled together: lines are
    stored first, the best records merged second, and ``refresh`` (if given)
    recomputes and overwrites the result tables from the two stored tables,
    so the results are current after every micro-batch. Each step replaces
    rather than appends, so a replayed micro-batch changes nothing.
    """
    merge_records = best_records_merger(spark, best, window)
    store_lines = lines_appender(items)

    def handle(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        store_lines(batch.where(F.col("kind") == "item").select(*ITEM_COLUMNS), epoch)
        merge_records(batch.where(F.col("kind") == "record").select(*RECORD_COLUMNS), epoch)
        batch.unpersist()
        if refresh is not None:
            refresh(epoch)

    return handle


def stream_order_intake(
    spark: SparkSession,
    folder: str,
    work: str,
    as_of: dt.date | str | None = PERIOD_END,
    days: int = PERIOD_DAYS,
    max_files: int | None = None,
    refresh=None,
) -> tuple[str, str]:
    """Drain the record and line streams as one streaming query.

    The two sources are unioned in a shared layout, so every micro-batch
    sees the records and lines that arrived together, in any order relative
    to each other. Progress is one checkpoint for both sources.
    """
    shared_dir(spark)
    window = cutoff_literal(trailing_cutoff(as_of, days))
    best = f"{work}/best_records"
    items = f"{work}/order_items"
    types = {f.name: f.dataType.simpleString() for f in ORDER_RECORDS.fields + ORDER_ITEMS.fields}
    records = _tagged(table_stream(spark, folder, "order_records", max_files), "record", RECORD_COLUMNS, types)
    lines_in = _tagged(table_stream(spark, folder, "order_items", max_files), "item", ITEM_COLUMNS, types)
    q = start_batches(
        records.unionByName(lines_in),
        intake_handler(spark, best, items, window, refresh),
        f"{work}/_progress/intake",
    )
    run_available([q])
    return best, items


def current_best(spark: SparkSession, best: str) -> DataFrame:
    return read_upserted(spark, best, ORDER_RECORDS)


def current_lines(spark: SparkSession, folder: str, best: str, items: str) -> DataFrame:
    """The export over the maintained tables."""
    records = current_best(spark, best)
    if _table_exists(spark, items):
        stored = spark.read.parquet(items).select(*ITEM_COLUMNS)
    else:
        stored = spark.createDataFrame([], ORDER_ITEMS)
    return lines.lines_of(records, stored, read_table(spark, folder, "sellers"))


def best_orders_stream(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Stream all order records into the keyed best-record table (no window)."""
    work = work or run_dir(spark, "best-orders-stream")
    table = stream_best_records(spark, folder, work)
    return current_best(spark, table)


def _maintained(spark: SparkSession, folder: str, work: str | None, purpose: str, build) -> DataFrame:
    """Run the intake and keep ``build(export)`` current in ``{work}/result``.

    Each refresh is written in full before it takes the place of the last one.
    """
    work = work or run_dir(spark, purpose)
    best, items = f"{work}/best_records", f"{work}/order_items"
    result = f"{work}/result"

    def refresh(epoch: int) -> None:
        version = new_version(result)
        build(current_lines(spark, folder, best, items)).write.parquet(version)
        commit(spark, result, version)

    stream_order_intake(spark, folder, work, refresh=refresh)
    if current_version(spark, result) is None:
        refresh(-1)
    return spark.read.parquet(current_version(spark, result))


def order_lines_stream(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """The export maintained from streamed records and lines.

    The export itself is not rewritten per micro-batch (it is as large as
    its inputs); it is read from the two maintained tables.
    """
    work = work or run_dir(spark, "order-lines-stream")
    best, items = stream_order_intake(spark, folder, work)
    return current_lines(spark, folder, best, items)


def sales_summary_stream(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """The channel and seller summary, refreshed after every micro-batch."""
    return _maintained(spark, folder, work, "summary-stream", aggregates.sales_summary)


def check_counts_stream(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """The four check counts, refreshed after every micro-batch."""
    return _maintained(spark, folder, work, "checks-stream", checks.check_counts)


def status_funnel_stream(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """The status funnel, refreshed after every micro-batch."""
    return _maintained(spark, folder, work, "funnel-stream", funnel.status_funnel)
