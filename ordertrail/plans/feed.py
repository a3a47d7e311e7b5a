"""Loading raw CSV deliveries, and merging accepted ones into the order tables.

A delivery is accepted or rejected as a whole. Its complete outcome (the
judgement, the typed order records and lines of an accepted delivery, or
every line of a rejected one with the rules each line fails) is written to
one partition folder of the delivery store, ``batch_id=<id>``, with dynamic
partition overwrite. Reloading a delivery therefore replaces its previous
outcome in one step, and deliveries not in the run are left alone. Both
files of a delivery are validated before anything of it is written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertrail.plans.period import PERIOD_DAYS, PERIOD_END
from ordertrail.plans.report import build_report
from ordertrail.schemas import ITEM_COLUMNS, MONEY, RECORD_COLUMNS
from ordertrail.session import run_dir, shared_dir
from ordertrail.sources import feed as csvfeed
from ordertrail.sources.keyed import read_keyed, write_keyed
from ordertrail.sources.tables import OrderTables, read_table

LINES_PER_FILE = 100_000

STORE_COLUMNS = {
    "kind": "string",
    "file_name": "string",
    "line_no": "bigint",
    "line": "string",
    "rules": "array<string>",
    "accepted": "boolean",
    "order_rows": "bigint",
    "item_rows": "bigint",
    "violations": "bigint",
    "id": "bigint",
    "external_id": "string",
    "date": "timestamp_ntz",
    "channel": "string",
    "seller_id": "bigint",
    "status": "string",
    "updated_at": "timestamp_ntz",
    "delivered_at": "timestamp_ntz",
    "order_id": "bigint",
    "sku": "string",
    "qty": "bigint",
    "revenue": MONEY.simpleString(),
    "cost": MONEY.simpleString(),
}


def _store_rows(df: DataFrame, kind: str) -> DataFrame:
    present = set(df.columns)
    cols = [
        F.col(c).cast(t).alias(c) if c in present else F.lit(None).cast(t).alias(c)
        for c, t in STORE_COLUMNS.items()
        if c != "kind"
    ]
    return df.select("batch_id", F.lit(kind).alias("kind"), *cols)


def delivery_outcomes(feed: DataFrame, judged: DataFrame, files: DataFrame) -> DataFrame:
    """Rows of the delivery store for every delivery in ``feed``."""
    verdict = csvfeed.judgement_from(feed, judged, files)
    accepted = verdict.where("accepted").select("batch_id")
    rejected = verdict.where(~F.col("accepted")).select("batch_id")
    records = csvfeed.parsed_from(judged, csvfeed.ORDERS_FILE).join(accepted, "batch_id", "left_semi")
    items = csvfeed.parsed_from(judged, csvfeed.ITEMS_FILE).join(accepted, "batch_id", "left_semi")
    rules = csvfeed.quarantine_from(judged, files).groupBy("batch_id", "file_name", "line_no").agg(
        F.array_sort(F.collect_set("rule")).alias("rules")
    )
    held = (
        feed.join(rejected, "batch_id", "left_semi")
        .join(rules, ["batch_id", "file_name", "line_no"], "left")
        .withColumn("rules", F.coalesce("rules", F.array().cast("array<string>")))
    )
    return (
        _store_rows(verdict, "judgement")
        .unionByName(_store_rows(records.drop("valid"), "order"))
        .unionByName(_store_rows(items.drop("valid"), "item"))
        .unionByName(_store_rows(held, "rejected_line"))
    )


def load_deliveries(spark: SparkSession, feed: DataFrame, store: str) -> None:
    """Validate every delivery in ``feed`` and write its outcome to ``store``.

    Rows are hash-partitioned on (delivery, kind, block of 100,000 lines):
    a very large delivery is written by several tasks, a delivery folder
    receives few files however its lines were spread over the input, and
    no sampling pass is needed as for a range partitioning.
    """
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared_dir(spark)
    judged, files = csvfeed.judge(feed)
    # The judged lines feed four outputs; a reliable checkpoint parses the
    # feed once and cuts the lineage before the write.
    judged = judged.checkpoint()
    (
        delivery_outcomes(feed, judged, files)
        .repartition(parts, "batch_id", "kind", F.floor(F.coalesce("line_no", F.lit(0)) / LINES_PER_FILE))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(store)
    )


def _store(spark: SparkSession, store: str) -> DataFrame:
    """The delivery store; the partition column is read back as ``bigint``."""
    return spark.read.parquet(store).withColumn("batch_id", F.col("batch_id").cast("bigint"))


def judgements(spark: SparkSession, store: str) -> DataFrame:
    return _store(spark, store).where(F.col("kind") == "judgement").select(
        "batch_id", "accepted", "order_rows", "item_rows", "violations"
    )


def loaded_records(spark: SparkSession, store: str) -> DataFrame:
    """Typed order records of accepted deliveries, with their batch and line."""
    return _store(spark, store).where(F.col("kind") == "order").select(
        "batch_id", "line_no", *RECORD_COLUMNS
    )


def loaded_items(spark: SparkSession, store: str) -> DataFrame:
    """Typed order lines of accepted deliveries, with their batch and line."""
    return _store(spark, store).where(F.col("kind") == "item").select(
        "batch_id", "line_no", *ITEM_COLUMNS
    )


def rejected_lines(spark: SparkSession, store: str) -> DataFrame:
    """Every raw line of a rejected delivery, with the rules it fails."""
    return _store(spark, store).where(F.col("kind") == "rejected_line").select(
        "batch_id", "file_name", "line_no", "line", "rules"
    )


def feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "feed_lines")


def load_order_feed(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Load every delivery of the feed and return the judgement of each."""
    store = store or run_dir(spark, "deliveries")
    load_deliveries(spark, feed_lines(spark, folder), store)
    return judgements(spark, store)


def feed_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Failing lines per delivery file and rule."""
    return csvfeed.violations(feed_lines(spark, folder))


def feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Every failing raw line with the rule it fails."""
    return csvfeed.quarantine(feed_lines(spark, folder))


def feed_orders_parsed(spark: SparkSession, folder: str) -> DataFrame:
    """Typed order records of all deliveries, bound by header name."""
    return csvfeed.parsed(feed_lines(spark, folder), csvfeed.ORDERS_FILE)


def feed_items_parsed(spark: SparkSession, folder: str) -> DataFrame:
    """Typed order lines of all deliveries, bound by header name."""
    return csvfeed.parsed(feed_lines(spark, folder), csvfeed.ITEMS_FILE)


def feed_orphan_items(spark: SparkSession, folder: str) -> DataFrame:
    """Valid item lines naming no order of their own delivery (reported only)."""
    return csvfeed.orphan_items(feed_lines(spark, folder))


def latest_records(loaded: DataFrame) -> DataFrame:
    """One record per id: the one from the highest batch."""
    best = loaded.groupBy("id").agg(
        F.max(F.struct(F.col("batch_id"), *[F.col(c) for c in RECORD_COLUMNS if c != "id"])).alias("r")
    )
    return best.select("id", *[F.col(f"r.{c}").alias(c) for c in RECORD_COLUMNS if c != "id"])


def merge_records(records: DataFrame, loaded: DataFrame) -> DataFrame:
    """Upsert loaded records into the order table by id; the highest batch wins.

    Idempotent: merging the same deliveries again gives the same rows.
    """
    base = records.select(F.lit(None).cast("bigint").alias("batch_id"), *RECORD_COLUMNS)
    incoming = loaded.select("batch_id", *RECORD_COLUMNS)
    both = base.unionByName(incoming)
    best = both.groupBy("id").agg(
        F.max(
            F.struct(
                F.col("batch_id").isNotNull().alias("from_feed"),
                F.col("batch_id"),
                *[F.col(c) for c in RECORD_COLUMNS if c != "id"],
            )
        ).alias("r")
    )
    return best.select("id", *[F.col(f"r.{c}").alias(c) for c in RECORD_COLUMNS if c != "id"])


def merge_feed_records(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load the feed, then upsert accepted records into a copy of the order table keyed by id."""
    work = out or run_dir(spark, "merge-records")
    store = f"{work}/deliveries"
    load_deliveries(spark, feed_lines(spark, folder), store)
    merged = merge_records(read_table(spark, folder, "order_records"), loaded_records(spark, store))
    write_keyed(merged, f"{work}/order_records", "id", 64)
    return read_keyed(spark, f"{work}/order_records").select(*RECORD_COLUMNS)


def merge_feed_items(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Load the feed, then add accepted lines, tagged by delivery, to the line table.

    The lines stay in the delivery store, which replaces each delivery as a
    unit: a reload never doubles lines, and a delivery that is rejected on
    reload takes its earlier lines away.
    """
    store = f"{out or run_dir(spark, 'merge-items')}/deliveries"
    load_deliveries(spark, feed_lines(spark, folder), store)
    base = read_table(spark, folder, "order_items").select(F.lit(None).cast("bigint").alias("batch_id"), *ITEM_COLUMNS)
    return base.unionByName(loaded_items(spark, store).select("batch_id", *ITEM_COLUMNS))


def feed_sales_report(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    as_of: dt.date | str | None = PERIOD_END,
    days: int = PERIOD_DAYS,
) -> DataFrame:
    """End to end: load the deliveries, then build the report from accepted ones.

    Returns the channel and seller summary; all report tables are written
    under ``out``.
    """
    work = out or run_dir(spark, "feed-report")
    store = f"{work}/deliveries"
    load_deliveries(spark, feed_lines(spark, folder), store)
    tables = OrderTables(
        latest_records(loaded_records(spark, store)),
        loaded_items(spark, store).select(*ITEM_COLUMNS),
        read_table(spark, folder, "sellers"),
    )
    paths = build_report(spark, tables, f"{work}/report", days, as_of)
    return spark.read.parquet(paths["summary"])
