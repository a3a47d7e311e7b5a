"""Nightly work on deliveries: merge them into the stored order tables, and see what they would change."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertrail.operators import dedup
from ordertrail.operators.keys import checkpointed, rows_without_keys
from ordertrail.plans.feed import feed_lines, judgements, load_deliveries, loaded_items, loaded_records
from ordertrail.plans.period import PERIOD_DAYS, PERIOD_END
from ordertrail.plans.report import build_report
from ordertrail.schemas import ITEM_COLUMNS, RECORD_COLUMNS
from ordertrail.session import run_dir
from ordertrail.sources.tables import OrderTables, read_table
from ordertrail.sources.versions import commit, current_version, new_version

KEY = dedup.KEY


def all_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of the first deliveries and of later ones."""
    return feed_lines(spark, folder).unionByName(read_table(spark, folder, "feed_redeliveries"))


def stored_tables(spark: SparkSession, folder: str, root: str) -> tuple[DataFrame, DataFrame]:
    """Records and lines with the delivery that brought them, null for the given tables.

    They are those of the last complete run under ``root``, before the first
    run those in ``folder``.
    """
    version = current_version(spark, root)
    if version:
        return spark.read.parquet(f"{version}/order_records"), spark.read.parquet(f"{version}/order_items")
    batch = F.lit(None).cast("bigint").alias("batch_id")
    records, items = read_table(spark, folder, "order_records"), read_table(spark, folder, "order_items")
    return records.select(batch, *RECORD_COLUMNS), items.select(batch, *ITEM_COLUMNS)


def merge_deliveries(
    stored: tuple[DataFrame, DataFrame], delivered: tuple[DataFrame, DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """The current records and their lines, both with their ``batch_id``.

    A record is current if no later delivery has its id. Its lines come from
    the same source: they replace all earlier ones, even if there are none.
    The order in which deliveries are merged doesn't matter, and merging one
    again changes nothing.

    Only the ids in the deliveries are compared with the stored tables, whose
    other rows are passed on without a shuffle.
    """
    records, items = stored
    new_records, new_items = delivered
    values = [c for c in RECORD_COLUMNS if c != "id"]
    latest = new_records.groupBy("id").agg(F.max(F.struct("batch_id", *values)).alias("r")).select("id", "r.*")
    latest = checkpointed(latest)
    newer = records.where("batch_id IS NOT NULL").select("id", F.col("batch_id").alias("stored"))
    newer = newer.join(latest.select("id", "batch_id"), "id").where("stored > batch_id").select("id")
    arriving = checkpointed(latest.join(newer, "id", "left_anti").select("batch_id", *RECORD_COLUMNS))
    ids = arriving.select("batch_id", F.col("id").alias("order_id"))
    return (
        rows_without_keys(records, "id", arriving.select("id")).unionByName(arriving),
        rows_without_keys(items, "order_id", arriving.select("id")).unionByName(
            new_items.select("batch_id", *ITEM_COLUMNS).join(ids, ["batch_id", "order_id"], "left_semi")
        ),
    )


def refresh_sales_report(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    as_of: dt.date | str | None = PERIOD_END,
    days: int = PERIOD_DAYS,
) -> DataFrame:
    """Merge every accepted delivery into the stored order tables and rebuild the report from them.

    Under ``out``, each run writes a new version: the outcome of each delivery,
    with the lines of rejected ones, the merged tables and the report. It
    becomes current as a whole once all is written, so a run that stops
    earlier loses and doubles nothing; the next one starts from the last
    complete version. Returns the channel and seller summary.
    """
    root = out or run_dir(spark, "nightly")
    version = new_version(root)
    load_deliveries(spark, all_deliveries(spark, folder), f"{version}/deliveries")
    delivered = loaded_records(spark, f"{version}/deliveries"), loaded_items(spark, f"{version}/deliveries")
    names = ["order_records", "order_items"]
    for name, table in zip(names, merge_deliveries(stored_tables(spark, folder, root), delivered), strict=True):
        table.write.parquet(f"{version}/{name}")
    records, items = (spark.read.parquet(f"{version}/{name}") for name in names)
    tables = OrderTables(records.select(*RECORD_COLUMNS), items.select(*ITEM_COLUMNS), read_table(spark, folder, "sellers"))
    paths = build_report(spark, tables, f"{version}/report", days, as_of)
    commit(spark, root, version)
    return spark.read.parquet(paths["summary"])


def _packed(columns: list[str], prefix: str = "") -> Column:
    """A record as one value that is greater the better the record is."""
    rest = [F.col(prefix + c).alias(c) for c in columns if c not in ("id", "delivered_at", "updated_at")]
    return F.struct(dedup.preference(prefix).alias("preference"), *rest)


def delivery_overlap(records: DataFrame, delivered: DataFrame) -> DataFrame:
    """What each delivery would change if it alone were merged into ``records``.

    Merging takes the stored records of the delivered ids away, so the best
    stored record of a key isn't always the one to compare with. The stored
    records of all delivered keys are ranked once. If a delivery takes ranks 1
    to n of a key away, the best that is left has rank n + 1.
    """
    delivered = checkpointed(delivered.select("batch_id", *RECORD_COLUMNS))
    keys = delivered.select(KEY).distinct()
    ranked = dedup.rank_records(records.join(keys, KEY, "left_semi").select(*RECORD_COLUMNS))
    ranked = checkpointed(ranked.select(KEY, "rn", "id", _packed(RECORD_COLUMNS).alias("stored")))

    known = records.select("id", F.col("updated_at").alias("stored_update"))
    ids = delivered.join(known, "id", "left").groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("record_count"),
        F.count("stored_update").alias("known_ids"),
        F.count_if(F.col("updated_at") < F.col("stored_update")).alias("older_ids"),
    )

    # A window group holds the records of one key that one delivery replaces.
    taken = delivered.select("batch_id", "id").join(ranked.select(KEY, "rn", "id"), "id")
    place = F.row_number().over(Window.partitionBy("batch_id", KEY).orderBy("rn"))
    first = taken.withColumn("place", place).groupBy("batch_id", KEY).agg((F.count_if(F.expr("rn = place")) + 1).alias("rn"))
    best = delivered.groupBy("batch_id", KEY).agg(F.max(_packed(RECORD_COLUMNS)).alias("new"))
    wanted = best.join(first, ["batch_id", KEY], "left").withColumn("rn", F.coalesce("rn", F.lit(1)))
    left = ranked.select(KEY, "rn", F.col("stored").alias("left"))
    before = ranked.where("rn = 1").select(KEY, F.col("stored").alias("before"))
    compared = wanted.join(left, [KEY, "rn"], "left").join(before, KEY, "left")
    changed = ~F.greatest("new", "left").eqNullSafe(F.col("before"))
    changes = compared.groupBy("batch_id").agg(F.count(F.lit(1)).alias("key_count"), F.count_if(changed).alias("changed_keys"))
    return ids.join(changes, "batch_id").select("batch_id", "record_count", "known_ids", "older_ids", "key_count", "changed_keys")


def feed_delivery_overlap(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Per accepted delivery, how much of it is stored already and what it would change, to find stale ones."""
    store = store or run_dir(spark, "deliveries")
    load_deliveries(spark, all_deliveries(spark, folder), store)
    found = delivery_overlap(read_table(spark, folder, "order_records"), loaded_records(spark, store))
    accepted = judgements(spark, store).where("accepted").select("batch_id")
    return accepted.join(found, "batch_id", "left").na.fill(0)
