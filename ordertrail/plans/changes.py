"""What accepted deliveries change downstream: the lines of the export, and the scheduled reports."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertrail.functions.exprs import cutoff_literal
from ordertrail.operators import backfill as bf
from ordertrail.operators import changes
from ordertrail.operators.keys import checkpointed
from ordertrail.plans.feed import load_deliveries, loaded_items, loaded_records
from ordertrail.plans.nightly import all_deliveries, merge_deliveries
from ordertrail.plans.period import PERIOD_DAYS, PERIOD_END
from ordertrail.schemas import ITEM_COLUMNS, LINE_COLUMNS, MONEY_SUM, RECORD_COLUMNS
from ordertrail.session import run_dir
from ordertrail.sources.tables import read_table
from ordertrail.sources.versions import commit, new_version

GROUP = ["request_id", "channel", "seller"]
SUMS = bf.SUMMARY_SUMS
REPORT = "request_id bigint, channel string, seller string, revenue decimal(28,2), cost decimal(28,2), " + (
    "margin decimal(28,2), items_count bigint, unique_orders bigint"
)


def _given(table: DataFrame, columns: list[str]) -> DataFrame:
    return table.select(F.lit(None).cast("bigint").alias("batch_id"), *columns)


def export_changes(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    as_of: dt.date | str | None = PERIOD_END,
    days: int = PERIOD_DAYS,
) -> DataFrame:
    """The order lines that leave and join the export with each accepted delivery.

    A copy of the export can follow by adding ``change_count`` copies of each
    line, or taking them away. The changes of each delivery are written to a
    folder of their own. A run writes a new version under ``out``, which
    becomes current once it is complete.
    """
    root = out or run_dir(spark, "export-changes")
    version = new_version(root)
    store = f"{version}/deliveries"
    load_deliveries(spark, all_deliveries(spark, folder), store)
    moved = changes.best_record_changes(read_table(spark, folder, "order_records"), loaded_records(spark, store), as_of, days)
    items = _given(read_table(spark, folder, "order_items"), ITEM_COLUMNS).unionByName(
        loaded_items(spark, store).select("batch_id", *ITEM_COLUMNS)
    )
    found = changes.line_changes(moved, items, read_table(spark, folder, "sellers"))
    found.write.partitionBy("batch_id").parquet(f"{version}/export_changes")
    commit(spark, root, version)
    written = spark.read.schema(found.schema).parquet(f"{version}/export_changes")
    return written.select("batch_id", *LINE_COLUMNS, "change_count")


def stored_reports(spark: SparkSession, out: str) -> DataFrame:
    """The reports under ``out``, without the groups that deliveries have emptied."""
    try:
        reports = spark.read.schema(REPORT).parquet(f"{out}/summary")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        reports = spark.createDataFrame([], REPORT)
    return reports.where("items_count > 0").select(*GROUP, *SUMS)


def _replace_outdated(spark: SparkSession, reports: DataFrame, out: str) -> None:
    """Write the reports that differ from the stored ones in their place, and no others.

    A report is a folder. One that a stopped run left out or unfinished
    differs from the stored state, so the next run writes it. Groups without
    lines are written too: a report that became empty still replaces its old
    rows.
    """
    now = reports.where("items_count > 0").withColumn("n", F.lit(1))
    both = now.unionByName(stored_reports(spark, out).withColumn("n", F.lit(-1)))
    differing = both.groupBy(*GROUP, *SUMS).agg(F.sum("n").alias("n")).where("n != 0")
    outdated = checkpointed(differing.select("request_id").distinct())
    (
        reports.join(outdated, "request_id", "left_semi")
        .repartition("request_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("request_id")
        .parquet(f"{out}/summary")
    )


def refresh_outdated_reports(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Find the scheduled reports whose figures new deliveries change, and rebuild only those.

    ``out`` is the folder of the scheduled reports; those that it lacks are
    added. The new figures are the old ones plus the changes of the business
    keys in the deliveries, so the merged tables are never summed as a whole.
    Returns the reports that change, with their total margins.
    """
    out = out or run_dir(spark, "reports")
    store = f"{run_dir(spark, 'report-deliveries')}/deliveries"
    load_deliveries(spark, all_deliveries(spark, folder), store)
    delivered = loaded_records(spark, store), loaded_items(spark, store)

    numbered = checkpointed(bf.numbered_cutoffs(read_table(spark, folder, "report_requests")))
    earliest = cutoff_literal(numbered.agg(F.min("cutoff")).first()[0] or dt.datetime.max)
    sellers = read_table(spark, folder, "sellers")
    stored = (
        _given(read_table(spark, folder, "order_records").where(F.col("date") >= earliest), RECORD_COLUMNS),
        _given(read_table(spark, folder, "order_items"), ITEM_COLUMNS),
    )
    old = checkpointed(bf.backfill_summary(bf.winners_with_totals(*stored, sellers, numbered), numbered))

    records, items = merge_deliveries(stored, delivered)
    merged = records.where(F.col("date") >= earliest), items
    sides = [bf.winners_with_totals(*t, sellers, numbered) for t in changes.touched_tables(stored, merged, delivered[0])]
    moved = checkpointed(bf.summary_changes(*sides, numbered))

    total = [F.sum(c).cast(old.schema[c].dataType).alias(c) for c in SUMS]
    _replace_outdated(spark, old.unionByName(moved).groupBy(*GROUP).agg(*total), out)
    before = old.groupBy("request_id").agg(F.sum("margin").alias("old"))
    found = moved.groupBy("request_id").agg(F.count(F.lit(1)).alias("changed_groups"), F.sum("margin").alias("change"))
    old_margin = F.coalesce("old", F.lit(0))
    return found.join(before, "request_id", "left").select(
        "request_id",
        "changed_groups",
        old_margin.cast(MONEY_SUM).alias("old_margin"),
        (old_margin + F.col("change")).cast(MONEY_SUM).alias("new_margin"),
    )
