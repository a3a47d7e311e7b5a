"""Jobs over the order-line export of one reporting period.

Each job reads the three order tables from ``folder`` (one Parquet file or
folder per table) and returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertrail.functions.exprs import trailing_cutoff
from ordertrail.operators import aggregates, checks, dedup, funnel, lines
from ordertrail.operators.ordering import with_position
from ordertrail.plans.period import PERIOD_DAYS, PERIOD_END
from ordertrail.session import run_dir
from ordertrail.sources.sinks import write_table
from ordertrail.sources.tables import read_order_tables, read_table

DateLike = dt.date | str | None


def _recent(spark: SparkSession, folder: str, as_of: DateLike, days: int) -> DataFrame:
    trailing_cutoff(as_of, days)
    return dedup.trailing_window(read_table(spark, folder, "order_records"), as_of, days)


def export_lines(
    spark: SparkSession, folder: str, as_of: DateLike = PERIOD_END, days: int = PERIOD_DAYS
) -> DataFrame:
    """The order-line export for one period (unsorted); a bad period is rejected before any table is opened."""
    trailing_cutoff(as_of, days)
    t = read_order_tables(spark, folder)
    return lines.order_lines(t.records, t.items, t.sellers, as_of, days)


def recent_order_records(
    spark: SparkSession, folder: str, as_of: DateLike = PERIOD_END, days: int = PERIOD_DAYS
) -> DataFrame:
    """Order records dated on or after the window's cutoff (no upper bound)."""
    return _recent(spark, folder, as_of, days)


def ranked_order_records(
    spark: SparkSession, folder: str, as_of: DateLike = PERIOD_END, days: int = PERIOD_DAYS
) -> DataFrame:
    """Rank of every recent record within its business key, best first."""
    return dedup.rank_records(_recent(spark, folder, as_of, days)).select("id", "external_id", "rn")


def best_order_records(
    spark: SparkSession, folder: str, as_of: DateLike = PERIOD_END, days: int = PERIOD_DAYS
) -> DataFrame:
    """One best record per business key among the recent records."""
    return dedup.best_records(_recent(spark, folder, as_of, days))


def superseded_order_records(
    spark: SparkSession, folder: str, as_of: DateLike = PERIOD_END, days: int = PERIOD_DAYS
) -> DataFrame:
    """Recent records that lost to a better record of their key, with the winner's id."""
    return dedup.superseded_records(dedup.rank_records(_recent(spark, folder, as_of, days)))


def order_lines_export(
    spark: SparkSession,
    folder: str,
    as_of: DateLike = PERIOD_END,
    days: int = PERIOD_DAYS,
    out: str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """The export: best recent record per key, joined to its lines and seller, with margin.

    The lines are written to ``out``, by default a new run folder, in delivery
    order, as Parquet or CSV.
    """
    found = export_lines(spark, folder, as_of, days)
    write_table(lines.sort_lines(found), out or run_dir(spark, "order-lines"), fmt)
    return found


def undeduplicated_order_lines(
    spark: SparkSession, folder: str, as_of: DateLike = PERIOD_END, days: int = PERIOD_DAYS
) -> DataFrame:
    """Every recent record joined to its lines, to show what deduplication removes."""
    t = read_order_tables(spark, folder)
    return lines.undeduplicated_lines(t.records, t.items, t.sellers, as_of, days)


def undeduplicated_duplicate_lines(
    spark: SparkSession, folder: str, as_of: DateLike = PERIOD_END, days: int = PERIOD_DAYS
) -> DataFrame:
    """The repeated-key check on lines that skipped deduplication."""
    return checks.duplicate_key_lines(undeduplicated_order_lines(spark, folder, as_of, days))


def item_margins(spark: SparkSession, folder: str) -> DataFrame:
    """Margin of every item row, before any filter or join."""
    return lines.item_margins(read_table(spark, folder, "order_items"))


def records_with_seller(spark: SparkSession, folder: str) -> DataFrame:
    """Every order record with its seller name or the placeholder."""
    return lines.records_with_seller(
        read_table(spark, folder, "order_records"), read_table(spark, folder, "sellers")
    )


def order_lines_count(
    spark: SparkSession, folder: str, as_of: DateLike = PERIOD_END, days: int = PERIOD_DAYS
) -> DataFrame:
    """Size of the export: lines, distinct orders and keys, emptiness."""
    return aggregates.export_size(export_lines(spark, folder, as_of, days))


def approx_unique_orders(
    spark: SparkSession, folder: str, as_of: DateLike = PERIOD_END, days: int = PERIOD_DAYS
) -> DataFrame:
    """Approximate distinct orders per channel and seller, with exact line counts."""
    return aggregates.approx_unique_orders(export_lines(spark, folder, as_of, days))


def order_lines_sorted(
    spark: SparkSession, folder: str, as_of: DateLike = PERIOD_END, days: int = PERIOD_DAYS
) -> DataFrame:
    """The export in delivery order with gap-free positions."""
    export = export_lines(spark, folder, as_of, days).select(
        "order_id", "date", "external_id", "sku", "qty", "revenue", "cost"
    )
    return with_position(export, export_order())


def export_order() -> list:
    """Delivery order of the export: newest date first, then key, article and amounts."""
    return [
        F.col("date").desc(),
        F.col("external_id").asc(),
        F.col("sku").asc(),
        F.col("order_id").asc(),
        F.col("qty").asc(),
        F.col("revenue").asc(),
        F.col("cost").asc(),
    ]


def sales_summary(
    spark: SparkSession, folder: str, as_of: DateLike = PERIOD_END, days: int = PERIOD_DAYS
) -> DataFrame:
    """Revenue, cost, margin, lines and distinct orders per channel and seller."""
    return aggregates.sort_summary(aggregates.sales_summary(export_lines(spark, folder, as_of, days)))


def summary_ranking(
    spark: SparkSession, folder: str, as_of: DateLike = PERIOD_END, days: int = PERIOD_DAYS
) -> DataFrame:
    """Channel and seller groups by margin, highest first, with positions."""
    return aggregates.summary_ranking(aggregates.sales_summary(export_lines(spark, folder, as_of, days)))


def channel_margin(
    spark: SparkSession, folder: str, as_of: DateLike = PERIOD_END, days: int = PERIOD_DAYS
) -> DataFrame:
    """Total margin per channel, ordered by channel."""
    return aggregates.channel_margin(export_lines(spark, folder, as_of, days)).orderBy("channel")


def status_funnel(
    spark: SparkSession, folder: str, as_of: DateLike = PERIOD_END, days: int = PERIOD_DAYS
) -> DataFrame:
    """The five-stage status funnel with conversions and labels."""
    return funnel.status_funnel(export_lines(spark, folder, as_of, days))


def order_statuses(
    spark: SparkSession, folder: str, as_of: DateLike = PERIOD_END, days: int = PERIOD_DAYS
) -> DataFrame:
    """Distinct (order_id, status) pairs of the export."""
    return aggregates.order_statuses(export_lines(spark, folder, as_of, days))


def status_counts(
    spark: SparkSession, folder: str, as_of: DateLike = PERIOD_END, days: int = PERIOD_DAYS
) -> DataFrame:
    """Distinct exported orders per exact status value."""
    return aggregates.status_counts(export_lines(spark, folder, as_of, days))


def check_counts(
    spark: SparkSession, folder: str, as_of: DateLike = PERIOD_END, days: int = PERIOD_DAYS
) -> DataFrame:
    """Failing lines per data-quality rule, all four rules present."""
    return checks.check_counts(export_lines(spark, folder, as_of, days))


def check_rows(
    spark: SparkSession, folder: str, as_of: DateLike = PERIOD_END, days: int = PERIOD_DAYS
) -> DataFrame:
    """Every failing export line under the name of each rule it fails."""
    return checks.check_rows(export_lines(spark, folder, as_of, days))


def non_positive_qty_lines(
    spark: SparkSession, folder: str, as_of: DateLike = PERIOD_END, days: int = PERIOD_DAYS
) -> DataFrame:
    """Export lines with zero or negative quantity."""
    return checks.failing_lines(export_lines(spark, folder, as_of, days), "non_positive_qty")


def negative_margin_lines(
    spark: SparkSession, folder: str, as_of: DateLike = PERIOD_END, days: int = PERIOD_DAYS
) -> DataFrame:
    """Export lines sold below cost."""
    return checks.failing_lines(export_lines(spark, folder, as_of, days), "negative_margin")


def missing_seller_lines(
    spark: SparkSession, folder: str, as_of: DateLike = PERIOD_END, days: int = PERIOD_DAYS
) -> DataFrame:
    """Export lines under the UNKNOWN_SELLER placeholder."""
    return checks.failing_lines(export_lines(spark, folder, as_of, days), "missing_seller")


def duplicate_external_id_lines(
    spark: SparkSession, folder: str, as_of: DateLike = PERIOD_END, days: int = PERIOD_DAYS
) -> DataFrame:
    """Export lines of keys with more than one order id; empty after deduplication."""
    return checks.duplicate_key_lines(export_lines(spark, folder, as_of, days))


def keys_without_lines(
    spark: SparkSession, folder: str, as_of: DateLike = PERIOD_END, days: int = PERIOD_DAYS
) -> DataFrame:
    """Business keys that vanish from the export because their best record has no lines.

    One aggregate per key both chooses the best record (carrying whether it
    has lines) and counts the key's other recent records that have lines.
    """
    recent = _recent(spark, folder, as_of, days)
    with_lines = (
        read_table(spark, folder, "order_items")
        .select(F.col("order_id").alias("id"))
        .distinct()
        .withColumn("has_lines", F.lit(True))
    )
    flagged = recent.join(with_lines, "id", "left").withColumn(
        "has_lines", F.coalesce("has_lines", F.lit(False))
    )
    per_key = flagged.groupBy("external_id").agg(
        F.max(F.struct(dedup.preference().alias("pref"), F.col("id"), F.col("has_lines"))).alias("best"),
        F.count_if("has_lines").alias("other_records"),
    )
    return per_key.where(~F.col("best.has_lines")).select(
        "external_id", F.col("best.id").alias("winner_id"), F.col("other_records").cast("bigint")
    )
