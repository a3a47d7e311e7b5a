"""Aggregates over the order-line export.

All of them are grouped aggregates that Spark runs as a partial (map-side)
and a final hash aggregate, so a hot group is combined before the shuffle.
Money sums stay decimal: ``sum`` of ``decimal(18,2)`` is ``decimal(28,2)``
and does not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SUMMARY_KEYS = ("channel", "seller")


def sales_summary(lines: DataFrame, by: tuple[str, ...] = SUMMARY_KEYS) -> DataFrame:
    """Revenue, cost, margin, line count and distinct orders per group.

    ``items_count`` counts lines, not units. ``unique_orders`` is an exact
    distinct count; Spark plans it as a second aggregation level keyed by
    (group, order_id), which the order-id partitioning of the join output
    already satisfies.
    """
    return lines.groupBy(*by).agg(
        F.sum("revenue").alias("revenue"),
        F.sum("cost").alias("cost"),
        F.sum("margin").alias("margin"),
        F.count(F.lit(1)).alias("items_count"),
        F.count_distinct("order_id").alias("unique_orders"),
    )


def sort_summary(summary: DataFrame) -> DataFrame:
    """Highest margin first; ties by channel, then seller."""
    return summary.orderBy(F.desc("margin"), "channel", "seller")


def summary_ranking(summary: DataFrame) -> DataFrame:
    """Position 1..n of each group by margin, highest first.

    The summary holds one row per channel and seller, a few hundred rows at
    most, so an unpartitioned window over it is cheap.
    """
    w = Window.orderBy(F.desc("margin"), F.asc("channel"), F.asc("seller"))
    return summary.select(
        F.row_number().over(w).cast("bigint").alias("position"), "channel", "seller", "margin"
    )


def channel_margin(lines: DataFrame) -> DataFrame:
    """Total margin per channel (exact strings); the first dashboard series."""
    return lines.groupBy("channel").agg(F.sum("margin").alias("margin"))


def order_statuses(lines: DataFrame) -> DataFrame:
    """Lines collapsed to orders: distinct (order_id, status) pairs."""
    return lines.select("order_id", "status").distinct()


def status_counts(lines: DataFrame) -> DataFrame:
    """Distinct orders per exact status value, cancelled and unknown ones included."""
    return order_statuses(lines).groupBy("status").agg(F.count(F.lit(1)).alias("orders"))


def export_size(lines: DataFrame) -> DataFrame:
    """One row, also for an empty export: lines, distinct orders and keys, emptiness."""
    return lines.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("external_id").alias("keys"),
    ).withColumn("is_empty", F.col("lines") == 0)


def approx_unique_orders(lines: DataFrame) -> DataFrame:
    """Estimated distinct orders per channel and seller.

    For very large exports: a sketch has a fixed size per group, so no
    aggregation level is keyed by order id. ``items_count`` is exact.
    """
    sketch = F.hll_sketch_agg("order_id", F.lit(16))
    return lines.groupBy(*SUMMARY_KEYS).agg(
        F.count(F.lit(1)).alias("items_count"),
        F.hll_sketch_estimate(sketch).cast("double").alias("approx_orders"),
    )
