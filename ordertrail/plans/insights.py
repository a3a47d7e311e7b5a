"""Further views of the export and of deduplication."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertrail.operators import dedup, lines
from ordertrail.operators.keys import checkpointed
from ordertrail.operators.ordering import with_position, with_running_sum
from ordertrail.operators.percentiles import percentiles
from ordertrail.plans.export import export_lines
from ordertrail.plans.period import PERIOD_DAYS, PERIOD_END
from ordertrail.sources.tables import read_table

DateLike = dt.date | str | None


def monthly_sales(
    spark: SparkSession, folder: str, as_of: DateLike = PERIOD_END, days: int = PERIOD_DAYS
) -> DataFrame:
    """Revenue, cost, margin, lines and distinct orders per calendar month of the order date."""
    export = export_lines(spark, folder, as_of, days)
    return (
        export.withColumn("month", F.date_trunc("month", F.col("date")).cast("date"))
        .groupBy("month")
        .agg(
            F.sum("revenue").alias("revenue"),
            F.sum("cost").alias("cost"),
            F.sum("margin").alias("margin"),
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("order_id").alias("orders"),
        )
        .orderBy("month")
    )


def seller_resend_share(
    spark: SparkSession, folder: str, as_of: DateLike = PERIOD_END, days: int = PERIOD_DAYS
) -> DataFrame:
    """Per seller, how many recent records lost deduplication to another record of their key.

    A high share points at a seller whose systems resend orders. The
    winner of each key comes from the skew-safe grouped maximum; the
    records are compared with it by joining on the key. Sellers are told
    apart by id, so unknown ones and those without an id have their own rows.
    """
    records = read_table(spark, folder, "order_records")
    recent = dedup.trailing_window(records, as_of, days)
    best = dedup.best_records(recent, columns=["external_id", "id"])
    winners = checkpointed(best.select("external_id", F.col("id").alias("winner_id")))
    judged = recent.join(winners, "external_id", "inner").withColumn("lost", F.col("id") != F.col("winner_id"))
    per_seller = judged.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("records"), F.count_if("lost").alias("superseded")
    )
    return lines.attach_seller(per_seller, read_table(spark, folder, "sellers")).select(
        "seller_id", "seller", "records", "superseded", (F.col("superseded") / F.col("records")).alias("superseded_share")
    )


def delivery_times(
    spark: SparkSession, folder: str, as_of: DateLike = PERIOD_END, days: int = PERIOD_DAYS
) -> DataFrame:
    """How long orders take from placement to delivery, per channel and seller.

    Counts the best recent records, with or without lines, and those with a
    delivery time, whatever their status. The median and the 90th percentile
    are exact, in hours; both are null for a group without deliveries.
    """
    recent = dedup.trailing_window(read_table(spark, folder, "order_records"), as_of, days)
    best = dedup.best_records(recent, columns=["external_id", "id", "date", "channel", "seller_id", "delivered_at"])
    hours = F.timestamp_diff("MICROSECOND", F.col("date"), F.col("delivered_at")) / F.lit(3_600_000_000)
    named = lines.attach_seller(best, read_table(spark, folder, "sellers"))
    orders = checkpointed(named.select("channel", "seller", hours.alias("hours")))
    counts = orders.groupBy("channel", "seller").agg(
        F.count(F.lit(1)).alias("order_count"), F.count("hours").alias("delivered_count")
    )
    times = percentiles(orders, ["channel", "seller"], "hours", {"median_hours": 0.5, "p90_hours": 0.9})
    return counts.join(times, ["channel", "seller"], "left").select(*counts.columns, "median_hours", "p90_hours")


def article_sales(
    spark: SparkSession, folder: str, as_of: DateLike = PERIOD_END, days: int = PERIOD_DAYS
) -> DataFrame:
    """Sales per article over the export, best seller first, with the running share of revenue.

    Articles are told apart by their exact text. The running share is null
    when all articles together have no revenue.
    """
    per_article = (
        export_lines(spark, folder, as_of, days)
        .groupBy("sku")
        .agg(
            F.sum("qty").alias("units"),
            F.sum("revenue").cast("decimal(28,2)").alias("revenue"),
            F.sum("margin").cast("decimal(28,2)").alias("margin"),
            F.count_distinct("order_id").alias("unique_orders"),
        )
    )
    ranked = with_running_sum(with_position(per_article, [F.desc("revenue"), F.asc("sku")]), "revenue", "running_revenue")
    total = ranked.agg(F.sum("revenue").alias("_total"))
    share = F.when(F.col("_total") != 0, F.col("running_revenue").cast("double") / F.col("_total").cast("double"))
    # The total is a single row.
    return ranked.join(F.broadcast(total)).select(
        "position", *per_article.columns, F.col("running_revenue").cast("decimal(28,2)"), share.alias("running_share")
    )


def article_pairs(
    spark: SparkSession, folder: str, as_of: DateLike = PERIOD_END, days: int = PERIOD_DAYS
) -> DataFrame:
    """Articles ordered together: how many orders hold both, and how that compares with chance.

    An order holds an article if it has any line with it. A ``lift`` above 1
    means that the two are together more often than independent choices would be.
    """
    held = checkpointed(export_lines(spark, folder, as_of, days).select("order_id", "sku").distinct())
    pairs = held.alias("a").join(held.alias("b"), F.expr("a.order_id = b.order_id AND a.sku < b.sku"))
    together = pairs.groupBy(F.col("a.sku").alias("sku_a"), F.col("b.sku").alias("sku_b")).agg(F.count(F.lit(1)).alias("pair_orders"))
    each = checkpointed(held.groupBy("sku").agg(F.count(F.lit(1)).alias("orders")))
    orders = held.agg(F.count_distinct("order_id").cast("double").alias("n"))
    counted = together.join(each.toDF("sku_a", "orders_a"), "sku_a").join(each.toDF("sku_b", "orders_b"), "sku_b")
    lift = F.col("pair_orders") * F.col("n") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    # The number of orders is a single row.
    return counted.join(F.broadcast(orders)).select("sku_a", "sku_b", "pair_orders", "orders_a", "orders_b", lift.alias("lift"))
