"""The five-stage order-status funnel.

It counts orders *currently* in each stage, not orders that ever reached it,
so conversions above 100% are normal (most orders sit in ``delivered``).
Statuses off the stage list, including ``cancelled`` and variants such as
``Delivered``, count nowhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertrail.functions.exprs import percent, percent_label

# Funnel stages in order: (step, status).
STAGES = [(1, "created"), (2, "paid"), (3, "prod_started"), (4, "shipped"), (5, "delivered")]


def stage_rows(stages: list[tuple[int, str]] = STAGES) -> Column:
    """The stage list as an array of (step, status) structs, for ``explode``."""
    return F.array(*[F.struct(F.lit(s).cast("int").alias("step"), F.lit(n).alias("status")) for s, n in stages])


def conversions(counts: DataFrame, partition: list[str] | None = None) -> DataFrame:
    """Add step and total conversion percentages and labels to stage counts.

    ``counts`` has ``step``, ``status`` and ``order_count`` (plus the
    ``partition`` columns). Step 1 converts against itself; step k against
    step k-1, or 0 when that base is 0. Total conversion is against the
    ``created`` count and is null when there are no created orders. The
    window sees five rows per partition.
    """
    w = Window.partitionBy(*(partition or [])).orderBy("step")
    base = F.coalesce(F.lag("order_count").over(w), F.col("order_count"))
    first = F.first("order_count").over(w)
    out = (
        counts.withColumn("step_conv_pct", percent(F.col("order_count"), base).cast("double"))
        .withColumn(
            "total_conv_pct",
            F.when(first > 0, F.col("order_count") / first * 100).cast("double"),
        )
        .withColumn("step_conv_label", percent_label(F.col("step_conv_pct")))
        .withColumn("total_conv_label", percent_label(F.col("total_conv_pct")))
    )
    return out.select(
        *(partition or []),
        "step",
        "status",
        "order_count",
        "step_conv_pct",
        "total_conv_pct",
        "step_conv_label",
        "total_conv_label",
    )


def status_funnel(lines: DataFrame, stages: list[tuple[int, str]] = STAGES) -> DataFrame:
    """Exactly one row per stage with its distinct order count and conversions."""
    names = [n for _, n in stages]
    counts = (
        lines.where(F.col("status").isin(names))
        .select("order_id", "status")
        .distinct()
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    spark = lines.sparkSession
    steps = spark.range(0, 1, 1, 1).select(F.explode(stage_rows(stages)).alias("s")).select("s.*")
    filled = steps.join(F.broadcast(counts), "status", "left").select(
        "step", "status", F.coalesce("n", F.lit(0)).cast("bigint").alias("order_count")
    )
    return conversions(filled).orderBy("step")
