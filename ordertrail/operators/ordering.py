"""Total orders with gap-free positions, computed without a single-task sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertrail.session import shared_dir

_LOW_BITS = (1 << 33) - 1

#: Consecutive positions that one task sums up.
BLOCK_ROWS = 100_000


def with_position(df: DataFrame, order: list[Column], name: str = "position", start: int = 1) -> DataFrame:
    """Add the position of each row in a total order, counting from ``start``.

    ``row_number()`` over an unpartitioned window moves every row into one
    task. Here the rows are range-partitioned on the order (Spark samples
    the bounds), sorted inside each partition, and written once with a
    reliable ``checkpoint()`` to the shared checkpoint folder. Rows are then
    numbered within their partition, and the row count of each partition
    gives the offset of the next one; that table has one row per partition
    and is broadcast. The checkpoint fixes the partitioning, so the counts
    and the numbering see the same partitions (two separate range
    exchanges could sample different bounds), and it survives the loss of
    an executor.
    """
    spark = df.sparkSession
    shared_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *order).sortWithinPartitions(*order).checkpoint()
    # monotonically_increasing_id puts the partition index in the upper bits
    # and the row's ordinal within the partition in the lower 33 bits; the
    # ordinal follows the stored (sorted) order of the checkpoint.
    local = ranged.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().bitwiseAND(F.lit(_LOW_BITS)).alias("_ordinal"),
    )
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(w), F.lit(0)).alias("_offset"))
    numbered = local.join(F.broadcast(offsets), "_part", "inner")
    return numbered.select(
        (F.col("_offset") + F.col("_ordinal") + F.lit(start)).cast("bigint").alias(name), *df.columns
    )


def with_running_sum(df: DataFrame, column: str, name: str, position: str = "position") -> DataFrame:
    """Add the exact sum of ``column`` over all positions up to each row's own.

    ``df`` has gap-free positions. An unpartitioned window would move all rows
    into one task; here each block of positions is summed up on its own, and
    the totals of the earlier blocks are added. The table of totals has one
    row per ``BLOCK_ROWS`` rows.
    """
    block = F.floor((F.col(position) - 1) / BLOCK_ROWS).alias("_block")
    blocked = df.select("*", block)
    totals = blocked.groupBy("_block").agg(F.sum(column).alias("_total"))
    earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("_block", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_block").orderBy(position).rowsBetween(Window.unboundedPreceding, 0)
    sums = blocked.join(before, "_block").withColumn(name, F.col("_before") + F.sum(column).over(within))
    return sums.select(*df.columns, name)
