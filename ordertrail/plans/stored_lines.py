"""Order lines stored by order id, so that each report joins them where they lie.

The lines are the largest table, and every report joins them to its chosen
records. In a plain folder they are shuffled for each of these joins. Stored in
buckets of the order id they are shuffled once, when they are written; after
that, only the much smaller chosen records move.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from ordertrail.functions.exprs import trailing_cutoff
from ordertrail.operators import lines
from ordertrail.plans.period import PERIOD_DAYS, PERIOD_END
from ordertrail.session import run_dir
from ordertrail.sources.tables import read_table


def store_lines(items: DataFrame, table: str, path: str, buckets: int | None = None) -> DataFrame:
    """Write the lines to the new catalog table ``table`` at ``path`` in buckets of the order id; returns the table.

    By default there are as many buckets as shuffle partitions. With fewer, Spark
    can decide to shuffle the lines after all, to use more tasks; choose the
    number so that a bucket fits into a task's memory. Each bucket is one file.
    Lines without an order id are kept, all in one bucket.
    """
    spark = items.sparkSession
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The repartition places rows as the buckets do, so a task writes one bucket.
    by_order = items.repartition(buckets, "order_id")
    by_order.write.bucketBy(buckets, "order_id").option("path", path).format("parquet").saveAsTable(table)
    return spark.table(table)


def stored_lines_export(
    spark: SparkSession,
    folder: str,
    as_of: dt.date | str | None = PERIOD_END,
    days: int = PERIOD_DAYS,
    table: str | None = None,
) -> DataFrame:
    """The order-line export, from lines stored by order id.

    ``table`` names a table that ``store_lines`` wrote earlier. Without it, the
    lines of ``folder`` are stored first, as a new table.
    """
    trailing_cutoff(as_of, days)
    if table is None:
        name = f"order_lines_{uuid.uuid4().hex[:12]}"
        stored = store_lines(read_table(spark, folder, "order_items"), name, f"{run_dir(spark, 'stored-lines')}/lines")
    else:
        stored = spark.table(table)
    return lines.order_lines(
        read_table(spark, folder, "order_records"), stored, read_table(spark, folder, "sellers"), as_of, days
    )
