"""The export as Spark SQL text with named parameters, for SQL users.

``run_sql`` registers the given DataFrames as temporary views and runs a
statement with named parameters; Catalyst folds the parameters into
literals, so the date filter still reaches the Parquet scan. The export
statement takes the largest record of each key, which Spark combines before
the shuffle, however many records a key has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ordertrail.functions.exprs import trailing_cutoff
from ordertrail.plans.period import PERIOD_DAYS, PERIOD_END
from ordertrail.sources.tables import read_order_tables

ORDER_LINES_EXPORT_SPARK_SQL = """
WITH winners AS (
  SELECT external_id,
         max_by(struct(id, date, channel, seller_id, status), struct(delivered_at, updated_at, -id)) AS record
  FROM order_records
  WHERE date >= :cutoff
  GROUP BY external_id
)
SELECT record.id AS order_id, record.date, record.channel, coalesce(name, 'UNKNOWN_SELLER') AS seller,
       external_id, sku, qty, revenue, cost, CAST(revenue - cost AS DECIMAL(18,2)) AS margin, record.status
FROM order_items
JOIN winners ON order_id = record.id
LEFT JOIN sellers ON sellers.id = record.seller_id
"""


def run_sql(spark: SparkSession, text: str, tables: dict[str, DataFrame], **params) -> DataFrame:
    """Run ``text`` over ``tables`` (registered as temporary views) with named parameters."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text, args=params)


def order_lines_export_sql(
    spark: SparkSession, folder: str, as_of: dt.date | str | None = PERIOD_END, days: int = PERIOD_DAYS
) -> DataFrame:
    """The export through the SQL interface; the same rows as ``plans.export``."""
    cutoff = trailing_cutoff(as_of, days)
    t = read_order_tables(spark, folder)
    tables = {"order_records": t.records, "order_items": t.items, "sellers": t.sellers}
    return run_sql(spark, ORDER_LINES_EXPORT_SPARK_SQL, tables, cutoff=cutoff)
