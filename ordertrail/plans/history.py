"""Version history of the order records: what each delivery changed, and which version held when."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertrail.plans.feed import load_deliveries, loaded_records
from ordertrail.plans.nightly import all_deliveries
from ordertrail.schemas import RECORD_COLUMNS
from ordertrail.session import run_dir
from ordertrail.sources.tables import read_table
from ordertrail.sources.versions import commit, new_version


def record_versions(records: DataFrame, delivered: DataFrame) -> DataFrame:
    """All versions of each record, from the given one through those of later deliveries.

    A delivered record that equals the version before it is no new version, so
    that loading a delivery again adds none. ``from_batch`` is null for the
    given record, ``to_batch`` for the current version.
    """
    names = ["id", "version", "from_batch", "to_batch", *[c for c in RECORD_COLUMNS if c != "id"]]
    values = F.struct(*[c for c in RECORD_COLUMNS if c != "id"])
    given = records.select(F.lit(None).cast("bigint").alias("from_batch"), *RECORD_COLUMNS)
    rows = given.unionByName(delivered.select(F.col("batch_id").alias("from_batch"), *RECORD_COLUMNS))
    # An id has at most one row per delivery.
    in_order = Window.partitionBy("id").orderBy(F.asc_nulls_first("from_batch"))
    changed = rows.withColumn("before", F.lag(values).over(in_order)).where(~values.eqNullSafe(F.col("before")))
    return changed.select(
        "*", F.row_number().over(in_order).cast("bigint").alias("version"), F.lead("from_batch").over(in_order).alias("to_batch")
    ).select(*names)


def records_after(history: DataFrame, batch_id: int | None) -> DataFrame:
    """The order records as they stood after a delivery, or before all of them for None."""
    began, ended = F.col("from_batch"), F.col("to_batch")
    if batch_id is None:
        held = began.isNull()
    else:
        held = (began.isNull() | (began <= batch_id)) & (ended.isNull() | (ended > batch_id))
    return history.where(held).select(*RECORD_COLUMNS)


def order_history(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the history of every order record over all accepted deliveries as a table, and return it."""
    root = out or run_dir(spark, "history")
    version = new_version(root)
    load_deliveries(spark, all_deliveries(spark, folder), f"{version}/deliveries")
    found = record_versions(read_table(spark, folder, "order_records"), loaded_records(spark, f"{version}/deliveries"))
    found.write.parquet(f"{version}/order_history")
    commit(spark, root, version)
    return spark.read.parquet(f"{version}/order_history")
