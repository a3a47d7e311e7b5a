"""Jobs that audit the order tables themselves: repeated keys, orphans, constraints."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ordertrail.operators import constraints, dedup, keys
from ordertrail.plans.period import PERIOD_DAYS, PERIOD_END
from ordertrail.schemas import ORDER_RECORDS
from ordertrail.session import run_dir
from ordertrail.sources.keyed import read_keyed, write_keyed
from ordertrail.sources.tables import read_table

DateLike = dt.date | str | None

KEY_BUCKETS = 64


def repeated_external_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of a business key that occurs on two or more records."""
    return keys.repeated_key_records(read_table(spark, folder, "order_records"))


def external_id_repeat_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Size and date range of each repeated business key, to find hot keys."""
    return keys.key_repeats(read_table(spark, folder, "order_records"))


def all_time_best(spark: SparkSession, folder: str) -> DataFrame:
    """Best record per business key over the whole table, no date window."""
    return dedup.best_records(read_table(spark, folder, "order_records"))


def write_all_time_best(spark: SparkSession, folder: str, out: str, buckets: int = KEY_BUCKETS) -> None:
    """Replace the keyed table at ``out`` with the all-time best records."""
    write_keyed(all_time_best(spark, folder), out, "external_id", buckets)


def best_order_records_all_time(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Deduplicate the whole order table and write it as a table keyed by external_id.

    This is the table a keyed upsert target should hold. Without ``out`` the
    table goes to a new folder under the shared work folder.
    """
    out = out or run_dir(spark, "best-records")
    write_all_time_best(spark, folder, out)
    return read_keyed(spark, out, ORDER_RECORDS)


def window_dependent_winners(
    spark: SparkSession, folder: str, as_of: DateLike = PERIOD_END, days: int = PERIOD_DAYS
) -> DataFrame:
    """Keys whose best record within the window is not their best record of all time."""
    records = read_table(spark, folder, "order_records")
    window_best = dedup.best_records(dedup.trailing_window(records, as_of, days))
    return dedup.window_dependent_winners(window_best, dedup.best_records(records))


def orphan_seller_records(spark: SparkSession, folder: str) -> DataFrame:
    """Order records whose seller id names no seller."""
    return constraints.orphans(
        read_table(spark, folder, "order_records"), "seller_id", read_table(spark, folder, "sellers"), "id"
    )


def orphan_item_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Item rows whose order id names no order record."""
    return constraints.orphans(
        read_table(spark, folder, "order_items"), "order_id", read_table(spark, folder, "order_records"), "id"
    )


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Null, duplicate-key and orphan counts of the three order tables."""
    return constraints.constraint_violations(
        read_table(spark, folder, "sellers"),
        read_table(spark, folder, "order_records"),
        read_table(spark, folder, "order_items"),
    )
