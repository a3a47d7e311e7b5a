"""Joining chosen order records to their lines and seller names."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertrail.functions.exprs import UNKNOWN_SELLER
from ordertrail.operators.dedup import best_records, trailing_window
from ordertrail.schemas import LINE_COLUMNS, MONEY


def with_margin(items: DataFrame) -> DataFrame:
    """``margin = revenue - cost`` per line; amounts are already line totals."""
    return items.withColumn("margin", (F.col("revenue") - F.col("cost")).cast(MONEY))


def attach_items(records: DataFrame, items: DataFrame) -> DataFrame:
    """Inner one-to-many join of records to their lines on ``id = order_id``.

    Repeated item rows give repeated lines; a record without lines drops
    out. Both sides are large, so Spark shuffles them on the order id (or
    broadcasts one side when adaptive execution measures it as small).
    """
    lines = items.select("order_id", "sku", "qty", "revenue", "cost")
    return records.join(lines, records["id"] == lines["order_id"], "inner")


def attach_seller(df: DataFrame, sellers: DataFrame) -> DataFrame:
    """Left lookup of the seller name; unknown or missing sellers get the placeholder.

    The seller table is a small dimension. No broadcast hint is given: the
    planner broadcasts it when its measured size is under the broadcast
    threshold and falls back to a shuffle join otherwise.
    """
    names = sellers.select(F.col("id").alias("_seller_key"), F.col("name").alias("_seller_name"))
    joined = df.join(names, df["seller_id"] == names["_seller_key"], "left")
    return joined.withColumn("seller", F.coalesce("_seller_name", F.lit(UNKNOWN_SELLER))).drop(
        "_seller_key", "_seller_name"
    )


def lines_of(records: DataFrame, items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Order lines of the given records, in export layout."""
    joined = attach_seller(attach_items(records, items), sellers)
    return with_margin(joined).select(
        F.col("id").alias("order_id"), *[c for c in LINE_COLUMNS if c != "order_id"]
    )


def order_lines(
    records: DataFrame,
    items: DataFrame,
    sellers: DataFrame,
    as_of: dt.date | str | None = None,
    days: int = 90,
) -> DataFrame:
    """The export: recent records, one best record per key, with lines and seller.

    The window filter runs first, then the best record per ``external_id``,
    then the joins. Rows are not sorted here; sorting is left to the sinks
    that need it, so that shared plans never pay for a global sort.
    """
    recent = trailing_window(records, as_of, days)
    # Only the columns the export needs travel through the shuffle.
    chosen = best_records(recent, columns=["id", "external_id", "date", "channel", "seller_id", "status"])
    return lines_of(chosen, items, sellers)


def undeduplicated_lines(
    records: DataFrame,
    items: DataFrame,
    sellers: DataFrame,
    as_of: dt.date | str | None = None,
    days: int = 90,
) -> DataFrame:
    """The export without choosing a best record: every recent record takes part."""
    return lines_of(trailing_window(records, as_of, days), items, sellers)


def item_margins(items: DataFrame) -> DataFrame:
    """Every item row with its line margin, before any filter or join."""
    return with_margin(items).select("order_id", "sku", "qty", "revenue", "cost", "margin")


def records_with_seller(records: DataFrame, sellers: DataFrame) -> DataFrame:
    """Every order record with its seller name (or the placeholder)."""
    return attach_seller(records, sellers).select("id", "external_id", "seller_id", "seller")


def sort_lines(df: DataFrame) -> DataFrame:
    """Report order of the export: newest date first, then key and article."""
    return df.orderBy(F.desc("date"), "external_id", "sku", "order_id", "qty", "revenue", "cost")
