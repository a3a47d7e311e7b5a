"""Declared schemas of the input tables and of the order-line export."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)

SELLERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
])

ORDER_RECORDS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("external_id", T.StringType()),
    T.StructField("date", T.TimestampNTZType()),
    T.StructField("channel", T.StringType()),
    T.StructField("seller_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("updated_at", T.TimestampNTZType()),
    T.StructField("delivered_at", T.TimestampNTZType()),
])

ORDER_ITEMS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("sku", T.StringType()),
    T.StructField("qty", T.LongType()),
    T.StructField("revenue", MONEY),
    T.StructField("cost", MONEY),
])

FEED_LINES = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

REPORT_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("as_of", T.DateType()),
    T.StructField("days", T.LongType()),
])

# The export: one row per order line of a chosen order record.
ORDER_LINES = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("date", T.TimestampNTZType()),
    T.StructField("channel", T.StringType()),
    T.StructField("seller", T.StringType()),
    T.StructField("external_id", T.StringType()),
    T.StructField("sku", T.StringType()),
    T.StructField("qty", T.LongType()),
    T.StructField("revenue", MONEY),
    T.StructField("cost", MONEY),
    T.StructField("margin", MONEY),
    T.StructField("status", T.StringType()),
])

TABLES = {
    "sellers": SELLERS,
    "order_records": ORDER_RECORDS,
    "order_items": ORDER_ITEMS,
    "feed_lines": FEED_LINES,
    "feed_redeliveries": FEED_LINES,
    "report_requests": REPORT_REQUESTS,
}

RECORD_COLUMNS = ORDER_RECORDS.fieldNames()
ITEM_COLUMNS = ORDER_ITEMS.fieldNames()
LINE_COLUMNS = ORDER_LINES.fieldNames()
