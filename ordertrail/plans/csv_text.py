"""CSV text in the delivery layout: the export, the order records and the order lines.

Each job returns the file's lines as rows and writes the file as a text
folder whose part files, read in name order, form one CSV file with the
header first. Fields follow the delivery format: integers in plain decimal,
money with two decimals, timestamps as ``yyyy-MM-ddTHH:mm:ss``, empty fields
for missing values, and quotes only where a field needs them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertrail.operators.ordering import with_position
from ordertrail.plans.export import export_lines, export_order
from ordertrail.plans.period import PERIOD_DAYS, PERIOD_END
from ordertrail.schemas import ITEM_COLUMNS, LINE_COLUMNS, RECORD_COLUMNS
from ordertrail.session import run_dir
from ordertrail.sources.sinks import csv_text, write_csv_text
from ordertrail.sources.tables import read_table


def _header(spark: SparkSession, columns: list[str], line_no: int | None) -> DataFrame:
    head = spark.range(0, 1, 1, 1).select(F.lit(",".join(columns)).alias("line"))
    if line_no is None:
        return head
    return head.select(F.lit(line_no).cast("bigint").alias("line_no"), "line")


def export_csv_lines(spark: SparkSession, folder: str, as_of=PERIOD_END, days: int = PERIOD_DAYS) -> DataFrame:
    """The export as numbered CSV lines: line 1 the header, then rows in delivery order.

    Positions come from a range-partitioned sort with per-partition
    offsets, so no single task sorts the whole export.
    """
    export = export_lines(spark, folder, as_of, days).select(*LINE_COLUMNS)
    numbered = with_position(export, export_order(), name="line_no", start=2)
    body = numbered.select("line_no", csv_text(numbered, LINE_COLUMNS).alias("line"))
    return _header(spark, LINE_COLUMNS, 1).unionByName(body)


def export_order_lines_csv(
    spark: SparkSession, folder: str, out: str | None = None, as_of=PERIOD_END, days: int = PERIOD_DAYS
) -> DataFrame:
    """Write the export as one CSV file (header first, delivery order) and return its lines.

    The sorted export is checkpointed once while positions are assigned;
    the file and the returned rows both read that copy, and the file is
    written without a second global sort.
    """
    out = out or run_dir(spark, "export-csv")
    numbered = export_csv_lines(spark, folder, as_of, days)
    # The header frame has one partition and comes first; the numbered rows
    # keep the range order of their checkpoint partitions, so sorting inside
    # each partition is enough for the part files to form the ordered file.
    numbered.sortWithinPartitions("line_no").select("line").write.mode("overwrite").text(out)
    return numbered


def order_records_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Order records as CSV lines numbered by record id; the header is line 0."""
    records = read_table(spark, folder, "order_records")
    body = records.select(F.col("id").alias("line_no"), csv_text(records, RECORD_COLUMNS).alias("line"))
    return _header(spark, RECORD_COLUMNS, 0).unionByName(body)


def order_records_csv(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the order records as a CSV file with the header first, and return its lines."""
    out = out or run_dir(spark, "records-csv")
    write_csv_text(read_table(spark, folder, "order_records").select(*RECORD_COLUMNS), out)
    return order_records_lines(spark, folder)


def order_items_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines as CSV text; the header appears once."""
    items = read_table(spark, folder, "order_items")
    body = items.select(csv_text(items, ITEM_COLUMNS).alias("line"))
    return _header(spark, ITEM_COLUMNS, None).unionByName(body)


def order_items_csv(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the order lines as a CSV file with the header first, and return its lines."""
    out = out or run_dir(spark, "items-csv")
    write_csv_text(read_table(spark, folder, "order_items").select(*ITEM_COLUMNS), out)
    return order_items_lines(spark, folder)
