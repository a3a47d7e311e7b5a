"""Loading the three order tables from CSV files into typed Parquet tables.

A full refresh: ``sellers.csv``, ``orders.csv`` and ``order_items.csv`` are
read with Spark's CSV reader (header names bind columns, whatever their
order), converted to the declared types with the same strict rules as
deliveries, and checked. Null and primary-key violations, unparseable
values, missing columns and malformed rows fail the load; orphan references
are only reported. All three tables are validated before any of them is
written, and a rerun replaces them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertrail.operators.constraints import constraint_violations
from ordertrail.schemas import ORDER_ITEMS, ORDER_RECORDS, SELLERS
from ordertrail.session import shared_dir
from ordertrail.sources.feed import LAYOUTS, bad_value, parse_value

# CSV file name and kind of every column, per table.
CSV_FILES = {
    "sellers": ("sellers.csv", [("id", "int", True), ("name", "text", True)]),
    "order_records": ("orders.csv", LAYOUTS["orders.csv"]),
    "order_items": ("order_items.csv", LAYOUTS["order_items.csv"]),
}
SCHEMAS = {"sellers": SELLERS, "order_records": ORDER_RECORDS, "order_items": ORDER_ITEMS}


class LoadError(ValueError):
    """The input files break a rule that makes the load fail."""


def read_csv(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """A UTF-8 CSV file with a header, every column as text.

    Malformed rows (a field too many or too few, an open quote) abort the
    read. Fields with embedded line breaks need ``multiline``, which stops
    Spark from splitting a file between tasks, so it is off by default.
    """
    return (
        spark.read.option("header", True)
        .option("mode", "FAILFAST")
        .option("escape", '"')
        .option("multiLine", multiline)
        .csv(path)
    )


def conform_text(df: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
    """Typed rows of a text table, and per-column counts of bad values.

    Binds by header name; a missing or unknown column is an error. An empty
    field is a missing value.
    """
    _, layout = CSV_FILES[table]
    expected = [c for c, _, _ in layout]
    if sorted(df.columns) != sorted(expected):
        raise LoadError(f"{table}: columns {df.columns} are not {expected}")
    raw = {c: F.coalesce(F.col(c), F.lit("")) for c in expected}
    typed = df.select(*[parse_value(raw[c], kind).cast(SCHEMAS[table][c].dataType).alias(c) for c, kind, _ in layout])
    bad = df.agg(*[F.count_if(bad_value(raw[c], kind)).alias(c) for c, kind, _ in layout])
    return typed, bad


def load_tables(spark: SparkSession, src: str, dst: str, multiline: bool = False) -> DataFrame:
    """Read, convert and validate the three CSV files; write them as Parquet.

    Returns the constraint report (nulls, duplicate keys, orphans). Raises
    ``LoadError`` before writing anything when a value does not parse or a
    null or duplicate-key violation is found.
    """
    shared_dir(spark)
    typed = {}
    for table, (file_name, _) in CSV_FILES.items():
        rows, bad = conform_text(read_csv(spark, f"{src.rstrip('/')}/{file_name}", multiline), table)
        counts = bad.first().asDict()
        wrong = {c: n for c, n in counts.items() if n}
        if wrong:
            raise LoadError(f"{file_name}: unparseable values per column {wrong}")
        typed[table] = rows.checkpoint()
    report = constraint_violations(typed["sellers"], typed["order_records"], typed["order_items"]).checkpoint()
    failing = report.where("fails_load").select("table_name", "rule", "column_name", "violations")
    if not failing.isEmpty():
        found = [tuple(r) for r in failing.collect()]
        raise LoadError(f"constraint violations: {found}")
    for table, rows in typed.items():
        rows.write.mode("overwrite").parquet(f"{dst.rstrip('/')}/{table}.parquet")
    return report
