"""Full refresh of the three order tables from CSV files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertrail.operators.constraints import constraint_violations
from ordertrail.session import run_dir
from ordertrail.sources.csv_records import read_csv_records
from ordertrail.sources.csv_tables import CSV_FILES, LoadError, conform_text
from ordertrail.sources.sinks import write_csv_text
from ordertrail.sources.tables import read_table
from ordertrail.sources.versions import commit, new_version


def load_csv_tables(spark: SparkSession, src: str, root: str) -> DataFrame:
    """Load the CSV files in ``src`` as the tables of a new version under ``root``.

    Columns are bound by header name, and an empty field is a missing value.
    Returns the violations of all constraints, with the number of rows in
    ``row_count``. When a violation fails the load, the current tables stay;
    otherwise the new ones take their place, all three at once. A file that
    isn't proper CSV, or a value that isn't of its column's type, raises an
    error, and the current tables stay, too.
    """
    version = new_version(root)
    for table, (file_name, _) in CSV_FILES.items():
        rows, bad = conform_text(read_csv_records(spark, f"{src.rstrip('/')}/{file_name}"), table)
        wrong = {column: n for column, n in bad.first().asDict().items() if n}
        if wrong:
            raise LoadError(f"{file_name}: unparseable values per column {wrong}")
        rows.write.parquet(f"{version}/{table}.parquet")
    tables = {table: read_table(spark, version, table) for table in CSV_FILES}
    counts = reduce(
        DataFrame.union,
        [rows.agg(F.lit(table).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for table, rows in tables.items()],
    )
    found = constraint_violations(tables["sellers"], tables["order_records"], tables["order_items"])
    found.join(counts, "table_name").write.parquet(f"{version}/violations")
    report = spark.read.parquet(f"{version}/violations")
    if report.where("fails_load").isEmpty():
        commit(spark, root, version)
    return report


def write_csv_tables(spark: SparkSession, folder: str, out: str) -> None:
    """Write the three order tables as CSV files with a header."""
    for table, (file_name, _) in CSV_FILES.items():
        write_csv_text(read_table(spark, folder, table), f"{out}/{file_name}")


def load_order_tables(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Pass the three order tables through CSV files into a new version under ``out``; returns the violations."""
    out = out or run_dir(spark, "order-tables")
    write_csv_tables(spark, folder, f"{out}/csv")
    return load_csv_tables(spark, f"{out}/csv", out)
