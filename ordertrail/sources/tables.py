"""Read the Parquet input tables with their declared column types."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordertrail.schemas import TABLES


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind columns by name and convert them to the declared types.

    Columns are matched by name, never by position; extra columns are
    dropped and a missing column is an error. The casts are no-ops when the
    stored types already match, so Catalyst removes them.
    """
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet`` with the declared schema of ``name``."""
    return conform(spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet"), TABLES[name])


class OrderTables(NamedTuple):
    records: DataFrame
    items: DataFrame
    sellers: DataFrame


def read_order_tables(spark: SparkSession, folder: str) -> OrderTables:
    """The three tables the export is built from."""
    return OrderTables(
        read_table(spark, folder, "order_records"),
        read_table(spark, folder, "order_items"),
        read_table(spark, folder, "sellers"),
    )
