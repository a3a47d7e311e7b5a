"""Writers: CSV text in the delivery layout, and report tables as Parquet or CSV."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordertrail.functions.exprs import csv_field, csv_line, iso_seconds


def formatted(col: str, dtype: T.DataType) -> Column:
    """A column as CSV text: integers plain, money with its two decimals, ISO times."""
    c = F.col(col)
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return csv_field(iso_seconds(c))
    if isinstance(dtype, T.BooleanType):
        return csv_field(F.when(c, F.lit("true")).when(~c, F.lit("false")))
    return csv_field(c.cast("string"))


def csv_text(df: DataFrame, columns: list[str] | None = None) -> Column:
    """The CSV line of a row of ``df`` over ``columns`` (default: all, in order)."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return csv_line(*[formatted(c, types[c]) for c in (columns or df.columns)])


def csv_lines(df: DataFrame) -> DataFrame:
    """Each row of ``df`` as one CSV line (column ``line``), in column order."""
    return df.select(csv_text(df).alias("line"))


def header_line(df: DataFrame) -> str:
    return ",".join(df.columns)


def with_header(df: DataFrame) -> DataFrame:
    """A one-row header followed by the rows of ``df`` as CSV lines.

    The header frame comes first in the union, so it lands in the first
    output partition and the first part file; the data keeps its own
    partition order after it.
    """
    spark = df.sparkSession
    head = spark.range(0, 1, 1, 1).select(F.lit(header_line(df)).alias("line"))
    return head.unionAll(csv_lines(df))


def write_csv_text(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV text folder: header first, then the rows in their order.

    The folder's part files, read in name order, form one CSV file. Rows
    keep the partition order of ``df``; sort it first (a range-partitioned
    ``orderBy``) for a sorted file.
    """
    with_header(df).write.mode("overwrite").text(path)


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace the table at ``path`` with ``df`` as Parquet or CSV text."""
    if fmt == "parquet":
        df.write.mode("overwrite").parquet(path)
    elif fmt == "csv":
        write_csv_text(df, path)
    else:
        raise ValueError(f"unknown format {fmt!r}; use 'parquet' or 'csv'")
