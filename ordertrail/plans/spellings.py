"""Values spelled in several ways, which split report groups and hide repeated orders."""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertrail.operators.keys import checkpointed
from ordertrail.session import run_dir
from ordertrail.sources.tables import read_table
from ordertrail.sources.versions import commit, new_version

JUDGED = {"order_records": ["channel", "status", "external_id"], "order_items": ["sku"]}


def unusual_spellings(df: DataFrame, column: str) -> DataFrame:
    """Each value of ``column`` that is more often spelled otherwise, with the usual spelling.

    Spellings differ by spaces at the ends and by the case of the letters A to
    Z only. The usual one is on most rows; ties go to the shortest, then to the
    first in the order of bytes. Missing values have no spelling.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("row_count"))
    plain = F.translate(F.trim("value"), ascii_uppercase, ascii_lowercase)
    counts = counts.withColumn("plain", plain)
    best = F.min(F.struct((-F.col("row_count")).alias("rows"), F.length("value").alias("length"), "value")).alias("usual")
    usual = counts.groupBy("plain").agg(best, F.count(F.lit(1)).alias("n")).where("n > 1")
    return counts.join(usual, "plain").where("value != usual.value").select(
        F.lit(column).alias("column_name"),
        "value",
        "row_count",
        F.col("usual.value").alias("usual_value"),
        (-F.col("usual.rows")).alias("usual_count"),
    )


def with_usual_spelling(df: DataFrame, column: str, unusual: DataFrame) -> DataFrame:
    """``df`` with every value of ``column`` in its usual spelling."""
    names = unusual.where(F.col("column_name") == column).select(F.col("value").alias(column), F.col("usual_value").alias("_usual"))
    return df.join(names, column, "left").select(
        *[F.coalesce("_usual", F.col(c)).alias(c) if c == column else F.col(c) for c in df.columns]
    )


def unify_spellings(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Find unusual spellings in both order tables, write the tables without them, and list them."""
    root = out or run_dir(spark, "spellings")
    version = new_version(root)
    tables = {name: read_table(spark, folder, name) for name in JUDGED}
    found = checkpointed(reduce(DataFrame.union, [unusual_spellings(tables[t], c) for t, columns in JUDGED.items() for c in columns]))
    for name, columns in JUDGED.items():
        table = reduce(lambda df, column: with_usual_spelling(df, column, found), columns, tables[name])
        table.write.parquet(f"{version}/{name}.parquet")
    commit(spark, root, version)
    return found
