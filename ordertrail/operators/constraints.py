"""Key, required-field and reference checks of the loaded tables.

Parquet has no constraints, so they are checked as queries: null and
primary-key violations make a load fail, while orphan references are only
reported (the order tables legitimately name sellers that are missing from
the dimension).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Required columns per table.
REQUIRED = {
    "sellers": ["id", "name"],
    "order_records": ["id", "external_id", "date", "channel", "status", "updated_at"],
    "order_items": ["order_id", "sku", "qty", "revenue", "cost"],
}


def _null_counts(df: DataFrame, table: str) -> DataFrame:
    cols = REQUIRED[table]
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return counts.unpivot([], cols, "column_name", "violations").select(
        F.lit(table).alias("table_name"), F.lit("null").alias("rule"), "column_name", "violations"
    )


def _duplicate_keys(df: DataFrame, table: str, key: str) -> DataFrame:
    """Rows whose non-null key value occurs more than once (all such rows)."""
    per_key = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    total = per_key.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("violations"))
    return total.select(
        F.lit(table).alias("table_name"),
        F.lit("duplicate_key").alias("rule"),
        F.lit(key).alias("column_name"),
        "violations",
    )


def orphans(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """Child rows whose non-null reference matches no parent key."""
    keys = parent.select(F.col(pk).alias(fk)).where(F.col(fk).isNotNull())
    return child.where(F.col(fk).isNotNull()).join(keys, fk, "left_anti").select(*child.columns)


def _orphan_count(child: DataFrame, table: str, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    return orphans(child, fk, parent, pk).agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit(table).alias("table_name"),
        F.lit("orphan").alias("rule"),
        F.lit(fk).alias("column_name"),
        "violations",
    )


def constraint_violations(sellers: DataFrame, records: DataFrame, items: DataFrame) -> DataFrame:
    """One row per (table, rule, column), zeros included, with ``fails_load``."""
    parts = [
        _null_counts(sellers, "sellers"),
        _null_counts(records, "order_records"),
        _null_counts(items, "order_items"),
        _duplicate_keys(sellers, "sellers", "id"),
        _duplicate_keys(records, "order_records", "id"),
        _orphan_count(records, "order_records", "seller_id", sellers, "id"),
        _orphan_count(items, "order_items", "order_id", records, "id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(
        "table_name",
        "rule",
        "column_name",
        F.col("violations").cast("bigint").alias("violations"),
        (F.col("rule").isin("null", "duplicate_key") & (F.col("violations") > 0)).alias("fails_load"),
    )
