"""Choosing one best order record per business key.

Several records can share an ``external_id`` (a resend, a later state, a
correction). The best record is the one with a delivery time, then the
latest delivery time, then the latest update; the lowest ``id`` breaks exact
ties. Keys are compared as exact bytes, so case and spaces make different
keys.

The date window always comes first: a better record dated before the cutoff
does not compete, so the chosen record depends on the window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertrail.functions.exprs import cutoff_literal, trailing_cutoff
from ordertrail.session import shared_dir

KEY = "external_id"


def trailing_window(
    records: DataFrame, as_of: dt.date | str | None = None, days: int = 90, column: str = "date"
) -> DataFrame:
    """Records dated on or after midnight of ``as_of`` minus ``days`` days.

    The cutoff is a literal, so the filter reaches the Parquet scan as a
    pushed predicate. Negative ``days`` raises before any data is read.
    """
    return records.where(F.col(column) >= cutoff_literal(trailing_cutoff(as_of, days)))


def preference(prefix: str = "") -> Column:
    """Sort key whose maximum is the preferred record.

    ``bitwise_not(id)`` reverses the order of ``id`` without overflow, so the
    maximum prefers the lowest id among records equal on both timestamps.
    """
    def c(name: str) -> Column:
        return F.col(prefix + name)

    return F.struct(
        c("delivered_at").isNotNull().alias("has_delivery"),
        c("delivered_at").alias("delivered_at"),
        c("updated_at").alias("updated_at"),
        F.bitwise_not(c("id")).alias("neg_id"),
    )


def preference_order() -> list[Column]:
    """The same preference as an ordering, best first."""
    return [
        F.col("delivered_at").isNull().asc(),
        F.col("delivered_at").desc_nulls_last(),
        F.col("updated_at").desc(),
        F.col("id").asc(),
    ]


# Record columns that the preference struct already carries.
_IN_PREFERENCE = ("id", "delivered_at", "updated_at")


def best_records(records: DataFrame, key: str = KEY, columns: list[str] | None = None) -> DataFrame:
    """One row per key: the whole preferred record.

    Written as a grouped ``max`` over a struct that starts with the
    preference key and carries the record's other columns, instead of a
    ``row_number`` window. The aggregate combines map-side before the
    shuffle, so a key that holds a large share of all records costs one
    partial row per input partition rather than one oversized sort task.
    The id and both timestamps travel only inside the preference. The
    remaining columns only break ties between copies of the same record,
    which keeps the result deterministic.
    """
    columns = columns or list(records.columns)
    rest = [c for c in columns if c != key and c not in _IN_PREFERENCE]
    packed = F.struct(preference().alias("pref"), *[F.col(c) for c in rest])
    best = records.groupBy(key).agg(F.max(packed).alias("best"))

    def out(c: str) -> Column:
        if c == key:
            return F.col(key)
        if c in _IN_PREFERENCE:
            return _in_preference(c).alias(c)
        return F.col(f"best.{c}").alias(c)

    return best.select(*[out(c) for c in columns])


def _in_preference(c: str) -> Column:
    if c == "id":
        return F.bitwise_not(F.col("best.pref.neg_id"))
    return F.col(f"best.pref.{c}")


def rank_records(records: DataFrame, key: str = KEY, order: list[Column] | None = None) -> DataFrame:
    """Number the records of each key from 1 (best) without gaps.

    Adds ``rn`` and ``winner_id`` (the ``id`` of the key's rank-1 record).
    A plain ``row_number`` window sends every record of a key to one task;
    instead the rows are range-partitioned on (key, preference) so that a
    hot key spreads over several buckets, ranked inside each bucket, and
    shifted by the row counts of the key's earlier buckets. Only keys that
    cross a bucket boundary need a shift; there are fewer of them than
    buckets, so that table is tiny and joins by broadcast. The cost over a
    plain window is one range exchange and one checkpoint write.
    """
    order = order or preference_order()
    spark = records.sparkSession
    shared_dir(spark)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The bucketed rows are checkpointed: the ranking, the bucket edges and
    # the offsets must all see the same range bounds, and two executions
    # of a range exchange may sample different ones.
    ranged = (
        records.repartitionByRange(buckets, F.col(key), *order)
        .withColumn("_bucket", F.spark_partition_id())
        .checkpoint()
    )
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(*order)
    local = (
        ranged.withColumn("_local_rn", F.row_number().over(in_bucket))
        .withColumn("_local_first", F.first("id").over(in_bucket))
        .withColumn("_local_rows", F.count(F.lit(1)).over(Window.partitionBy(key, "_bucket")))
    )

    # Keys present in more than one bucket are the first or last key of
    # each bucket they touch.
    edges = ranged.groupBy("_bucket").agg(F.min(key).alias("lo"), F.max(key).alias("hi"))
    edge_keys = (
        edges.select("_bucket", F.explode(F.array("lo", "hi")).alias(key))
        .groupBy(key)
        .agg(F.count_distinct("_bucket").alias("n"))
        .where("n > 1")
        .select(key)
    )
    spans = (
        local.where("_local_rn = 1")
        .join(F.broadcast(edge_keys), key, "left_semi")
        .select(key, "_bucket", "_local_rows", "_local_first")
    )
    by_bucket = Window.partitionBy(key).orderBy("_bucket")
    offsets = spans.select(
        key,
        "_bucket",
        F.coalesce(
            F.sum("_local_rows").over(by_bucket.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
        F.first("_local_first").over(by_bucket).alias("_key_first"),
    )
    ranked = local.join(F.broadcast(offsets), [key, "_bucket"], "left")
    return ranked.select(
        *records.columns,
        (F.col("_local_rn") + F.coalesce("_offset", F.lit(0))).cast("int").alias("rn"),
        F.coalesce("_key_first", "_local_first").alias("winner_id"),
    )


def superseded_records(ranked: DataFrame) -> DataFrame:
    """Records that lost to a better record of the same key."""
    return ranked.where("rn > 1").select("id", KEY, "rn", "winner_id")


def window_dependent_winners(window_best: DataFrame, all_time_best: DataFrame) -> DataFrame:
    """Keys whose chosen record within the window differs from the all-time choice."""
    a = all_time_best.select(KEY, F.col("id").alias("all_time_id"), F.col("date").alias("all_time_date"))
    w = window_best.select(KEY, F.col("id").alias("window_id"))
    return (
        w.join(a, KEY, "inner")
        .where(F.col("window_id") != F.col("all_time_id"))
        .select(KEY, "window_id", "all_time_id", "all_time_date")
    )

