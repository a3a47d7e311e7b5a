"""Keyed Parquet tables: rows hash-bucketed by key into partition folders.

A keyed table stores each key in exactly one bucket folder
(``_bucket=<pmod(xxhash64(key), buckets)>``), so an upsert of a set of keys
writes only the buckets those keys fall into. Replaying the same upsert gives
the same table, which makes it safe to retry after a failure.

Buckets grow with the table, so a large one is written as several files by
several tasks, each of which sorts no more than the advisory partition size.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET = "_bucket"
EPOCH = "_epoch"


def bucket_of(key: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def write_keyed(df: DataFrame, path: str, key: str, buckets: int, mode: str = "overwrite") -> None:
    """Write ``df`` as a keyed table, replacing the whole table."""
    (
        df.withColumn(BUCKET, bucket_of(key, buckets))
        .hint("rebalance", F.col(BUCKET))
        .sortWithinPartitions(BUCKET, key)
        .write.mode(mode)
        .partitionBy(BUCKET)
        .parquet(path)
    )


def read_keyed(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a keyed table without its bucket column."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(path).drop(BUCKET)
    if schema is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    return df


def upsert_keyed(
    spark: SparkSession,
    updates: DataFrame,
    path: str,
    key: str,
    buckets: int,
    merge: Callable[[DataFrame], DataFrame],
    epoch: int,
) -> None:
    """Merge the ``updates`` of one micro-batch into the keyed table at ``path``.

    ``merge`` receives the union of the current rows of the touched buckets
    and the updates, and must return one row per key. The merged buckets are
    written beside the old ones, under their own ``epoch``. So a stop at any
    moment leaves every older copy in place, and a replayed micro-batch starts
    from the same rows and replaces only what it wrote itself.
    """
    tagged = updates.withColumn(BUCKET, bucket_of(key, buckets))
    current = _latest_buckets(spark, path, before=epoch)
    if current is not None:
        touched = tagged.select(BUCKET).distinct()
        tagged = current.join(touched, BUCKET, "left_semi").select(*tagged.columns).unionByName(tagged)
    merged = merge(tagged.drop(BUCKET)).withColumn(BUCKET, bucket_of(key, buckets))
    (
        merged.withColumn(EPOCH, F.lit(epoch).cast("bigint"))
        .hint("rebalance", F.col(BUCKET))
        .sortWithinPartitions(EPOCH, BUCKET, key)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(EPOCH, BUCKET)
        .parquet(path)
    )


def _latest_buckets(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    """The rows of the newest copy of each bucket; None if there is no table yet."""
    try:
        rows = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None
    if before is not None:
        rows = rows.where(F.col(EPOCH) < before)
    # Both columns are folder names, so no row is read for this small table.
    newest = rows.groupBy(BUCKET).agg(F.max(EPOCH).alias(EPOCH))
    return rows.join(newest, [EPOCH, BUCKET], "left_semi")


def read_upserted(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The current rows of a table that ``upsert_keyed`` maintains; none before the first one."""
    rows = _latest_buckets(spark, path)
    if rows is None:
        return spark.createDataFrame([], schema)
    return rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
