"""Streaming reads of the Parquet tables, and the run loop of an intake."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ordertrail.schemas import TABLES


def stream_path(folder: str, name: str) -> str:
    """A glob naming the table ``{folder}/{name}.parquet``, file or folder.

    A file-stream source needs a folder or a glob; the ``[.]`` class
    matches only the literal name, so both layouts stream the same way.
    """
    return f"{folder.rstrip('/')}/{name}[.]parquet"


def table_stream(
    spark: SparkSession, folder: str, name: str, max_files: int | None = None, schema: T.StructType | None = None
) -> DataFrame:
    """Stream the Parquet files of a table as they appear, with the declared schema."""
    reader = spark.readStream.schema(schema or TABLES[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_path(folder, name))


def run_available(queries: list) -> None:
    """Wait for ``availableNow`` streaming queries and re-raise their failures."""
    for q in queries:
        q.awaitTermination()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()


def start_batches(
    stream: DataFrame, handler: Callable[[DataFrame, int], None], progress: str, name: str | None = None
):
    """Run ``handler`` on every micro-batch until the source is drained.

    Progress (source offsets and committed batches) is kept in
    ``progress``, so a restarted run continues after the last committed
    batch; a batch that was running when the job stopped is replayed, and
    every handler here is idempotent for a replayed batch.
    """
    writer = stream.writeStream
    if name:
        writer = writer.queryName(name)
    return writer.foreachBatch(handler).option("checkpointLocation", progress).trigger(availableNow=True).start()
