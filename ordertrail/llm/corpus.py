"""Reading document tables, and helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertrail.session import run_dir

#: White space between words.
SPACES = "[\\x20\\x09-\\x0D]+"

#: Stands for a missing document id where documents are ordered or joined.
NO_ID = -(2**63)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The table ``{folder}/documents.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    This cuts the lineage (a lost executor costs nothing that was written)
    and gives the planner the real size, so that it broadcasts the table only
    when that is small.
    """
    spark = df.sparkSession
    path = run_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once.

    An expression that a higher-order function mentions inside its lambda
    would otherwise be evaluated again for each element.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text (runs of characters other than white space); none for a missing text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACES), lambda w: w != "")


def map_batches(
    df: DataFrame, make: Callable[[], Callable[[dict[str, list]], dict[str, list]]], schema: str, rows: int = 512
) -> DataFrame:
    """Apply a function of columns (name to list of values) to small batches of rows.

    ``make`` runs once in each task and returns the function, so that it can
    set up what all batches of the task share. Batches hold at most ``rows``
    rows, which bounds a worker's memory when texts are long.
    """
    empty = df.sparkSession.createDataFrame([], schema)
    types = _arrow_schema(empty)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = make()
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                columns: dict[str, Any] = apply(batch.slice(start, rows).to_pydict())
                yield pa.RecordBatch.from_pydict(columns, schema=types)

    return df.mapInArrow(run, empty.schema)


def _arrow_schema(df: DataFrame) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(df.schema)
