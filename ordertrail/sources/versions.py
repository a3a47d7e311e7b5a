"""Sets of tables that are replaced as a whole.

A run writes all its tables to a new folder and then adds one row to the
list of commits. That row is a single small file, so it is either there or
not: readers see the tables of the last complete run, never a mixture, and a
run that stops earlier leaves everything as it was. One run at a time may
write to a root folder. Folders of earlier runs stay until someone deletes
them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

COMMITS = "number bigint, folder string"


def _last(spark: SparkSession, root: str) -> tuple[int, str | None]:
    try:
        commits = spark.read.schema(COMMITS).parquet(f"{root}/commits")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, None
    last = commits.agg(F.max(F.struct("number", "folder")).alias("last")).first()["last"]
    return (last["number"], last["folder"]) if last else (0, None)


def new_version(root: str) -> str:
    """A new folder for the tables of one run."""
    return f"{root}/versions/{uuid.uuid4().hex[:12]}"


def commit(spark: SparkSession, root: str, version: str) -> None:
    """Make the tables in the folder ``version`` the current ones."""
    number, _ = _last(spark, root)
    row = spark.createDataFrame([(number + 1, version.removeprefix(f"{root}/"))], COMMITS)
    row.coalesce(1).write.mode("append").parquet(f"{root}/commits")


def current_version(spark: SparkSession, root: str) -> str | None:
    """The folder with the current tables; None before the first commit."""
    _, folder = _last(spark, root)
    return f"{root}/{folder}" if folder else None
