"""Exact duplicates: documents whose texts are equal up to white space."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertrail.llm.corpus import SPACES, read_documents

#: Parts that one group of copies is dealt to; one bit of a bigint stands for each.
SALTS = 64


def squeezed(text: Column) -> Column:
    """The text with each run of white space replaced by one space; empty if missing."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """The group of equal texts that each document belongs to.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the smallest
    ``doc_id`` of the group, whose document stays), ``group_size``, ``kept``
    and ``text_sha256`` (of the squeezed text).

    Copies are combined in three steps, each of which groups by the digest
    *and* the whole text: within an input partition, within a salt of the
    digest, and over all salts. However many copies a text has, a step gets at
    most one row from each task of the step before. The verdict then returns to
    the documents by digest and salt, so a large group stays spread out.

    Missing texts count as empty. Rows that repeat a ``doc_id`` with the same
    text are the same document and get the same verdict. A missing ``doc_id``
    is kept only in a group without any other id. Other columns are ignored.
    """
    rows = docs.select("doc_id", squeezed(F.col("text")).alias("content")).select(
        "doc_id",
        "content",
        F.sha2("content", 256).alias("text_sha256"),
        F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int").alias("salt"),
    )
    salted = rows.groupBy("text_sha256", "content", "salt").agg(
        F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    groups = salted.groupBy("text_sha256", "content").agg(
        F.min("keep_id").alias("keep_id"),
        F.sum("group_size").alias("group_size"),
        F.bit_or(F.expr("shiftleft(1L, salt)")).alias("salts"),
    )
    used = F.filter(
        F.sequence(F.lit(0), F.lit(SALTS - 1)), lambda s: F.call_function("getbit", F.col("salts"), s) == 1
    )
    verdicts = groups.select("text_sha256", "keep_id", "group_size", F.explode(used).alias("salt"))
    return (
        rows.select("doc_id", "text_sha256", "salt")
        .join(verdicts, ["text_sha256", "salt"])
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            "text_sha256",
        )
    )


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat the text of another, and which one stays."""
    return exact_duplicates(read_documents(spark, folder))
