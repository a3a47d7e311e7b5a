"""From raw documents to packed training sequences, stage by stage.

Each stage reads what the stage before it wrote. Documents without text, or
with an empty one, don't pass the quality rules; other columns can be missing
or hold nulls, and pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertrail.llm.corpus import read_documents, stored
from ordertrail.llm.line_dedup import without_repeated_lines
from ordertrail.llm.near_duplicates import first_of_each_group
from ordertrail.llm.packing import pack_documents
from ordertrail.llm.private_data import replace_private_data, surrogate_key
from ordertrail.llm.quality_rules import well_formed

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _as_documents(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of the documents, with the length of the changed text."""
    size = F.length("text").cast("bigint").alias("n_chars")
    return changed.select(*[size if c == "n_chars" else F.col(c) for c in docs.columns])


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that fail the current quality policy."""
    return well_formed(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut runs of lines that an earlier document has; documents with nothing left go."""
    return _as_documents(without_repeated_lines(docs, counts=False), docs).where("text != ''")


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return first_of_each_group(docs)


def private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put surrogates in place of personal data; their key is a setting of the session."""
    return _as_documents(replace_private_data(docs, surrogate_key(spark), count=None), docs)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Assign the tokens of each document to training sequences."""
    return pack_documents(docs)


STAGES: list[tuple[str, Stage]] = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("private_data", private_data),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``{folder}/documents.parquet``; returns the packed pieces."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
