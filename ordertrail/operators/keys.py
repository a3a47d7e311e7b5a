"""Business keys that occur on more than one order record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertrail.session import shared_dir

KEY = "external_id"

#: Size of the table of marks: at most a million rows, however many keys there are.
MARKS = 1 << 26


def key_repeats(records: DataFrame) -> DataFrame:
    """Per key occurring on two or more records: count, date range, delivered count.

    A grouped aggregate, combined map-side, so a placeholder key holding a
    large share of the records does not overload one task.
    """
    return (
        records.groupBy(KEY)
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count("delivered_at").alias("delivered_records"),
        )
        .where(F.col("records") >= 2)
    )


def checkpointed(per_key: DataFrame) -> DataFrame:
    """A per-key table, cut from its lineage before rows are joined back to it.

    Joined directly, the table would reuse the shuffle of its own aggregate,
    and adaptive execution only splits the partition of a hot key when both
    sides of the join are shuffled for it.
    """
    shared_dir(per_key.sparkSession)
    return per_key.checkpoint()


def repeated_key_records(records: DataFrame) -> DataFrame:
    """Every record of a repeated key, first occurrence included, with the key's count.

    Only the counts of repeated keys are joined back, and adaptive execution
    splits an oversized key partition on the record side.
    """
    counts = checkpointed(key_repeats(records).select(KEY, "records"))
    return records.join(counts, KEY, "inner").select(
        "id", KEY, "date", "status", "updated_at", "delivered_at", "records"
    )


def marked_rows(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Add ``possible``: false where ``column`` has a value that is surely not in the one column of ``keys``.

    Each key sets the mark that its hash names, and the small table of marks
    is broadcast. So a join with ``keys`` only has to shuffle the possible
    rows. With more keys than marks all rows are possible. ``keys`` is read
    once more, so it should be stored.
    """
    def mark(name: str):
        return F.pmod(F.xxhash64(name), F.lit(MARKS))

    marks = keys.select(mark(keys.columns[0]).alias("_mark")).groupBy(F.shiftright("_mark", 6).alias("_word"))
    marks = marks.agg(F.bit_or(F.expr("shiftleft(1L, cast(_mark % 64 AS int))")).alias("_bits"))
    found = rows.withColumn("_mark", mark(column)).withColumn("_word", F.shiftright("_mark", 6))
    found = found.join(F.broadcast(marks), "_word", "left")
    possible = F.coalesce(F.getbit("_bits", (F.col("_mark") % 64).cast("int")) == 1, F.lit(False))
    return found.select(*rows.columns, possible.alias("possible"))


def rows_with_keys(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """The rows whose ``column`` is in the one column of ``keys``; most others are left out before the shuffle."""
    possible = marked_rows(rows, column, keys).where("possible").select(*rows.columns)
    return possible.join(keys.toDF(column), column, "left_semi").select(*rows.columns)


def rows_without_keys(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """The rows whose ``column`` isn't in the one column of ``keys``; most of them pass without a shuffle."""
    marked = marked_rows(rows, column, keys)
    others = marked.where("possible").select(*rows.columns).join(keys.toDF(column), column, "left_anti")
    return marked.where("NOT possible").select(*rows.columns).unionByName(others)
