"""Data-quality checks on the order-line export.

The checks report lines and never remove them. A line can fail several
rules, and repeated lines count each time. The fourth rule states the
export's invariant: after deduplication no business key may appear with
more than one order id, so it should find nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertrail.functions.exprs import UNKNOWN_SELLER
from ordertrail.operators.keys import checkpointed
from ordertrail.schemas import LINE_COLUMNS

KEY = "external_id"
DUPLICATE_RULE = "duplicate_external_id"

# Rule names in report order; the key-level rule comes last.
LINE_RULE_NAMES = ["non_positive_qty", "negative_margin", "missing_seller"]
RULE_NAMES = LINE_RULE_NAMES + [DUPLICATE_RULE]


def line_rules() -> list[tuple[str, Column]]:
    """The line-level rules as (name, predicate on an export line)."""
    return [
        ("non_positive_qty", F.col("qty") <= 0),
        ("negative_margin", F.col("margin") < 0),
        ("missing_seller", F.col("seller") == F.lit(UNKNOWN_SELLER)),
    ]


def repeated_key_stats(lines: DataFrame) -> DataFrame:
    """Per business key: lines, and whether it has two or more distinct order ids.

    ``min != max`` of the order id is the distinct-count test; unlike
    ``count(DISTINCT)`` it combines map-side, so a hot key costs nothing
    extra.
    """
    return lines.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("key_lines"),
        (F.min("order_id") != F.max("order_id")).alias("repeated"),
    )


def check_counts(lines: DataFrame) -> DataFrame:
    """Exactly one row per rule with its number of failing lines, zeros included.

    One pass: lines are combined per business key (which also answers the
    key-level rule), then summed into a single row that is unpivoted.
    """
    per_key = lines.groupBy(KEY).agg(
        *[F.count_if(rule).alias(name) for name, rule in line_rules()],
        F.count(F.lit(1)).alias("key_lines"),
        (F.min("order_id") != F.max("order_id")).alias("repeated"),
    )
    totals = per_key.agg(
        *[F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name) for name, _ in line_rules()],
        F.coalesce(F.sum(F.when(F.col("repeated"), F.col("key_lines"))), F.lit(0))
        .cast("bigint")
        .alias(DUPLICATE_RULE),
    )
    return totals.unpivot([], RULE_NAMES, "check_name", "violations")


def flag_repeated_keys(lines: DataFrame) -> DataFrame:
    """Add ``repeated_key``: the line's business key has two or more order ids.

    Meant for deduplicated lines, where a key has the lines of one order.
    """
    flags = repeated_key_stats(lines).where("repeated").select(KEY, F.lit(True).alias("repeated_key"))
    return lines.join(flags, KEY, "left").withColumn(
        "repeated_key", F.coalesce("repeated_key", F.lit(False))
    )


def duplicate_key_lines(lines: DataFrame) -> DataFrame:
    """Every line of a business key that appears with more than one order id.

    Adaptive execution splits the partition of a hot key on the line side.
    """
    flags = checkpointed(repeated_key_stats(lines).where("repeated").select(KEY))
    return lines.join(flags, KEY, "left_semi").select(*LINE_COLUMNS)


def failing_lines(lines: DataFrame, rule: str) -> DataFrame:
    """Lines failing one line-level rule."""
    predicate = dict(line_rules())[rule]
    return lines.where(predicate).select(*LINE_COLUMNS)


def check_rows(lines: DataFrame, repeated_keys: bool = True) -> DataFrame:
    """One row per (rule, failing line), in one pass over the lines.

    Each line gets the array of rules it fails and is exploded over it, so
    a line failing two rules appears twice and the lines are read once.
    If it is known that no line fails the fourth rule, ``repeated_keys=False``
    saves the shuffle of all lines by key.
    """
    flagged = flag_repeated_keys(lines) if repeated_keys else lines.withColumn("repeated_key", F.lit(False))
    hits = F.array_compact(
        F.array(
            *[F.when(rule, F.lit(name)) for name, rule in line_rules()],
            F.when(F.col("repeated_key"), F.lit(DUPLICATE_RULE)),
        )
    )
    return flagged.select(F.explode(hits).alias("check_name"), *LINE_COLUMNS)
