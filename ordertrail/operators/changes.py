"""What deliveries change in the export, found without building the export again.

A delivery only moves the business keys of the records that it brings or
replaces. For these keys the best record is followed from delivery to
delivery, and only the lines of best records that change are read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertrail.operators import dedup, lines
from ordertrail.operators.keys import checkpointed, rows_with_keys
from ordertrail.schemas import ITEM_COLUMNS, LINE_COLUMNS, RECORD_COLUMNS

KEY = dedup.KEY


def delivered_versions(records: DataFrame, delivered: DataFrame) -> DataFrame:
    """All versions of the delivered ids, each from the delivery ``source`` to the delivery ``until``.

    ``source`` is null for the given record, ``until`` for the current
    version. A record that is sent again unchanged is a new version, because
    its lines are replaced.
    """
    given = records.join(delivered.select("id").distinct(), "id", "left_semi")
    rows = given.select(F.lit(None).cast("bigint").alias("source"), *RECORD_COLUMNS).unionByName(
        delivered.select(F.col("batch_id").alias("source"), *RECORD_COLUMNS)
    )
    # An id has at most one row per delivery.
    in_order = Window.partitionBy("id").orderBy(F.asc_nulls_first("source"))
    return rows.withColumn("until", F.lead("source").over(in_order))


def best_record_changes(
    records: DataFrame, delivered: DataFrame, as_of: dt.date | str | None = None, days: int = 90
) -> DataFrame:
    """The best records that each delivery withdraws (``sign`` -1) and puts in their place (1).

    Before they are compared, the records of a key are reduced to the best
    one of each lifetime, so a key has at most as many candidates as there
    are pairs of deliveries, however many records it has.
    """
    versions = checkpointed(delivered_versions(records, delivered))
    moving = dedup.trailing_window(versions, as_of, days)
    keys = moving.select(KEY).distinct()
    staying = (
        dedup.trailing_window(records, as_of, days)
        .join(keys, KEY, "left_semi")
        .join(versions.select("id").distinct(), "id", "left_anti")
        .withColumns({c: F.lit(None).cast("bigint") for c in ("source", "until")})
    )
    rest = [c for c in ("date", "channel", "seller_id", "status", "source")]
    record = F.struct(dedup.preference().alias("preference"), KEY, *rest)
    candidates = moving.unionByName(staying).groupBy(KEY, "source", "until").agg(F.max(record).alias("record"))

    # The moments at which a key can change; null stands for the time before all deliveries.
    moments = moving.select(KEY, F.explode(F.array(F.lit(None), "source", "until")).alias("batch_id")).distinct()
    began = F.col("source").isNull() | (F.col("source") <= F.col("batch_id"))
    ended = F.coalesce(F.col("until") <= F.col("batch_id"), F.lit(False))
    same_key = F.col(f"m.{KEY}") == F.col(f"c.{KEY}")
    held = moments.alias("m").join(candidates.alias("c"), same_key & began & ~ended, "left")
    best = held.groupBy(f"m.{KEY}", "batch_id").agg(F.max("record").alias("after"))
    before = F.lag("after").over(Window.partitionBy(KEY).orderBy(F.asc_nulls_first("batch_id")))
    steps = best.withColumn("before", before).where("batch_id IS NOT NULL").where(~F.col("after").eqNullSafe(F.col("before")))
    both = F.array(
        F.struct(F.lit(-1).alias("sign"), F.col("before").alias("r")), F.struct(F.lit(1).alias("sign"), F.col("after").alias("r"))
    )
    return (
        steps.select("batch_id", F.inline(both))
        .where("r IS NOT NULL")
        .select("batch_id", "sign", F.bitwise_not("r.preference.neg_id").alias("id"), f"r.{KEY}", *[f"r.{c}" for c in rest])
    )


def line_changes(changes: DataFrame, items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per delivery, the export lines whose number of copies changes, and by how much.

    ``items`` names the delivery of each line in ``batch_id``, null for given
    lines. A record's lines come from the same source as the record.
    """
    sold = items.select(F.col("batch_id").alias("line_source"), *ITEM_COLUMNS)
    own = (F.col("id") == F.col("order_id")) & F.col("source").eqNullSafe(F.col("line_source"))
    found = lines.with_margin(lines.attach_seller(changes.join(sold, own), sellers))
    counted = found.groupBy("batch_id", *LINE_COLUMNS).agg(F.sum("sign").alias("change_count"))
    return counted.where("change_count != 0")


def touched_tables(
    before: tuple[DataFrame, DataFrame], after: tuple[DataFrame, DataFrame], delivered: DataFrame
) -> list[tuple[DataFrame, DataFrame]]:
    """Records and lines before and after a merge, of the business keys that it can change."""
    given = rows_with_keys(before[0], "id", delivered.select("id"))
    keys = checkpointed(given.select(KEY).union(delivered.select(KEY)).distinct())
    found = []
    for records, items in (before, after):
        records = checkpointed(rows_with_keys(records, KEY, keys))
        found.append((records, rows_with_keys(items, "order_id", records.select("id"))))
    return found
