"""Repairs of raw deliveries where a fault has only one reading.

- A header that holds every expected name once and other names besides: the
  other columns are dropped.
- A value that isn't of its column's type, but is after these changes: spaces
  around it removed; in money, a comma as decimal sign read as a point; in a
  timestamp, one space between date and time read as ``T``.

Text values never change, nor do lines that don't have the fields of their
header. Everything is an expression on a single line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertrail.sources.feed import (
    ITEMS_FILE,
    LAYOUTS,
    ORDERS_FILE,
    bad_value,
    cleaned_text,
    headers,
    parse_value,
    prepared,
    raw_fields,
    unquoted_field,
    well_formed,
)

LINE = ["batch_id", "file_name", "line_no"]


def _candidate(value: Column, kind: str) -> Column:
    trimmed = F.trim(value)
    if kind == "money":
        return F.replace(trimmed, F.lit(","), F.lit("."))
    if kind == "ts":
        return F.regexp_replace(trimmed, r"^([0-9-]{10}) ([0-9:]{8})$", "$1T$2")
    return trimmed


def repaired_value(value: Column, kind: Column) -> Column:
    """The repaired value of a field; null if it needs no repair or has none."""
    found = F.lit(None).cast("string")
    for name in ("int", "money", "ts"):
        fixed = _candidate(value, name)
        helps = (kind == name) & bad_value(value, name) & parse_value(fixed, name).isNotNull()
        found = F.when(helps, fixed).otherwise(found)
    return found


def _by_file(make) -> Column:
    """A value that depends on the kind of file."""
    return F.when(F.col("file_name") == ORDERS_FILE, make(LAYOUTS[ORDERS_FILE])).otherwise(make(LAYOUTS[ITEMS_FILE]))


def repair_lines(feed: DataFrame) -> DataFrame:
    """The non-empty lines of both files of each delivery, repaired.

    Returns ``batch_id``, ``file_name``, ``line_no``, the repaired ``line`` and
    ``repairs``, a list of ``column``, ``old_value`` and ``new_value``.
    """
    lines = prepared(feed)
    text = cleaned_text(F.col("header_line"), F.lit(1))
    names = _by_file(lambda layout: F.array(*[F.lit(c) for c, _, _ in layout]))
    each_once = F.forall(names, lambda name: F.size(F.filter("header", lambda h: h == name)) == 1)
    more = ~F.col("header_ok") & F.coalesce(well_formed(text, raw_fields(text)), F.lit(False)) & each_once
    files = headers(lines).select("batch_id", "file_name", "header", "header_ok", more.alias("more"))

    kinds = _by_file(lambda layout: F.create_map(*[F.lit(v) for c, kind, _ in layout for v in (c, kind)]))

    def field(raw: Column, i: Column) -> Column:
        name, value = F.get("header", i), unquoted_field(raw)
        kind = F.try_element_at("kinds", name)
        return F.struct(name.alias("column"), raw.alias("raw"), value.alias("old_value"), repaired_value(value, kind).alias("new_value"))

    rows = lines.join(files, ["batch_id", "file_name"]).withColumn("kinds", kinds).withColumn("raw", raw_fields(F.col("text")))
    judged = (F.col("header_ok") | F.col("more")) & well_formed(F.col("text"), F.col("raw")) & (F.size("raw") == F.size("header"))
    expected = F.filter(F.transform("raw", field), lambda f: F.array_contains(F.map_keys("kinds"), f["column"]))
    rows = rows.withColumn("fields", F.when(judged, expected))
    # A header has names, not values; only unexpected ones go.
    repairs = F.when(F.col("line_no") > 1, F.filter("fields", lambda f: f["new_value"].isNotNull()))
    rows = rows.withColumn("found", F.coalesce(repairs, F.array().cast("array<struct<column:string,raw:string,old_value:string,new_value:string>>")))
    is_new = F.when(F.col("line_no") > 1, F.lit(True)).otherwise(F.lit(False))
    joined = F.array_join(F.transform("fields", lambda f: F.when(is_new, F.coalesce(f["new_value"], f["raw"])).otherwise(f["raw"])), ",")
    changed = F.col("fields").isNotNull() & (F.col("more") | (F.size("found") > 0))
    return rows.select(
        *LINE,
        F.when(changed, joined).otherwise(F.col("line")).alias("line"),
        F.transform("found", lambda f: F.struct(f["column"].alias("column"), f["old_value"].alias("old_value"), f["new_value"].alias("new_value"))).alias("repairs"),
    )
