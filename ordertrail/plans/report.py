"""The full sales report: every report table from one export, written as tables.

The export is computed once: it is written first (sorted by date
descending, then key and article) and every other table is built from that
written copy, which also cuts the lineage of the deduplication and joins.
An empty export still writes every table: empty typed tables, five funnel
rows of zeros and four check counts of zero.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertrail.functions.exprs import trailing_cutoff
from ordertrail.operators import aggregates, checks, funnel, lines
from ordertrail.plans.period import PERIOD_DAYS, PERIOD_END
from ordertrail.schemas import ORDER_LINES
from ordertrail.session import run_dir
from ordertrail.sources.sinks import write_table
from ordertrail.sources.tables import OrderTables, read_order_tables

REPORT_TABLES = ["order_lines", "summary", "channel_margin", "funnel", "check_counts", "check_rows"]


def channel_margin_from_summary(summary: DataFrame) -> DataFrame:
    """Channel margins as the summary's margins summed per channel.

    Each order line belongs to exactly one channel and seller group, so this
    equals summing the lines per channel, from a table of a few hundred rows.
    """
    return (
        summary.groupBy("channel")
        .agg(F.sum("margin").cast("decimal(28,2)").alias("margin"))
        .orderBy("channel")
    )


def report_tables(export: DataFrame) -> dict[str, DataFrame]:
    """All report tables except the lines themselves, from one export."""
    summary = aggregates.sales_summary(export)
    return {
        "summary": aggregates.sort_summary(summary),
        "channel_margin": channel_margin_from_summary(summary),
        "funnel": funnel.status_funnel(export),
        "check_counts": checks.check_counts(export),
        "check_rows": checks.check_rows(export),
    }


def write_report(spark: SparkSession, export: DataFrame, out: str, fmt: str = "parquet") -> dict[str, str]:
    """Write the six report tables under ``out``, replacing an earlier report.

    The lines are written first and every other table is computed from the
    written copy; the channel margins are derived from the summary. Returns
    the path of each table.
    """
    paths = {name: f"{out.rstrip('/')}/{name}" for name in REPORT_TABLES}
    if fmt == "parquet":
        write_table(lines.sort_lines(export), paths["order_lines"], fmt)
        reused = spark.read.schema(ORDER_LINES).parquet(paths["order_lines"])
    else:
        reused = export.checkpoint()
        write_table(lines.sort_lines(reused), paths["order_lines"], fmt)
    tables = report_tables(reused)
    summary = aggregates.sales_summary(reused)
    if fmt == "parquet":
        write_table(aggregates.sort_summary(summary), paths["summary"], fmt)
        tables["channel_margin"] = channel_margin_from_summary(spark.read.parquet(paths["summary"]))
    else:
        summary = summary.checkpoint()
        write_table(aggregates.sort_summary(summary), paths["summary"], fmt)
        tables["channel_margin"] = channel_margin_from_summary(summary)
    for name in ("channel_margin", "funnel", "check_counts"):
        write_table(tables[name], paths[name], fmt)
    if fmt == "parquet":
        counts = spark.read.parquet(paths["check_counts"]).where(F.col("check_name") == checks.DUPLICATE_RULE)
        tables["check_rows"] = checks.check_rows(reused, repeated_keys=not counts.where("violations > 0").isEmpty())
    write_table(tables["check_rows"], paths["check_rows"], fmt)
    return paths


def build_report(
    spark: SparkSession,
    tables: OrderTables,
    out: str,
    days: int = 90,
    as_of: dt.date | str | None = None,
    fmt: str = "parquet",
) -> dict[str, str]:
    """Build and write the report for ``days`` days before ``as_of`` (today, UTC)."""
    trailing_cutoff(as_of, days)
    export = lines.order_lines(tables.records, tables.items, tables.sellers, as_of, days)
    return write_report(spark, export, out, fmt)


def run_report(
    spark: SparkSession,
    folder: str,
    out: str,
    days: int = 90,
    as_of: dt.date | str | None = None,
    fmt: str = "parquet",
) -> dict[str, str]:
    """Entry point: read the order tables in ``folder`` and write the report to ``out``.

    Negative ``days`` is rejected before any data is read.
    """
    trailing_cutoff(as_of, days)
    return build_report(spark, read_order_tables(spark, folder), out, days, as_of, fmt)


def sales_report(
    spark: SparkSession,
    folder: str,
    out: str | None = None,
    as_of: dt.date | str | None = PERIOD_END,
    days: int = PERIOD_DAYS,
) -> DataFrame:
    """Write the full report of the standard period and return its summary table."""
    out = out or run_dir(spark, "report")
    paths = run_report(spark, folder, out, days, as_of)
    return spark.read.parquet(paths["summary"])
