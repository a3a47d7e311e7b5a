"""Repairing rejected deliveries, so that fewer are lost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertrail.operators.keys import checkpointed
from ordertrail.plans.feed import feed_lines, judgements, load_deliveries, rejected_lines
from ordertrail.session import run_dir
from ordertrail.sources.feed_repair import LINE, repair_lines
from ordertrail.sources.versions import commit, new_version


def repair_deliveries(spark: SparkSession, feed: DataFrame, root: str) -> DataFrame:
    """Repair the rejected deliveries of ``feed``, judge them again and load those that now pass.

    Each run writes a new version under ``root``, which replaces the last one
    as a whole: ``deliveries`` (what the feed's deliveries load as they are),
    ``repaired`` (the same for repaired ones), ``repairs`` (each changed field
    with its old and new value), ``quarantine`` (the lines that still fail,
    with their original text) and ``outcome``, which is returned.
    """
    version = new_version(root)
    load_deliveries(spark, feed, f"{version}/deliveries")
    before = checkpointed(judgements(spark, f"{version}/deliveries").where("NOT accepted").select("batch_id", "violations"))
    rejected = feed.join(before, "batch_id", "left_semi")
    lines = checkpointed(repair_lines(rejected))
    lines.select(*LINE, F.inline("repairs")).write.parquet(f"{version}/repairs")
    # Deliveries without any line of the two known files are judged again, too.
    others = rejected.join(lines.select("batch_id").distinct(), "batch_id", "left_anti")
    load_deliveries(spark, lines.drop("repairs").unionByName(others), f"{version}/repaired")

    failing = rejected_lines(spark, f"{version}/repaired").where(F.size("rules") > 0).select(*LINE, "rules")
    rejected.join(failing, LINE).write.parquet(f"{version}/quarantine")
    repairs = lines.groupBy("batch_id").agg(F.sum(F.size("repairs")).alias("repaired_fields"))
    after = judgements(spark, f"{version}/repaired").select("batch_id", "accepted", F.col("violations").alias("remaining"))
    outcome = before.join(after, "batch_id").join(repairs, "batch_id", "left").na.fill(0, ["repaired_fields"])
    outcome.select("batch_id", "violations", "repaired_fields", "remaining", "accepted").write.parquet(f"{version}/outcome")
    commit(spark, root, version)
    return spark.read.parquet(f"{version}/outcome")


def repair_feed(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Repair the rejected deliveries of the feed; returns how many faults each had and has."""
    return repair_deliveries(spark, feed_lines(spark, folder), out or run_dir(spark, "repairs"))
