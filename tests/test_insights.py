"""Delivery times, article sales and report comparisons against reference SQL, and their distributed parts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from ordertrail.operators import ordering
from ordertrail.operators.percentiles import percentiles
from ordertrail.plans import export, insights, spellings
from ordertrail.sources.versions import current_version


def test_delivery_times_count_every_best_record(spark, small):
    total = insights.delivery_times(spark, small).agg(F.sum("order_count")).first()[0]
    assert total == export.best_order_records(spark, small).count()


def test_percentiles_interpolate_and_skip_missing_values(spark):
    rows = [("a", float(v)) for v in (4, 1, 3, 2)] + [("b", -5.0), ("b", None), ("c", None)]
    found = percentiles(spark.createDataFrame(rows, "k string, v double"), ["k"], "v", {"half": 0.5, "most": 0.9})
    assert {r["k"]: (r["half"], round(r["most"], 9)) for r in found.collect()} == {"a": (2.5, 3.7), "b": (-5.0, -5.0)}


def test_running_sum_crosses_blocks(spark, monkeypatch):
    monkeypatch.setattr(ordering, "BLOCK_ROWS", 7)
    rows = spark.range(1, 101).select(F.col("id").alias("position"), (F.col("id") * 3 - 100).alias("value"))
    found = {r["position"]: r["total"] for r in ordering.with_running_sum(rows, "value", "total").collect()}
    assert found == {n: sum(3 * k - 100 for k in range(1, n + 1)) for n in range(1, 101)}


def test_an_empty_period_has_no_articles(spark, small):
    assert insights.article_sales(spark, small, as_of=dt.date(2090, 1, 1)).isEmpty()


def test_unified_tables_have_one_spelling(spark, small, tmp_path):
    assert not spellings.unify_spellings(spark, small, str(tmp_path)).isEmpty()
    version = current_version(spark, str(tmp_path))
    assert spark.read.parquet(f"{version}/order_items.parquet").count() == spark.read.parquet(f"{small}/order_items.parquet").count()
    assert spellings.unify_spellings(spark, version, str(tmp_path / "again")).isEmpty()
