"""Lines stored by order id give the same export, and stay where they are in its join."""

import re

import pytest
from ordertrail.plans import export
from ordertrail.plans.stored_lines import store_lines, stored_lines_export
from ordertrail.schemas import ORDER_ITEMS


def shuffles(df):
    """The join of records and lines, and the columns by which rows are shuffled, in the plan for large tables."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.count("SortMergeJoin [id"), re.findall(r"Exchange hashpartitioning\((\w+)#", plan)


@pytest.fixture()
def large_tables(spark):
    """Plan as for tables that are too large to broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_lines_are_not_shuffled_for_the_join(spark, small, large_tables):
    joins, plain = shuffles(export.export_lines(spark, small))
    assert joins == 1 and "order_id" in plain
    joins, stored = shuffles(stored_lines_export(spark, small))
    assert joins == 1 and "order_id" not in stored and "id" in stored


def test_a_stored_table_serves_several_reports(spark, small, tmp_path):
    rows = [(None, "A", 1, None, None), (5, "B", 1, None, None), (5, "B", 1, None, None)]
    items = spark.createDataFrame(rows, ORDER_ITEMS)
    stored = store_lines(items, "lines_of_three_rows", str(tmp_path / "lines"), 4)
    assert sorted(map(str, stored.collect())) == sorted(map(str, items.collect()))
    for days in (30, 90):
        got = stored_lines_export(spark, small, days=days, table="lines_of_three_rows")
        assert {r["order_id"] for r in got.collect()} <= {5}
    empty = store_lines(items.limit(0), "no_lines", str(tmp_path / "none"), 4)
    assert empty.isEmpty() and stored_lines_export(spark, small, table="no_lines").isEmpty()
