"""Joins with a set of keys that only shuffle the rows that can match."""

import pytest
from pyspark.sql import functions as F

from ordertrail.operators import keys
from ordertrail.operators.checks import check_rows
from ordertrail.schemas import ORDER_LINES


@pytest.mark.parametrize("marks", [keys.MARKS, 64])
def test_rows_are_parted_exactly_by_their_keys(spark, monkeypatch, marks):
    # With 64 marks, nearly every row is possible, and the join has to tell them apart.
    monkeypatch.setattr(keys, "MARKS", marks)
    ids = [*range(-500, 500), 7, 7, None, None, 2**62]
    rows = spark.createDataFrame([(i, n) for n, i in enumerate(ids)], "id bigint, n int")
    wanted = {*range(-500, 500, 10), 7, 2**62}
    some = spark.createDataFrame([(i,) for i in [*wanted, 7, None]], "order_id bigint")
    inside = sorted(r.n for r in keys.rows_with_keys(rows, "id", some).collect())
    outside = sorted(r.n for r in keys.rows_without_keys(rows, "id", some).collect())
    assert inside == [n for n, i in enumerate(ids) if i in wanted]
    assert outside == [n for n, i in enumerate(ids) if i not in wanted]


def test_few_rows_are_possible_matches(spark):
    marked = keys.marked_rows(spark.range(100_000), "id", spark.range(0, 100_000, 1000))
    assert 100 <= marked.where("possible").count() < 110


def test_lines_without_repeated_keys_are_checked_without_a_shuffle(spark):
    lines = spark.createDataFrame([(1, None, "web", "UNKNOWN_SELLER", "K", "S", 0, None, None, None, "paid")], ORDER_LINES)
    found = check_rows(lines, repeated_keys=False)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, check_rows(lines).collect()))
    assert found.where(F.col("check_name") == "non_positive_qty").count() == 1
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
