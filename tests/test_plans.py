"""The physical plans keep the properties the jobs rely on at scale."""

import re

from ordertrail.operators import dedup
from ordertrail.plans import export
from ordertrail.sources.tables import read_table


def plan_text(df, capsys, mode="formatted"):
    capsys.readouterr()
    df.explain(mode=mode)
    return capsys.readouterr().out


def test_best_record_combines_before_the_shuffle(spark, small, capsys):
    records = read_table(spark, small, "order_records")
    plan = plan_text(dedup.best_records(dedup.trailing_window(records, "2025-12-01", 90)), capsys)
    assert "Window" not in plan
    assert "partial_max" in plan
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date," in plan


def test_export_reads_only_needed_columns(spark, small, capsys):
    plan = plan_text(export.sales_summary(spark, small), capsys)
    schemas = re.findall(r"ReadSchema: (struct<.*>)", plan)
    item_schemas = [s for s in schemas if "order_id:" in s and "revenue:" in s]
    assert item_schemas and all("sku:" not in s and "qty:" not in s for s in item_schemas)
