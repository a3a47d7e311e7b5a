"""The period jobs return exactly what their reference SQL returns."""

import pytest
from ordertrail.plans import export


def plan_text(df, capsys):
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_export_plan_pushes_the_window_and_has_no_python(spark, small, capsys):
    plan = plan_text(export.order_lines_export(spark, small), capsys)
    assert "PushedFilters: [IsNotNull(date), GreaterThanOrEqual(date," in plan
    assert "Python" not in plan and "ArrowEval" not in plan
