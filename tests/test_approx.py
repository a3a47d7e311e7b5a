"""The approximate distinct order count stays within 5% for every group."""

import pytest

from ordertrail.operators import aggregates
from ordertrail.plans import export


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_estimates_within_five_percent(spark, request, tables):
    folder = request.getfixturevalue(tables)
    lines = export.export_lines(spark, folder)
    exact = {(r.channel, r.seller): (r.unique_orders, r.items_count) for r in aggregates.sales_summary(lines).collect()}
    got = {(r.channel, r.seller): (r.approx_orders, r.items_count) for r in aggregates.approx_unique_orders(lines).collect()}
    assert set(got) == set(exact)
    for key, (n, items) in exact.items():
        assert abs(got[key][0] - n) <= 0.05 * n
        assert got[key][1] == items
