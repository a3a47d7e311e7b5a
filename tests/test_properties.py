"""Random small tables (made up by hypothesis): the export equals a brute-force version, and the laws hold."""

import datetime as dt
from collections import Counter
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ordertrail.operators import aggregates, checks, dedup, funnel, lines
from ordertrail.schemas import ORDER_ITEMS, ORDER_RECORDS, SELLERS

AS_OF = dt.date(2024, 3, 31)
DAYS = 10
CUTOFF = dt.datetime(2024, 3, 21)
BASE = dt.datetime(2024, 3, 15)
STATUSES = ["created", "paid", "prod_started", "shipped", "delivered", "cancelled", "Delivered"]

hours = st.integers(min_value=0, max_value=400)
record = st.tuples(
    st.sampled_from(["A", "B", "a", " A", "C"]),
    hours,
    st.sampled_from(["site", "ozon", "Site"]),
    st.one_of(st.none(), st.integers(min_value=0, max_value=4)),
    st.sampled_from(STATUSES),
    st.integers(min_value=0, max_value=3),
    st.one_of(st.none(), st.integers(min_value=0, max_value=3)),
)
item = st.tuples(
    st.integers(min_value=1, max_value=14),
    st.sampled_from(["TB-1", "ST-2", "TB-1 "]),
    st.integers(min_value=-1, max_value=3),
    st.integers(min_value=-500, max_value=5000),
    st.integers(min_value=0, max_value=5000),
)


def build(records):
    out = []
    for i, (key, h, channel, seller, status, upd, dlv) in enumerate(records, start=1):
        date = BASE + dt.timedelta(hours=h)
        updated = date + dt.timedelta(days=upd)
        delivered = None if dlv is None else date + dt.timedelta(days=dlv)
        out.append((i, key, date, channel, seller, status, updated, delivered))
    return out


def brute_export(records, items, sellers):
    names = dict(sellers)
    by_key = {}
    for r in records:
        if r[2] >= CUTOFF:
            by_key.setdefault(r[1], []).append(r)
    rows = []
    for rs in by_key.values():
        rs.sort(key=lambda r: (r[7] is None, -(r[7].timestamp()) if r[7] else 0, -r[6].timestamp(), r[0]))
        w = rs[0]
        for o, sku, qty, rev, cost in items:
            if o == w[0]:
                rows.append((w[0], w[2], w[3], names.get(w[4], "UNKNOWN_SELLER"), w[1], sku, qty, rev, cost, rev - cost, w[5]))
    return rows


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(record, min_size=0, max_size=14), st.lists(item, min_size=0, max_size=25))
def test_export_and_laws(spark, raw_records, raw_items):
    recs = build(raw_records)
    its = [(o, s, q, Decimal(r) / 100, Decimal(c) / 100) for o, s, q, r, c in raw_items]
    sellers = [(1, "Seller 001"), (2, "UNKNOWN_SELLER"), (3, "Seller 003 ")]
    r = spark.createDataFrame(recs, ORDER_RECORDS)
    i = spark.createDataFrame(its, ORDER_ITEMS)
    s = spark.createDataFrame(sellers, SELLERS)
    export = lines.order_lines(r, i, s, AS_OF, DAYS).cache()
    got = Counter(tuple(x) for x in export.collect())
    assert got == Counter(brute_export(recs, its, sellers))

    total = sum((x[9] for x in got.elements()), Decimal(0))
    summary = aggregates.sales_summary(export).collect()
    assert sum((x.margin for x in summary), Decimal(0)) == total
    assert sum(x.items_count for x in summary) == sum(got.values())
    assert sum((x.margin for x in aggregates.channel_margin(export).collect()), Decimal(0)) == total
    orders = {x[0] for x in got}
    assert sum(x.unique_orders for x in summary) == len(orders)
    in_stages = sum(x.order_count for x in funnel.status_funnel(export).collect())
    off_list = len({(x[0]) for x in got if x[10] not in {"created", "paid", "prod_started", "shipped", "delivered"}})
    assert in_stages + off_list == len(orders)
    counts = {x.check_name: x.violations for x in checks.check_counts(export).collect()}
    assert counts["duplicate_external_id"] == 0
    assert counts["non_positive_qty"] == sum(n for x, n in got.items() if x[6] <= 0)
    rows = Counter(x.check_name for x in checks.check_rows(export).collect())
    assert {k: v for k, v in counts.items() if v} == dict(rows)
    ranked = dedup.rank_records(dedup.trailing_window(r, AS_OF, DAYS)).collect()
    winners = {x.external_id: x.id for x in ranked if x.rn == 1}
    assert winners == {x.external_id: x.id for x in dedup.best_records(dedup.trailing_window(r, AS_OF, DAYS)).collect()}
    export.unpersist()
