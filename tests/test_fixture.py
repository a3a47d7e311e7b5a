"""Hand-built orders that pin each rule of the export, summary, funnel and checks.

All rows are made up for the test. Reference date 2024-03-31, 30 days, so the
cutoff is 2024-03-01T00:00:00. A revenue of 999.00 marks a line that must
never reach the export.
"""

import datetime as dt
from decimal import Decimal

import pytest

from ordertrail.operators import aggregates, checks, dedup, funnel, lines
from ordertrail.schemas import ORDER_ITEMS, ORDER_RECORDS, SELLERS

AS_OF = dt.date(2024, 3, 31)
DAYS = 30


def ts(text):
    return dt.datetime.fromisoformat(text) if text else None


RECORDS = [
    (1, "A", "2024-03-10T10:00:00", "site", 1, "delivered", "2024-03-11T10:00:00", "2024-03-15T10:00:00"),
    (2, "A", "2024-03-12T10:00:00", "site", 1, "paid", "2024-03-20T10:00:00", None),
    (3, "B", "2024-03-05T10:00:00", "ozon", 2, "delivered", "2024-03-25T10:00:00", "2024-03-08T10:00:00"),
    (4, "B", "2024-03-06T10:00:00", "ozon", 2, "delivered", "2024-03-07T10:00:00", "2024-03-09T10:00:00"),
    (5, "C", "2024-03-07T10:00:00", "b24", 1, "created", "2024-03-08T10:00:00", None),
    (6, "C", "2024-03-07T11:00:00", "b24", 1, "paid", "2024-03-09T10:00:00", None),
    (7, "D", "2024-02-29T23:59:59", "site", 2, "delivered", "2024-03-01T10:00:00", "2024-03-05T10:00:00"),
    (8, "D", "2024-03-01T00:00:00", "site", 2, "created", "2024-03-02T10:00:00", None),
    (9, "E", "2024-03-20T10:00:00", "ozon", 31, "shipped", "2024-03-21T10:00:00", None),
    (10, "F", "2024-03-21T10:00:00", "site", 1, "delivered", "2024-03-22T10:00:00", "2024-03-25T10:00:00"),
    (11, "F", "2024-03-21T11:00:00", "site", 1, "paid", "2024-03-22T11:00:00", None),
    (12, "G", "2024-04-02T10:00:00", "site", 1, "cancelled", "2024-04-03T10:00:00", None),
    (13, "H", "2024-03-22T10:00:00", "ozon", None, "paid", "2024-03-23T10:00:00", None),
]

ITEMS = [
    (1, "TB-1001", 2, "300.00", "200.00"),
    (1, "TB-1001", 1, "150.00", "100.00"),
    (2, "ST-1002", 1, "999.00", "100.00"),
    (3, "CH-1003", 1, "999.00", "100.00"),
    (4, "CH-1004", 1, "80.00", "100.00"),
    (5, "WD-1005", 1, "999.00", "100.00"),
    (6, "WD-1006", 0, "0.00", "0.00"),
    (6, "DR-1007", -1, "-130.00", "-100.00"),
    (7, "SH-1008", 1, "999.00", "100.00"),
    (8, "SH-1009", 3, "450.50", "300.00"),
    (9, "TB-1010", 1, "120.25", "100.00"),
    (11, "ST-1011", 1, "999.00", "100.00"),
    (12, "CH-1012", 1, "170.00", "100.00"),
    (13, "DR-1013", 1, "110.00", "100.00"),
    (99, "SH-1014", 1, "999.00", "100.00"),
]

SELLER_ROWS = [(1, "Seller 001"), (2, "Seller 002"), (3, "Seller 003")]


def records_df(spark, rows=RECORDS):
    return spark.createDataFrame(
        [(i, k, ts(d), c, s, st, ts(u), ts(dl)) for i, k, d, c, s, st, u, dl in rows], ORDER_RECORDS
    )


def items_df(spark, rows=ITEMS):
    return spark.createDataFrame([(o, s, q, Decimal(r), Decimal(c)) for o, s, q, r, c in rows], ORDER_ITEMS)


@pytest.fixture(scope="module")
def tables(spark):
    return records_df(spark), items_df(spark), spark.createDataFrame(SELLER_ROWS, SELLERS)


@pytest.fixture(scope="module")
def export(tables):
    r, i, s = tables
    return lines.order_lines(r, i, s, AS_OF, DAYS)


def test_export_rows_in_delivery_order(export):
    ordered = export.orderBy(export.date.desc(), "external_id", "sku").collect()
    assert [r.order_id for r in ordered] == [12, 13, 9, 1, 1, 6, 6, 4, 8]
    assert all(r.revenue != Decimal("999.00") for r in ordered)
    assert {r.order_id: r.seller for r in ordered}[9] == "UNKNOWN_SELLER"
    assert {r.order_id: r.seller for r in ordered}[13] == "UNKNOWN_SELLER"


def test_summary(export):
    got = {
        (r.channel, r.seller): (r.revenue, r.cost, r.margin, r.items_count, r.unique_orders)
        for r in aggregates.sales_summary(export).collect()
    }
    d = Decimal
    assert got == {
        ("site", "Seller 001"): (d("620.00"), d("400.00"), d("220.00"), 3, 2),
        ("site", "Seller 002"): (d("450.50"), d("300.00"), d("150.50"), 1, 1),
        ("ozon", "UNKNOWN_SELLER"): (d("230.25"), d("200.00"), d("30.25"), 2, 2),
        ("ozon", "Seller 002"): (d("80.00"), d("100.00"), d("-20.00"), 1, 1),
        ("b24", "Seller 001"): (d("-130.00"), d("-100.00"), d("-30.00"), 2, 1),
    }
    ranked = aggregates.sort_summary(aggregates.sales_summary(export)).collect()
    assert [(r.channel, r.seller) for r in ranked][:2] == [("site", "Seller 001"), ("site", "Seller 002")]


def test_channel_margin(export):
    got = [(r.channel, r.margin) for r in aggregates.channel_margin(export).orderBy("channel").collect()]
    assert got == [("b24", Decimal("-30.00")), ("ozon", Decimal("10.25")), ("site", Decimal("370.50"))]


def test_funnel(export):
    rows = funnel.status_funnel(export).collect()
    assert [(r.status, r.order_count, r.step_conv_label, r.total_conv_label) for r in rows] == [
        ("created", 1, "100.0%", "100.0%"),
        ("paid", 2, "200.0%", "200.0%"),
        ("prod_started", 0, "0.0%", "0.0%"),
        ("shipped", 1, "0.0%", "100.0%"),
        ("delivered", 2, "200.0%", "200.0%"),
    ]


def test_check_counts(export):
    got = {r.check_name: r.violations for r in checks.check_counts(export).collect()}
    assert got == {"non_positive_qty": 2, "negative_margin": 2, "missing_seller": 2, "duplicate_external_id": 0}
    rows = checks.check_rows(export).groupBy("check_name").count().collect()
    assert {r.check_name: r["count"] for r in rows} == {k: v for k, v in got.items() if v}


def test_skipping_dedup_flags_repeated_keys(tables):
    r, i, s = tables
    raw = lines.undeduplicated_lines(r, i, s, AS_OF, DAYS)
    flagged = checks.duplicate_key_lines(raw).collect()
    assert sorted(x.order_id for x in flagged) == [1, 1, 2, 3, 4, 5, 6, 6]
    counts = {x.check_name: x.violations for x in checks.check_counts(raw).collect()}
    assert counts["duplicate_external_id"] == 8


def test_no_created_orders_gives_null_total_conversion(spark):
    rows = [r for r in RECORDS if r[0] not in (7, 8)]
    export = lines.order_lines(
        records_df(spark, rows), items_df(spark), spark.createDataFrame(SELLER_ROWS, SELLERS), AS_OF, DAYS
    )
    got = funnel.status_funnel(export).collect()
    assert [r.step_conv_pct for r in got] == [0.0, 0.0, 0.0, 0.0, 200.0]
    assert all(r.total_conv_pct is None and r.total_conv_label is None for r in got)


def test_empty_export_still_gives_full_tables(tables):
    r, i, s = tables
    export = lines.order_lines(r, i, s, dt.date(2030, 1, 1), DAYS)
    assert export.count() == 0
    assert aggregates.sales_summary(export).count() == 0
    assert [x.order_count for x in funnel.status_funnel(export).collect()] == [0] * 5
    assert {x.check_name: x.violations for x in checks.check_counts(export).collect()} == {
        n: 0 for n in checks.RULE_NAMES
    }
    size = aggregates.export_size(export).collect()
    assert [(x.lines, x.orders, x.keys, x.is_empty) for x in size] == [(0, 0, 0, True)]


def test_ties_go_to_lowest_id_under_any_partitioning(spark):
    rows = [
        (21, "T", "2024-03-10T10:00:00", "site", 1, "paid", "2024-03-11T10:00:00", None),
        (20, "T", "2024-03-10T10:00:00", "site", 2, "created", "2024-03-11T10:00:00", None),
        (22, "T", "2024-03-10T10:00:00", "site", 3, "paid", "2024-03-11T10:00:00", None),
    ]
    df = records_df(spark, rows)
    for parts in (1, 3, 7):
        best = dedup.best_records(df.repartition(parts)).collect()
        assert [b.id for b in best] == [20]
        ranked = dedup.rank_records(df.repartition(parts)).orderBy("rn").collect()
        assert [(x.id, x.rn, x.winner_id) for x in ranked] == [(20, 1, 20), (21, 2, 20), (22, 3, 20)]


def test_label_rounds_half_to_even(spark):
    counts = spark.createDataFrame(
        [(1, "created", 16), (2, "paid", 1), (3, "prod_started", 0), (4, "shipped", 0), (5, "delivered", 0)],
        "step int, status string, order_count bigint",
    )
    got = funnel.conversions(counts).orderBy("step").collect()
    assert got[1].step_conv_label == "6.2%"
    assert got[1].total_conv_label == "6.2%"


def test_negative_days_rejected_before_reading(tables):
    r, i, s = tables
    with pytest.raises(ValueError):
        lines.order_lines(r, i, s, AS_OF, -1)


def test_best_records_is_idempotent(tables):
    r, _, _ = tables
    once = dedup.best_records(dedup.trailing_window(r, AS_OF, DAYS))
    twice = dedup.best_records(once)
    assert sorted(once.collect()) == sorted(twice.collect())
