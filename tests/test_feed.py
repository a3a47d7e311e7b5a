"""Delivery parsing and validation against a plain-Python statement of the rules."""

import datetime as dt
from collections import Counter
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from feed_rules import judge
from ordertrail.plans import feed as feed_jobs
from ordertrail.schemas import FEED_LINES
from ordertrail.sources import feed as csvfeed

# Made-up deliveries for the test: every kind of damage the rules name.
HEADER_O = "id,external_id,date,channel,seller_id,status,updated_at,delivered_at"
HEADER_I = "order_id,sku,qty,revenue,cost"
MADE_UP = [
    (1, "orders.csv", 1, "\ufeff" + HEADER_O),
    (1, "orders.csv", 2, '10,ORD-1,2025-10-01T10:00:00,web,1,delivered,2025-10-02T10:00:00,2025-10-05T10:00:00'),
    (1, "orders.csv", 3, '11,"ORD-2, ""x""",2025-10-01T10:00:00,web,,paid,2025-10-02T10:00:00,\r'),
    (1, "orders.csv", 4, ""),
    (1, "order_items.csv", 1, "cost,revenue,qty,sku,order_id"),
    (1, "order_items.csv", 2, "100.00,150.5,2,TAB-0001,10"),
    (1, "order_items.csv", 3, '1.00,2.00,1," SKU-9 ",11'),
    (2, "orders.csv", 1, HEADER_O),
    (2, "orders.csv", 2, "20,ORD-3,2025-02-30T10:00:00,web,1,paid,2025-10-02T10:00:00,"),
    (2, "orders.csv", 3, "20,ORD-4,2025-10-01 10:00:00,web,1,paid,2025-10-02T10:00:00,"),
    (2, "orders.csv", 4, '21,"ORD-5,2025-10-01T10:00:00,web,1,paid,2025-10-02T10:00:00,'),
    (2, "orders.csv", 5, "22,,2025-10-01T10:00:00,web,1,paid,2025-10-02T10:00:00"),
    (2, "order_items.csv", 1, HEADER_I),
    (2, "order_items.csv", 2, "20,TAB-1,abc,12,50,1.00"),
    (2, "order_items.csv", 3, '20,TAB-1, 3,"12,50",1.00'),
    (2, "order_items.csv", 4, "99,TAB-2,2.5,1.999,1.00"),
    (2, "order_items.csv", 5, ",TAB-3,1,1.00,1.00"),
    (3, "orders.csv", 1, HEADER_O + ",comment"),
    (3, "orders.csv", 2, "30,ORD-6,2025-10-01T10:00:00,web,1,paid,2025-10-02T10:00:00,,hello"),
    (3, "order_items.csv", 1, HEADER_I),
    (3, "order_items.csv", 2, "30,TAB-1,1,1.00,1.00"),
]


def made_up(spark):
    return spark.createDataFrame(MADE_UP, FEED_LINES)


def spark_violations(feed):
    return Counter({(r.batch_id, r.file_name, r.rule): r.violations for r in csvfeed.violations(feed).collect()})


def spark_verdicts(feed):
    return {r.batch_id: (r.accepted, r.order_rows, r.item_rows, r.violations) for r in csvfeed.judgement(feed).collect()}


def test_made_up_deliveries(spark):
    feed = made_up(spark)
    viol, parsed, verdicts = judge(MADE_UP)
    assert spark_violations(feed) == viol
    assert spark_verdicts(feed) == verdicts
    assert verdicts[1] == (True, 2, 2, 0)
    assert not verdicts[2][0] and not verdicts[3][0]
    orders = {(r.batch_id, r.line_no): r for r in csvfeed.parsed(feed, csvfeed.ORDERS_FILE).collect()}
    assert orders[(1, 3)].external_id == 'ORD-2, "x"'
    assert orders[(1, 3)].seller_id is None and orders[(1, 3)].delivered_at is None
    assert orders[(1, 2)].delivered_at == dt.datetime(2025, 10, 5, 10)
    assert orders[(2, 4)].id is None and not orders[(2, 4)].valid
    items = {(r.batch_id, r.line_no): r for r in csvfeed.parsed(feed, csvfeed.ITEMS_FILE).collect()}
    assert items[(1, 2)].revenue == Decimal("150.50") and items[(1, 2)].order_id == 10
    assert items[(1, 3)].sku == " SKU-9 "
    assert items[(2, 3)].qty is None and items[(2, 3)].revenue is None
    orphans = {(r.batch_id, r.line_no) for r in csvfeed.orphan_items(feed).collect()}
    assert (1, 2) not in orphans and (1, 3) not in orphans


def _rows(folder):
    t = pq.read_table(f"{folder}/feed_lines.parquet").to_pylist()
    return [(r["batch_id"], r["file_name"], r["line_no"], r["line"]) for r in t]


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_feed_matches_reference(spark, request, tables):
    folder = request.getfixturevalue(tables)
    rows = _rows(folder)
    viol, parsed, verdicts = judge(rows)
    feed = feed_jobs.feed_lines(spark, folder)
    assert spark_violations(feed) == viol
    assert spark_verdicts(feed) == verdicts
    for file_name in (csvfeed.ORDERS_FILE, csvfeed.ITEMS_FILE):
        names = [c for c, _, _ in csvfeed.LAYOUTS[file_name]]
        got = {(r.batch_id, r.line_no): (tuple(r[c] for c in names), r.valid) for r in csvfeed.parsed(feed, file_name).collect()}
        want = {
            (b, n): (tuple(row[c] for c in names), ok) for (b, f, n), (row, ok) in parsed.items() if f == file_name
        }
        assert got == want


def test_quarantine_counts_equal_violations(spark, small):
    feed = feed_jobs.feed_lines(spark, small)
    q = Counter((r.batch_id, r.file_name, r.rule) for r in csvfeed.quarantine(feed).collect())
    assert q == spark_violations(feed)


def test_load_replaces_and_merges_idempotently(spark, small, tmp_path):
    store = str(tmp_path / "deliveries")
    first = sorted(feed_jobs.load_order_feed(spark, small, store).collect())
    second = sorted(feed_jobs.load_order_feed(spark, small, store).collect())
    assert first == second
    accepted = {r.batch_id for r in first if r.accepted}
    loaded = feed_jobs.loaded_items(spark, store)
    assert {r.batch_id for r in loaded.select("batch_id").distinct().collect()} <= accepted
    per_batch = {r.batch_id: r.item_rows for r in first if r.accepted}
    counted = Counter(r.batch_id for r in loaded.collect())
    assert dict(counted) == {b: n for b, n in per_batch.items() if n}
    rejected = feed_jobs.rejected_lines(spark, store)
    held = {(r.batch_id, r.file_name, r.line_no) for r in rejected.where("size(rules) > 0").collect()}
    failing = {
        (r.batch_id, r.file_name, r.line_no)
        for r in csvfeed.quarantine(feed_jobs.feed_lines(spark, small)).collect()
        if r.batch_id not in accepted
    }
    assert held == failing
    all_rejected = rejected.count()
    raw = feed_jobs.feed_lines(spark, small)
    assert all_rejected == raw.where(~raw.batch_id.isin(list(accepted) or [-1])).count()
