"""Merging accepted deliveries and the end-to-end report, against the plain-Python rules."""

import duckdb
import pytest
import pandas as pd
import pyarrow.parquet as pq

from feed_rules import judge
from oracle import normalized
from ordertrail.plans import feed as feed_jobs

RECORD_COLUMNS = ["id", "external_id", "date", "channel", "seller_id", "status", "updated_at", "delivered_at"]
ITEM_COLUMNS = ["order_id", "sku", "qty", "revenue", "cost"]


def expected_loads(folder):
    rows = [
        (r["batch_id"], r["file_name"], r["line_no"], r["line"])
        for r in pq.read_table(f"{folder}/feed_lines.parquet").to_pylist()
    ]
    _, parsed, verdicts = judge(rows)
    accepted = {b for b, v in verdicts.items() if v[0]}
    records = {}
    items = []
    for (b, f, n), (row, _) in sorted(parsed.items()):
        if b not in accepted:
            continue
        if f == "orders.csv":
            if row["id"] not in records or records[row["id"]][0] < b:
                records[row["id"]] = (b, row)
        else:
            items.append((b, row))
    return records, items


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_merge_feed_records(spark, request, tables, tmp_path):
    small = request.getfixturevalue(tables)
    records, _ = expected_loads(small)
    base = {r["id"]: r for r in pq.read_table(f"{small}/order_records.parquet").to_pylist()}
    for rid, (_, row) in records.items():
        base[rid] = row
    want = normalized(tuple(r[c] for c in RECORD_COLUMNS) for r in base.values())
    got = normalized(feed_jobs.merge_feed_records(spark, small, str(tmp_path / "m")).collect())
    assert got == want


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_merge_feed_items(spark, request, tables, tmp_path):
    small = request.getfixturevalue(tables)
    _, items = expected_loads(small)
    base = [(None, *[r[c] for c in ITEM_COLUMNS]) for r in pq.read_table(f"{small}/order_items.parquet").to_pylist()]
    want = normalized(base + [(b, *[row[c] for c in ITEM_COLUMNS]) for b, row in items])
    got = normalized(feed_jobs.merge_feed_items(spark, small, str(tmp_path / "m")).collect())
    assert got == want


def test_merging_again_changes_nothing(spark, small, tmp_path):
    from ordertrail.sources.tables import read_table

    store = str(tmp_path / "deliveries")
    feed_jobs.load_deliveries(spark, feed_jobs.feed_lines(spark, small), store)
    loaded = feed_jobs.loaded_records(spark, store)
    once = feed_jobs.merge_records(read_table(spark, small, "order_records"), loaded)
    twice = feed_jobs.merge_records(once, loaded)
    assert normalized(once.collect()) == normalized(twice.collect())


def test_rejected_reload_takes_its_lines_away(spark, tmp_path):
    # Deliveries made up for the test; the second version of delivery 7 has a line with a field too few.
    heads = {"orders.csv": ",".join(RECORD_COLUMNS), "order_items.csv": ",".join(ITEM_COLUMNS)}
    order = "1,K1,2025-11-01T00:00:00,web,1,paid,2025-11-01T00:00:00,"

    def folder(name, item):
        path = tmp_path / name
        texts = [("orders.csv", [heads["orders.csv"], order]), ("order_items.csv", [heads["order_items.csv"], item])]
        rows = [(7, f, n, line) for f, lines in texts for n, line in enumerate(lines, 1)]
        feed = spark.createDataFrame(rows, "batch_id bigint, file_name string, line_no bigint, line string")
        feed.write.parquet(str(path / "feed_lines.parquet"))
        items = spark.sql("SELECT 5L order_id, 'A' sku, 1L qty, 2.00BD revenue, 1.00BD cost")
        items.write.parquet(str(path / "order_items.parquet"))
        return str(path)

    out = str(tmp_path / "merged")
    for name, item, batches in [("good", "1,B,1,3.00,2.00", {None, 7}), ("bad", "1,B,1,3.00", {None})]:
        merged = feed_jobs.merge_feed_items(spark, folder(name, item), out).collect()
        assert {r["batch_id"] for r in merged} == batches and len(merged) == len(batches)
