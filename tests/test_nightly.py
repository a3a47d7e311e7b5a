"""Merging deliveries into the stored tables, against plain Python rules."""

import datetime as dt

import pytest

from merged_tables import accepted_rows, best, current_tables, frame_of, rows_of
from oracle import normalized
from ordertrail.operators.aggregates import sales_summary
from ordertrail.operators.lines import order_lines
from ordertrail.plans import nightly
from ordertrail.schemas import ITEM_COLUMNS, ORDER_ITEMS, ORDER_RECORDS, RECORD_COLUMNS
from ordertrail.sources.tables import read_table
from ordertrail.sources.versions import current_version

DAY = dt.datetime(2025, 10, 1)


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_refresh_equals_plain_merge_and_can_be_repeated(spark, request, tables, tmp_path, monkeypatch):
    folder, root = request.getfixturevalue(tables), str(tmp_path)
    records, items = current_tables(folder)
    frames = [frame_of(spark, rows, schema) for rows, schema in ((records, ORDER_RECORDS), (items, ORDER_ITEMS))]
    expected = sales_summary(order_lines(*frames, read_table(spark, folder, "sellers"), "2025-12-01", 90)).collect()
    found = nightly.refresh_sales_report(spark, folder, root)
    assert normalized(found.collect()) == normalized(expected)
    version = current_version(spark, root)

    def stopped(*args):
        raise KeyboardInterrupt

    # A run that stops after its tables are written, but before they are current.
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(nightly, "build_report", stopped)
        nightly.refresh_sales_report(spark, folder, root)
    assert current_version(spark, root) == version
    assert normalized(nightly.refresh_sales_report(spark, folder, root).collect()) == normalized(expected)
    assert current_version(spark, root) != version
    stored = spark.read.parquet(f"{current_version(spark, root)}/order_records").select(*RECORD_COLUMNS)
    assert normalized(stored.collect()) == normalized(tuple(r[c] for c in RECORD_COLUMNS) for r in records)


def _record(i, key="K", hours=0, status="paid"):
    return (i, key, DAY, "web", 1, status, DAY + dt.timedelta(hours=hours), None)


def test_deliveries_can_be_merged_in_any_order(spark):
    def frame(rows, schema):
        names = ", ".join(["batch_id bigint", *(f"{f.name} {f.dataType.simpleString()}" for f in schema)])
        return spark.createDataFrame(rows, names)

    def line(batch, order, sku):
        return (batch, order, sku, 1, None, None)

    stored = frame([(None, *_record(i)) for i in (1, 2, 3)], ORDER_RECORDS), frame([line(None, i, "old") for i in (1, 2, 3)], ORDER_ITEMS)
    nights = {
        7: ([(7, *_record(1)), (7, *_record(2))], [line(7, 1, "a"), line(7, 1, "a"), line(7, 9, "of no record")]),
        8: ([(8, *_record(1, status="shipped"))], [line(8, 1, "b")]),
    }
    results = []
    for order in ([7, 8], [8, 7], [7, 8, 7, 8]):
        tables = stored
        for night in order:
            records, items = nights[night]
            tables = nightly.merge_deliveries(tables, (frame(records, ORDER_RECORDS), frame(items, ORDER_ITEMS)))
        results.append([normalized(t.select("batch_id", *c).collect()) for t, c in zip(tables, (RECORD_COLUMNS, ITEM_COLUMNS), strict=True)])
    assert results[0] == results[1] == results[2]
    assert sorted((b, o, s) for b, o, s, *_ in results[0][1].elements() if b) == [(8, 1, "b")]
    assert sorted(o for b, o, *_ in results[0][1].elements() if not b) == [3]


def overlaps(stored, deliveries):
    by_id, before = {r["id"]: r for r in stored}, best(stored)
    for batch, new in deliveries.items():
        known = [r for r in new if r["id"] in by_id]
        after = best({**by_id, **{r["id"]: r for r in new}}.values())
        keys = {r["external_id"] for r in new}
        older = sum(r["updated_at"] < by_id[r["id"]]["updated_at"] for r in known)
        yield batch, len(new), len(known), older, len(keys), sum(before.get(k) != after[k] for k in keys)


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_delivery_overlap_equals_plain_merges(spark, request, tables, tmp_path):
    folder = request.getfixturevalue(tables)
    expected = overlaps(rows_of(folder, "order_records"), {b: new for b, (new, _) in accepted_rows(folder).items()})
    found = nightly.feed_delivery_overlap(spark, folder, str(tmp_path / "store")).collect()
    assert sorted(map(tuple, found)) == sorted(expected)


def test_replacing_the_best_records_of_a_key_reveals_the_next(spark):
    stored = [_record(i, hours=-i) for i in range(1, 8)] + [_record(20, "other")]
    new = {
        1: [_record(1, hours=-1), _record(2, hours=-2)],
        2: [_record(1, hours=-90), _record(2, hours=-91), _record(4, hours=-92)],
        3: [_record(1, "moved"), _record(5, hours=-5)],
        4: [_record(2, hours=-2, status="shipped")],
        5: [_record(i, hours=-100 - i) for i in range(1, 8)],
    }
    rows = [(batch, *r) for batch, some in new.items() for r in some]
    names = ", ".join(["batch_id bigint", *(f"{f.name} {f.dataType.simpleString()}" for f in ORDER_RECORDS)])
    found = nightly.delivery_overlap(spark.createDataFrame(stored, ORDER_RECORDS), spark.createDataFrame(rows, names)).collect()
    as_dicts = [dict(zip(RECORD_COLUMNS, r, strict=True)) for r in stored]
    expected = overlaps(as_dicts, {b: [dict(zip(RECORD_COLUMNS, r, strict=True)) for r in some] for b, some in new.items()})
    assert sorted(map(tuple, found)) == sorted(expected)
    assert {r["batch_id"]: r["changed_keys"] for r in found} == {1: 0, 2: 1, 3: 2, 4: 0, 5: 1}
