"""Changes of the export and of scheduled reports, against exports and reports built anew."""

import datetime as dt
from collections import Counter

import pytest

from merged_tables import accepted_rows, best, current_tables, rows_of
from oracle import normalized
from ordertrail.functions.exprs import UNKNOWN_SELLER
from ordertrail.operators.changes import best_record_changes, line_changes
from ordertrail.plans import changes
from ordertrail.schemas import ITEM_COLUMNS, LINE_COLUMNS, ORDER_ITEMS, ORDER_RECORDS, SELLERS
from ordertrail.sources.versions import current_version

CUTOFF = dt.datetime(2025, 9, 2)


def export(records, items, sellers):
    """All lines of the export with their numbers of copies."""
    chosen = {r["id"]: r for r in best([r for r in records if r["date"] >= CUTOFF]).values()}
    found = Counter()
    for line in items:
        if r := chosen.get(line["order_id"]):
            row = {**r, **line, "seller": sellers.get(r["seller_id"], UNKNOWN_SELLER), "margin": line["revenue"] - line["cost"]}
            found[tuple(row[c] for c in LINE_COLUMNS)] += 1
    return found


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_export_changes_equal_the_difference_of_exports(spark, request, tables, tmp_path):
    folder = request.getfixturevalue(tables)
    sellers = {r["id"]: r["name"] for r in rows_of(folder, "sellers")}
    before = export(rows_of(folder, "order_records"), rows_of(folder, "order_items"), sellers)
    expected = []
    for batch in sorted(accepted_rows(folder)):
        after = export(*current_tables(folder, batch), sellers)
        expected += [(batch, *line, after[line] - before[line]) for line in after | before if after[line] != before[line]]
        before = after
    found = changes.export_changes(spark, folder, str(tmp_path))
    assert found.columns == ["batch_id", *LINE_COLUMNS, "change_count"]
    assert normalized(found.collect()) == normalized(expected) != Counter()
    version = current_version(spark, str(tmp_path))
    assert normalized(changes.export_changes(spark, folder, str(tmp_path)).collect()) == normalized(expected)
    assert current_version(spark, str(tmp_path)) != version


def test_lines_follow_the_best_record_of_a_key(spark):
    day = dt.datetime(2025, 10, 1)

    def record(i, key="K", hours=0, date=day):
        return (i, key, date, "web", None, "paid", day + dt.timedelta(hours=hours), None)

    names = ", ".join(["batch_id bigint", *(f"{f.name} {f.dataType.simpleString()}" for f in ORDER_RECORDS)])
    records = spark.createDataFrame([record(1, hours=5), record(2, hours=4), record(3, "L")], ORDER_RECORDS)
    delivered = [
        (1, *record(1, hours=1)),  # The second record is now the best.
        (2, *record(2, hours=4)),  # Sent again unchanged, with other lines.
        (3, *record(2, date=dt.datetime(2020, 1, 1))),  # Leaves the reporting period.
        (4, *record(1, "L", hours=9)),  # Moves to another key, which leaves its own without a record.
    ]
    sold = [(None, 1, "a"), (None, 2, "b"), (None, 2, "b"), (None, 3, "c"), (1, 1, "d"), (2, 2, "b"), (2, 2, "e"), (4, 1, "d")]
    fields = ", ".join(["batch_id bigint", *(f"{f.name} {f.dataType.simpleString()}" for f in ORDER_ITEMS)])
    items = spark.createDataFrame([(b, o, s, 1, None, None) for b, o, s in sold], fields)
    moved = best_record_changes(records, spark.createDataFrame(delivered, names), "2025-12-01", 90)
    found = line_changes(moved, items.select("batch_id", *ITEM_COLUMNS), spark.createDataFrame([], SELLERS))
    assert sorted((r.batch_id, r.external_id, r.order_id, r.sku, r.change_count) for r in found.collect()) == [
        (1, "K", 1, "a", -1), (1, "K", 2, "b", 2),
        (2, "K", 2, "b", -1), (2, "K", 2, "e", 1),
        (3, "K", 1, "d", 1), (3, "K", 2, "b", -1), (3, "K", 2, "e", -1),
        (4, "K", 1, "d", -1), (4, "L", 1, "d", 1), (4, "L", 3, "c", -1),
    ]
