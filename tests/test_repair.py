"""Repairs of rejected deliveries against plain Python rules. All deliveries with faults are made up for these tests."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from feed_rules import LAYOUTS, convert, judge, split_line
from ordertrail.plans.feed import loaded_records
from ordertrail.plans.repair import repair_deliveries, repair_feed
from ordertrail.schemas import FEED_LINES
from ordertrail.sources.versions import current_version

ORDER_NAMES = "id,external_id,date,channel,seller_id,status,updated_at,delivered_at"
ITEMS = ["order_id,sku,qty,revenue,cost", "1,S,2,10.00,5.00"]
T = "2025-01-02T03:04:05"


def quoted(value):
    return '"' + value.replace('"', '""') + '"' if '"' in value or "," in value else value


def repaired(rows):
    """The repaired lines and the changed fields."""
    header, lines, changes = {}, [], []
    for batch, file, number, line in sorted(rows):
        text = line.removesuffix("\r")
        text = text.removeprefix("\ufeff") if number == 1 else text
        fields, layout = split_line(text), {c: kind for c, kind, _ in LAYOUTS[file]}
        if number == 1:
            header[batch, file] = fields if text and fields and all(fields.count(c) == 1 for c in layout) else None
        names = header.get((batch, file))
        if text and names and fields and len(fields) == len(names):
            found = {}
            for name, value in zip(names, fields, strict=True):
                if name not in layout:
                    continue
                kind, fixed = layout[name], value.strip(" ")
                fixed = fixed.replace(",", ".") if kind == "money" else fixed
                fixed = fixed.replace(" ", "T", 1) if kind == "ts" else fixed
                if number > 1 and value and convert(value, kind) is None and convert(fixed, kind) is not None:
                    changes.append((batch, file, number, name, value, fixed))
                    value = fixed
                found[name] = quoted(value)
            line = ",".join(found.values())
        lines.append((batch, file, number, line))
    return lines, changes


def expected(rows):
    verdicts = judge(rows)[2]
    rejected = [r for r in rows if not verdicts[r[0]][0]]
    lines, changes = repaired(rejected)
    after, count = judge(lines)[2], Counter(c[0] for c in changes)
    return sorted((b, verdicts[b][3], count[b], after[b][3], after[b][0]) for b in after), sorted(changes), lines


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_repairs_of_the_feed(spark, request, tables, tmp_path):
    folder = request.getfixturevalue(tables)
    rows = list({tuple(r.values()) for r in pq.read_table(f"{folder}/feed_lines.parquet").to_pylist()})
    outcome, changes, _ = expected(rows)
    assert sorted(map(tuple, repair_feed(spark, folder, str(tmp_path)).collect())) == outcome
    version = current_version(spark, str(tmp_path))
    assert sorted(map(tuple, spark.read.parquet(f"{version}/repairs").collect())) == changes


@pytest.fixture(scope="module")
def rows():
    good = f"1,K,{T},web,1,paid,{T},"
    deliveries = {
        1: ([ORDER_NAMES, f" 1 ,K,2025-01-02 03:04:05,web, 2,paid,{T},"], ["order_id,sku,qty,revenue,cost", '1,"a "" b", 2,"10,50",-3']),
        2: ([f"\ufeff{ORDER_NAMES},note\r", f"{good},hello\r", f"2,K,{T},web,x,paid,{T},,more\r", good + "\r"], ITEMS),
        3: ([ORDER_NAMES, f"1,K,{T},web,   ,paid,{T},"], [*ITEMS, "1,S,2.5,1.00,1.00", '1,S, ,"1,2,3",1,5']),
        4: ([ORDER_NAMES + ",id", good + ",1"], ITEMS),
        5: ([ORDER_NAMES, good, " " + good], ITEMS),
        6: ([ORDER_NAMES, good], ITEMS),
        7: ([ORDER_NAMES, f"1,K,2025-01-02  03:04:05,web,1,paid,2025-02-30 03:04:05,{T}"], ["sku,cost,other,order_id,qty,revenue", "S,1,,1,1,2"]),
    }
    return [(b, f, n + 1, line) for b, files in deliveries.items() for f, lines in zip(LAYOUTS, files, strict=True) for n, line in enumerate(lines)]


def test_each_fault_and_repairing_twice(spark, rows, tmp_path):
    outcome, _, lines = expected(rows)
    root = str(tmp_path)
    assert sorted(map(tuple, repair_deliveries(spark, spark.createDataFrame(rows, FEED_LINES), root).collect())) == outcome
    assert {b: accepted for b, *_, accepted in outcome} == {1: True, 2: False, 3: False, 4: False, 5: False, 7: False}
    version = current_version(spark, root)
    loaded = loaded_records(spark, f"{version}/repaired").select("batch_id", "id", "seller_id").collect()
    assert sorted(map(tuple, loaded)) == [(1, 1, 2)]
    original = {r[:3]: r[3] for r in rows}
    held = spark.read.parquet(f"{version}/quarantine").collect()
    assert held
    assert all(original[r.batch_id, r.file_name, r.line_no] == r.line for r in held)

    again = repair_deliveries(spark, spark.createDataFrame(lines, FEED_LINES), root).collect()
    assert all(r.repaired_fields == 0 and r.violations == r.remaining for r in again)
