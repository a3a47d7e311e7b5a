"""The order tables after deliveries are merged, stated in plain Python."""

from __future__ import annotations

import datetime as dt
from functools import cache

import pyarrow.parquet as pq

from feed_rules import judge


def rows_of(folder, table):
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


@cache
def accepted_rows(folder):
    """Records and lines of accepted deliveries, by delivery."""
    lines = {tuple(r.values()) for t in ("feed_lines", "feed_redeliveries") for r in rows_of(folder, t)}
    _, parsed, verdicts = judge(lines)
    found = {b: ([], []) for b, verdict in verdicts.items() if verdict[0]}
    for (b, file, _), (row, _) in parsed.items():
        if b in found:
            found[b][file != "orders.csv"].append(row)
    return found


def current_tables(folder, last=None):
    """Records and their lines after all accepted deliveries, or after those up to ``last``."""
    records = {r["id"]: (None, r) for r in rows_of(folder, "order_records")}
    lines = {None: rows_of(folder, "order_items")}
    for batch, (new, items) in sorted(accepted_rows(folder).items()):
        if last is not None and batch > last:
            break
        records |= {r["id"]: (batch, r) for r in new}
        lines[batch] = items
    sources = {(batch, i) for i, (batch, _) in records.items()}
    items = [line for batch, some in lines.items() for line in some if (batch, line["order_id"]) in sources]
    return [r for _, r in records.values()], items


def best(records):
    """The best record of each key."""
    first = dt.datetime.min
    order = {r["id"]: (r["delivered_at"] is not None, r["delivered_at"] or first, r["updated_at"], -r["id"]) for r in records}
    found = {}
    for r in sorted(records, key=lambda r: order[r["id"]]):
        found[r["external_id"]] = r
    return found


def frame_of(spark, rows, schema):
    return spark.createDataFrame([tuple(r[c] for c in schema.names) for r in rows], schema)
