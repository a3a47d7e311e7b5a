"""The history of order records against a plain replay of the deliveries."""

import pytest

from oracle import normalized
from ordertrail.plans.history import order_history, record_versions, records_after
from ordertrail.schemas import ORDER_RECORDS, RECORD_COLUMNS
from test_nightly import _record, accepted_rows, rows_of


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_history_equals_a_replay(spark, request, tables, tmp_path):
    folder = request.getfixturevalue(tables)
    versions = {r["id"]: [(None, r)] for r in rows_of(folder, "order_records")}
    deliveries = sorted(accepted_rows(folder).items())
    states = {None: {i: v[0][1] for i, v in versions.items()}}
    for batch, (new, _) in deliveries:
        for r in new:
            if r["id"] not in versions or versions[r["id"]][-1][1] != r:
                versions.setdefault(r["id"], []).append((batch, r))
        states[batch] = {i: v[-1][1] for i, v in versions.items()}
    expected = [
        (i, n + 1, batch, some[n + 1][0] if n + 1 < len(some) else None, *(r[c] for c in RECORD_COLUMNS[1:]))
        for i, some in versions.items()
        for n, (batch, r) in enumerate(some)
    ]
    history = order_history(spark, folder, str(tmp_path))
    assert normalized(history.collect()) == normalized(expected)
    for batch in (None, deliveries[len(deliveries) // 2][0], deliveries[-1][0]):
        want = normalized(tuple(r[c] for c in RECORD_COLUMNS) for r in states[batch].values())
        assert normalized(records_after(history, batch).collect()) == want


def test_values_that_return_start_a_version(spark):
    names = ", ".join(["batch_id bigint", *(f"{f.name} {f.dataType.simpleString()}" for f in ORDER_RECORDS)])
    rows = [(3, *_record(1)), (1, *_record(1, status="shipped")), (2, *_record(1, status="shipped")), (2, *_record(5))]
    found = record_versions(spark.createDataFrame([_record(1)], ORDER_RECORDS), spark.createDataFrame(rows, names))
    assert sorted((r.id, r.version, r.from_batch or 0, r.to_batch or 0, r.status) for r in found.collect()) == [
        (1, 1, 0, 1, "paid"),
        (1, 2, 1, 3, "shipped"),
        (1, 3, 3, 0, "paid"),
        (5, 1, 2, 0, "paid"),
    ]
