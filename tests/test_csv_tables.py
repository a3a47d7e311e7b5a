"""Loading the order tables from CSV files, and the failures that stop a load."""

import pytest

from ordertrail.sources.csv_tables import LoadError, load_tables
from ordertrail.sources.tables import read_order_tables

# Made-up CSV files for the test; the orders header is in another column order.
SELLERS = "id,name\n1,Seller 001\n2,\"Orbel Home, \"\"Prime\"\"\"\n"
ORDERS = (
    "external_id,id,date,channel,seller_id,status,updated_at,delivered_at\n"
    "A,1,2024-03-10T10:00:00,site,1,delivered,2024-03-11T10:00:00,2024-03-15T10:00:00\n"
    "B,2,2024-03-12T10:00:00,ozon,7,paid,2024-03-20T10:00:00,\n"
)
ITEMS = "order_id,sku,qty,revenue,cost\n1,TB-1001,2,300.00,200.00\n9,SH-1,1,10.5,5\n"


def write_files(folder, sellers=SELLERS, orders=ORDERS, items=ITEMS):
    folder.mkdir(parents=True, exist_ok=True)
    (folder / "sellers.csv").write_text(sellers, encoding="utf-8")
    (folder / "orders.csv").write_text(orders, encoding="utf-8")
    (folder / "order_items.csv").write_text(items, encoding="utf-8")
    return str(folder)


def test_load_binds_by_name_and_reports_orphans(spark, tmp_path):
    src = write_files(tmp_path / "src")
    dst = str(tmp_path / "dst")
    report = {(r.table_name, r.rule, r.column_name): (r.violations, r.fails_load) for r in load_tables(spark, src, dst).collect()}
    assert report[("order_records", "orphan", "seller_id")] == (1, False)
    assert report[("order_items", "orphan", "order_id")] == (1, False)
    assert not any(fails for _, fails in report.values())
    t = read_order_tables(spark, dst)
    rows = {r.id: r for r in t.records.collect()}
    assert rows[1].external_id == "A" and rows[2].delivered_at is None
    assert {r.name for r in t.sellers.collect()} == {"Seller 001", 'Orbel Home, "Prime"'}
    assert sorted(str(r.revenue) for r in t.items.collect()) == ["10.50", "300.00"]


@pytest.mark.parametrize(
    "orders,items",
    [
        (ORDERS + "A,1,2024-03-10T10:00:00,site,1,paid,2024-03-11T10:00:00,\n", ITEMS),
        (ORDERS + "C,3,2024-03-10T10:00:00,site,1,paid\n", ITEMS),
        (ORDERS, ITEMS + "1,TB-1,abc,1.00,1.00\n"),
        (ORDERS + "D,4,,site,1,paid,2024-03-11T10:00:00,\n", ITEMS),
    ],
    ids=["repeated_id", "ragged_row", "bad_qty", "blank_date"],
)
def test_bad_input_fails_the_load(spark, tmp_path, orders, items):
    src = write_files(tmp_path / "bad", orders=orders, items=items)
    with pytest.raises(Exception) as err:
        load_tables(spark, src, str(tmp_path / "out"))
    assert isinstance(err.value, LoadError) or "Malformed" in str(err.value) or "FAILFAST" in str(err.value)
    assert not (tmp_path / "out").exists()
