"""Deliveries whose first line is missing or damaged are rejected. All deliveries here are made up."""

from ordertrail.plans import feed
from ordertrail.sources.feed import ITEMS_FILE, ORDERS_FILE

ORDERS = "id,external_id,date,channel,seller_id,status,updated_at,delivered_at"
ITEMS = "order_id,sku,qty,revenue,cost"
ORDER = "1,ORD-1,2025-09-10T10:00:00,web,1,paid,2025-09-10T10:00:00,"
ITEM = "1,TAB-0001,1,10.00,5.00"


def test_damaged_first_lines(spark, tmp_path):
    deliveries = {
        1: [(1, ORDERS), (2, ORDER)],
        2: [(2, ORDER)],
        3: [(1, ""), (2, ORDER)],
        4: [(1, ORDERS + '"'), (2, ORDER)],
        5: [(1, ORDERS), (2, ORDER.replace("paid,2025-09-10T10:00:00,", "paid,2025-09-10T10:00:00,\r\r"))],
    }
    rows = [(b, ORDERS_FILE, n, line) for b, lines in deliveries.items() for n, line in lines]
    rows += [(b, ITEMS_FILE, n, line) for b in deliveries for n, line in ((1, ITEMS), (2, ITEM))]
    schema = "batch_id bigint, file_name string, line_no bigint, line string"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "feed_lines.parquet"))
    found = {(r["batch_id"], r["rule"]) for r in feed.feed_violations(spark, str(tmp_path)).collect()}
    assert found == {(2, "bad_header"), (3, "bad_header"), (4, "bad_header"), (5, "bad_value")}
