"""Loading the order tables through CSV files. Names and rows are made up for these tests."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from oracle import normalized
from ordertrail.plans.audit import constraint_violations
from ordertrail.plans.load import load_csv_tables, load_order_tables
from ordertrail.schemas import ORDER_ITEMS, ORDER_RECORDS, SELLERS
from ordertrail.sources.csv_records import MalformedCsv, csv_records, read_csv_records
from ordertrail.sources.sinks import write_csv_text
from ordertrail.sources.tables import read_table
from ordertrail.sources.versions import current_version

NAMES = ["plain", 'a "quoted", name', "two\nlines", '"\n\n,"', " spaces ", "back\\slash\\", "é ж", "\r\n", "ends in\r", '"', None, "\t"]


def test_every_value_comes_back(spark, tmp_path):
    # Blocks of a few bytes: most records begin in one block and end in another.
    rows = [(i, name) for i, name in enumerate(NAMES * 5)] + [(99, "long\n" * 200 + '"')]
    write_csv_text(spark.createDataFrame(rows, SELLERS).coalesce(1), str(tmp_path / "sellers.csv"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "37b")
    spark.conf.set("spark.sql.files.openCostInBytes", "1b")
    try:
        found = read_csv_records(spark, str(tmp_path / "sellers.csv")).collect()
        assert csv_records(spark, str(tmp_path / "sellers.csv")).count() == len(rows) + 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert sorted((int(r["id"]), r["name"]) for r in found) == [(i, n or "") for i, n in sorted(rows, key=lambda r: r[0])]


def test_lines_of_a_file_are_not_shuffled(spark, tmp_path):
    write_csv_text(spark.createDataFrame([(i, "name") for i in range(50)], SELLERS), str(tmp_path / "sellers.csv"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # As if the tables were large.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = read_csv_records(spark, str(tmp_path / "sellers.csv"))
        assert rows.count() == 50
        assert "SortMergeJoin" not in rows._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_loaded_tables_equal_the_given_ones(spark, odd, tmp_path):
    root = str(tmp_path)
    report = load_order_tables(spark, odd, root).collect()
    given = {t: read_table(spark, odd, t) for t in ("sellers", "order_records", "order_items")}
    rows = {(r.table_name, r.rule, r.column_name): r.violations for r in report}
    assert {r.table_name: r.row_count for r in report} == {t: df.count() for t, df in given.items()}
    empty = {t: df.where(" OR ".join(f"{c} = ''" for c, kind in df.dtypes if kind == "string")).count() for t, df in given.items()}
    if not any(empty.values()):
        assert rows == {(r.table_name, r.rule, r.column_name): r.violations for r in constraint_violations(spark, odd).collect()}
    failed = any(r.fails_load for r in report)
    assert (current_version(spark, root) is None) == failed
    if not failed:
        for table, df in given.items():
            assert normalized(read_table(spark, current_version(spark, root), table).collect()) == normalized(df.collect())


def _write(spark, folder, records):
    day = dt.datetime(2025, 1, 2, 3, 4, 5)
    write_csv_text(spark.createDataFrame([(1, "one")], SELLERS), f"{folder}/sellers.csv")
    rows = [(i, "K", day, "web", 1, "paid", day, None) for i in records]
    # Columns in another order.
    write_csv_text(spark.createDataFrame(rows, ORDER_RECORDS).select(*reversed(ORDER_RECORDS.names)), f"{folder}/orders.csv")
    items = [(1, "S", 1, Decimal("1.00"), Decimal("0.50"))]
    write_csv_text(spark.createDataFrame(items, ORDER_ITEMS), f"{folder}/order_items.csv")


def test_violations_keep_all_current_tables(spark, tmp_path):
    root = str(tmp_path / "tables")
    _write(spark, tmp_path / "good", [1, 2])
    assert not any(r.fails_load for r in load_csv_tables(spark, str(tmp_path / "good"), root).collect())
    version = current_version(spark, root)
    _write(spark, tmp_path / "bad", [1, 2, 2])
    report = load_csv_tables(spark, str(tmp_path / "bad"), root)
    assert report.where("fails_load").select("table_name", "rule", "column_name", "violations", "row_count").collect() == [
        ("order_records", "duplicate_key", "id", 2, 3)
    ]
    assert current_version(spark, root) == version
    _write(spark, tmp_path / "next", [1, 2, 3])
    load_csv_tables(spark, str(tmp_path / "next"), root)
    assert read_table(spark, current_version(spark, root), "order_records").agg(F.max("id")).first()[0] == 3


@pytest.mark.parametrize("text", ["id,name\n1,a,b\n", 'id,name\n1,"a\n', 'id,name\n1,a"b"\n', ""])
def test_malformed_files_are_errors(spark, tmp_path, text):
    (tmp_path / "file.csv").write_text(text)
    with pytest.raises(MalformedCsv):
        read_csv_records(spark, str(tmp_path / "file.csv"))
