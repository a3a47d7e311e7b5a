"""The written report: six tables from one export, also when the export is empty."""

import csv
import datetime as dt
import os

import pytest
from ordertrail.plans import csv_text, export, report


def test_empty_report_writes_every_table(spark, small, tmp_path):
    out = str(tmp_path / "empty")
    paths = report.run_report(spark, small, out, days=0, as_of=dt.date(2031, 1, 1))
    assert spark.read.parquet(paths["order_lines"]).count() == 0
    assert spark.read.parquet(paths["summary"]).count() == 0
    assert [r.order_count for r in spark.read.parquet(paths["funnel"]).orderBy("step").collect()] == [0] * 5
    assert [r.violations for r in spark.read.parquet(paths["check_counts"]).collect()] == [0] * 4


def test_csv_report_has_header_first(spark, small, tmp_path):
    out = str(tmp_path / "csv")
    paths = report.run_report(spark, small, out, days=90, as_of="2025-12-01", fmt="csv")
    parts = sorted(f for f in os.listdir(paths["summary"]) if f.startswith("part-"))
    with open(os.path.join(paths["summary"], parts[0]), encoding="utf-8") as fh:
        assert fh.readline().rstrip("\n") == "channel,seller,revenue,cost,margin,items_count,unique_orders"


def test_negative_days_rejected(spark, small, tmp_path):
    with pytest.raises(ValueError):
        report.run_report(spark, small, str(tmp_path / "x"), days=-1, as_of="2025-12-01")


def test_export_csv_file_is_ordered(spark, small, tmp_path):
    out = str(tmp_path / "export.csv")
    rows = csv_text.export_order_lines_csv(spark, small, out)
    expected = [r.line for r in rows.orderBy("line_no").collect()]
    parts = sorted(f for f in os.listdir(out) if f.startswith("part-"))
    written = []
    for p in parts:
        with open(os.path.join(out, p), encoding="utf-8") as fh:
            written.extend(line.rstrip("\n") for line in fh)
    assert written == expected
    assert written[0].startswith("order_id,date,channel")


def test_written_export_is_sorted(spark, small, tmp_path):
    found = export.order_lines_export(spark, small, out=str(tmp_path / "lines"), fmt="csv")
    files = sorted((tmp_path / "lines").glob("part-*"))
    header, *rows = csv.reader(line for file in files for line in file.read_text(encoding="utf-8").splitlines())
    assert header == found.columns
    keys = [(-dt.datetime.fromisoformat(r["date"]).timestamp(), r["external_id"], r["sku"]) for r in (dict(zip(header, row)) for row in rows)]
    assert keys == sorted(keys)
    assert len(keys) == found.count() > 0
