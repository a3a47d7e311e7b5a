"""Streams fed in several files, in shuffled order and across a restart, end equal to batch."""

import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from ordertrail.plans import feed as feed_jobs
from ordertrail.sources.keyed import read_upserted, upsert_keyed
from ordertrail.streaming import feed_stream


def split_table(src_folder, dst_folder, name, parts, seed, keep=None):
    """Write a table as several files in shuffled row order; keep only some parts if asked."""
    table = pq.read_table(f"{src_folder}/{name}.parquet")
    order = list(range(table.num_rows))
    random.Random(seed).shuffle(order)
    table = table.take(order)
    os.makedirs(f"{dst_folder}/{name}.parquet", exist_ok=True)
    step = -(-table.num_rows // parts)
    for p in range(parts):
        if keep is not None and p not in keep:
            continue
        pq.write_table(table.slice(p * step, step), f"{dst_folder}/{name}.parquet/part-{p:03d}.parquet")


def copy_table(src_folder, dst_folder, name):
    pq.write_table(pq.read_table(f"{src_folder}/{name}.parquet"), f"{dst_folder}/{name}.parquet")


@pytest.fixture()
def stream_tables(small, tmp_path):
    folder = str(tmp_path / "tables")
    os.makedirs(folder)
    split_table(small, folder, "order_records", 4, 1)
    split_table(small, folder, "order_items", 3, 2)
    copy_table(small, folder, "sellers")
    return folder


def test_feed_stream_equals_batch_loader(spark, small, tmp_path):
    folder = str(tmp_path / "tables")
    os.makedirs(folder)
    split_table(small, folder, "feed_lines", 3, 9)
    store = feed_stream.stream_deliveries(spark, folder, str(tmp_path / "work"), max_files=1)
    streamed = sorted(feed_jobs.judgements(spark, store).collect())
    batch = sorted(feed_jobs.load_order_feed(spark, small, str(tmp_path / "batch")).collect())
    assert streamed == batch
    assert sorted(feed_jobs.loaded_items(spark, store).collect()) == sorted(
        feed_jobs.loaded_items(spark, str(tmp_path / "batch")).collect()
    )


def test_a_stopped_upsert_leaves_every_older_bucket(spark, tmp_path):
    def frame(*rows):
        return spark.createDataFrame(list(rows), "k bigint, v bigint")

    def upsert(rows, epoch, merge=lambda both: both.groupBy("k").agg(F.max("v").alias("v"))):
        upsert_keyed(spark, rows, str(tmp_path / "table"), "k", 4, merge, epoch)

    def current():
        return dict(map(tuple, read_upserted(spark, str(tmp_path / "table"), frame().schema).collect()))

    fail = F.udf(lambda v: 1 // 0, "bigint")
    assert current() == {}
    upsert(frame(*[(k, 1) for k in range(20)]), 0)
    with pytest.raises(Exception, match="ZeroDivisionError"):
        upsert(frame((3, 5)), 1, lambda both: both.withColumn("v", fail("v")))
    assert current() == {k: 1 for k in range(20)}
    upsert(frame((3, 5), (4, 0)), 1)
    upsert(frame((3, 5), (4, 0)), 1)
    assert current() == {k: 5 if k == 3 else 1 for k in range(20)}


def test_a_large_bucket_is_written_by_several_tasks(spark, tmp_path):
    rows = spark.range(0, 40_000, 1, 8).select(F.col("id").alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("v"))
    name = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(name)
    spark.conf.set(name, "200k")
    try:
        upsert_keyed(spark, rows, str(tmp_path / "table"), "k", 1, lambda both: both, 0)
    finally:
        spark.conf.set(name, before)
    assert len(list((tmp_path / "table/_epoch=0/_bucket=0").glob("*.parquet"))) > 4
    assert read_upserted(spark, str(tmp_path / "table"), rows.schema).distinct().count() == 40_000
