"""CSV files whose fields can hold line breaks, split into records by many tasks.

Whether a line break ends a record depends on all the quotes before it: it
does if their number is even. Spark reads the lines of each file block on its
own, so the quotes are counted per block first. The running count over the
blocks then tells how each one begins. Blocks without any field that spans
lines, nearly all of them as a rule, are used as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertrail.session import shared_dir
from ordertrail.sources.feed import cleaned_text, raw_fields, unquoted, well_formed

BLOCK = ["file", "start"]
PLACE = ["file", "start", "at"]


class MalformedCsv(ValueError):
    """A file that doesn't consist of CSV records with as many fields as its header."""


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of a CSV file, or of a folder whose files, by name, form one: ``place`` and ``text``.

    ``place`` orders the records. A quote that is never closed is an error.
    """
    shared_dir(spark)
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("at"),
        F.col("value").alias("line"),
        (F.regexp_count("value", F.lit('"')) % 2).alias("odd"),
    )
    counts = lines.groupBy(*BLOCK).agg(F.sum("odd").alias("odd_lines"))
    before = F.sum("odd_lines").over(Window.orderBy(*BLOCK).rowsBetween(Window.unboundedPreceding, -1))
    # One row per file block, used twice.
    blocks = counts.select(*BLOCK, "odd_lines", (F.coalesce(before, F.lit(0)) % 2).alias("inside")).checkpoint()
    if (blocks.agg(F.sum("odd_lines")).first()[0] or 0) % 2:
        raise MalformedCsv(f"{path}: a quoted field is not closed")
    # With one row per file block, this table is small however large the file is, so the lines stay where they were read.
    known = lines.join(F.broadcast(blocks), BLOCK)
    spanning = (F.col("inside") == 1) | (F.col("odd_lines") > 0)
    whole = known.where(~spanning).select(F.struct(*PLACE).alias("place"), F.col("line").alias("text"))

    in_block = Window.partitionBy(*BLOCK).orderBy("at")
    quotes = F.coalesce(F.sum("odd").over(in_block.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    begins = F.when((F.col("inside") + quotes) % 2 == 0, F.struct(*PLACE))
    mixed = known.where(spanning).withColumn("begins", begins)
    own = F.last("begins", ignorenulls=True).over(in_block.rowsBetween(Window.unboundedPreceding, 0))
    mixed = mixed.select(*BLOCK, "at", "line", own.alias("record")).checkpoint()
    # A record that goes on in further blocks began in the last block with a beginning.
    last = F.last("record", ignorenulls=True).over(Window.orderBy(*BLOCK).rowsBetween(Window.unboundedPreceding, -1))
    earlier = mixed.groupBy(*BLOCK).agg(F.max("record").alias("record")).select(*BLOCK, last.alias("open"))
    pieces = mixed.join(F.broadcast(earlier), BLOCK).select(F.coalesce("record", "open").alias("place"), F.struct(*PLACE).alias("piece"), "line")
    joined = pieces.groupBy("place").agg(F.sort_array(F.collect_list(F.struct("piece", "line")))["line"].alias("lines"))
    return whole.union(joined.select("place", F.array_join("lines", "\n")))


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """A CSV file with a header as text columns; line breaks, quotes and spaces in fields stay as they are.

    Empty records are left out. A record with more or fewer fields than the
    header is an error, which is raised before anything is returned.
    """
    records = csv_records(spark, path)
    head = records.agg(F.min(F.struct("place", "text")).alias("head")).select("head.*", F.col("head.text").alias("line"))
    head = head.select("place", unquoted(raw_fields(cleaned_text(F.col("line"), F.lit(1)))).alias("names")).first()
    if head["place"] is None:
        raise MalformedCsv(f"{path}: there is no header")
    first = F.struct(*[F.lit(v).alias(n) for n, v in head["place"].asDict().items()])
    text = cleaned_text(F.col("text"), F.lit(2))
    rows = records.where(F.col("place") != first).select(text.alias("text")).where("text != ''")
    rows = rows.withColumn("raw", raw_fields(F.col("text")))
    ragged = ~well_formed(F.col("text"), F.col("raw")) | (F.size("raw") != len(head["names"]))
    wrong = rows.where(ragged).count()
    if wrong:
        raise MalformedCsv(f"{path}: {wrong} records don't have the header's {len(head['names'])} fields")
    fields = rows.select(unquoted(F.col("raw")).alias("fields"))
    return fields.select(*[F.get("fields", F.lit(i)).alias(name) for i, name in enumerate(head["names"])])
