"""Repeated lines: runs of lines that an earlier document, or the same one, already has."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertrail.llm.corpus import NO_ID, SPACES, let, read_documents, stored

#: A line break before a line with a word; so blank lines stay with the line before them.
BREAK = "\\n(?=[^\\n]*\\S)"

#: Repeated runs go from this many lines on, shorter ones if they hold this many words.
MIN_LINES = 3
MIN_WORDS = 50


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), BREAK)


def _identified(docs: DataFrame) -> DataFrame:
    """Rows packed in ``document``, with what orders them (``id``) and tells them apart (``id``, ``print``)."""
    return docs.select(
        F.struct(*[F.col(c) for c in docs.columns]).alias("document"),
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("id"),
        F.xxhash64("text").alias("print"),
    )


def _measured(line: Column) -> Column:
    """The ``hash`` of a line without white space at its ends, and its number of ``words``."""

    def of(trimmed: Column) -> Column:
        words = F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, SPACES)))
        return F.struct(F.xxhash64(trimmed).alias("hash"), words.alias("words"))

    return let(F.btrim(line, F.lit(" \t\n\x0b\f\r")), of)


def _windows(lines: Column, min_lines: int, min_words: int) -> Column:
    """Windows of ``min_lines`` lines, and of fewer lines with ``min_words`` words.

    Each has ``at`` (the first line), ``size`` (in lines), ``fingerprint`` (the
    smallest line hash) and ``digest``. A window is left out if both windows
    of one line less in it have enough words: they repeat wherever it does.
    """

    def of(measured: Column) -> Column:
        def enough(i: Column, size: int) -> Column:
            return sum((F.get(measured, i + k)["words"] for k in range(size)), F.lit(0)) >= min_words

        def windows(size: int) -> Column:
            def wanted(i: Column) -> Column:
                fits = i <= F.size(measured) - size
                long = fits if size == min_lines else fits & enough(i, size)
                return long & ~(enough(i, size - 1) & enough(i + 1, size - 1)) if size > 1 else long

            def window(i: Column) -> Column:
                parts = [F.get(measured, i + k)["hash"] for k in range(size)]
                return F.struct(
                    i.alias("at"),
                    F.lit(size).alias("size"),
                    (F.least(*parts) if size > 1 else parts[0]).alias("fingerprint"),
                    F.xxhash64(*parts).alias("digest"),
                )

            return F.transform(F.filter(F.sequence(F.lit(0), F.size(measured)), wanted), window)

        return F.concat(*[windows(size) for size in range(1, min_lines + 1)])

    return let(F.transform(lines, _measured), of)


def repeated_windows(docs: DataFrame, min_lines: int = MIN_LINES, min_words: int = MIN_WORDS) -> DataFrame:
    """Windows of lines that repeat an earlier one: ``id``, ``print``, ``at`` and ``size``.

    The smallest line hash of a window is its fingerprint. Equal windows have
    equal fingerprints, so that windows whose fingerprint is found once can
    go before any window is compared. The others are compared by digest; a
    longer run that repeats is found as the windows that it consists of.
    """
    rows = (
        _identified(docs)
        .select("id", "print", F.inline(_windows(_lines(F.col("document.text")), min_lines, min_words)))
        .withColumn("place", F.struct("id", "print", "at"))
    )
    rows = stored(rows, "line-windows")
    ends = [F.min("place").alias("first"), F.max("place").alias("last")]
    fingerprints = rows.groupBy("fingerprint").agg(*ends).where("first < last").select("fingerprint")
    near = rows.join(stored(fingerprints, "line-fingerprints"), "fingerprint", "left_semi")
    firsts = near.groupBy("digest").agg(*ends).where("first < last").select("digest", "first")
    same = (F.col("id") == F.col("first.id")) & (F.col("print") == F.col("first.print"))
    later = F.when(same, F.col("at") >= F.col("first.at") + F.col("size")).otherwise(F.col("id") > F.col("first.id"))
    return rows.join(stored(firsts, "line-firsts"), "digest").where(later).select("id", "print", "at", "size")


def _kept(lines: Column, gone: Column) -> Column:
    """The lines that are not at the places ``gone`` (in order)."""

    def between(ends: Column) -> Column:
        def after(end: Column, k: Column) -> Column:
            return F.slice(lines, end + 2, F.coalesce(F.get(ends, k + 1), F.size(lines)) - end - 1)

        return F.flatten(F.transform(ends, after))

    return let(F.concat(F.array(F.lit(-1)), gone), between)


def without_repeated_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, min_words: int = MIN_WORDS, counts: bool = True
) -> DataFrame:
    """The documents without the runs of lines that were there before.

    A line goes if it lies in ``min_lines`` consecutive lines, or in fewer with
    ``min_words`` words together, that are equal, up to white space at their
    ends, to lines of a document with a smaller ``doc_id``, or to earlier lines
    of the same document that they do not overlap. Runs are judged on the
    input, not on what is left. Blank lines belong to the line before them.

    Returns the input's columns and rows, with the shortened text, plus
    ``n_lines`` and ``n_removed`` if ``counts`` are wanted. A missing text stays missing; a missing
    ``doc_id`` counts as the smallest one.
    """
    found = repeated_windows(docs, min_lines, min_words).distinct()
    places = F.flatten(F.collect_list(F.sequence("at", F.col("at") + F.col("size") - 1)))
    gone = found.groupBy("id", "print").agg(F.sort_array(F.array_distinct(places)).alias("gone"))
    joined = _identified(docs).join(gone, ["id", "print"], "left")

    def outcome(lines: Column) -> Column:
        kept = F.when(F.col("gone").isNull(), lines).otherwise(_kept(lines, F.col("gone")))
        return F.struct(F.size(lines).alias("n"), kept.alias("kept"))

    result = joined.select("document", let(_lines(F.col("document.text")), outcome).alias("outcome"))
    text = F.when(F.col("document.text").isNotNull(), F.array_join("outcome.kept", "\n"))
    columns = [text.alias(c) if c == "text" else F.col("document")[c].alias(c) for c in docs.columns]
    if not counts:
        return result.select(*columns)
    n, left = F.col("outcome.n"), F.size("outcome.kept")
    return result.select(*columns, n.cast("bigint").alias("n_lines"), (n - left).cast("bigint").alias("n_removed"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's text without runs of lines that repeat earlier ones."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    return without_repeated_lines(docs).select("doc_id", "n_lines", "n_removed", "text")
