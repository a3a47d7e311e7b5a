"""Repeated strings: bytes that lie in a long string which the corpus has more than once are removed everywhere.

The least hash of the shorter strings in a window is its anchor. Equal windows
have equal anchors, so it is enough to compare places with the same one. The
windows of an anchor, one after another, are its context. Contexts that occur
more than once repeat as a whole. What different contexts of an anchor have in
common is found by sorting suffixes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertrail.llm.corpus import NO_ID, map_batches, read_documents, stored
from ordertrail.llm.hashing import mixed
from ordertrail.llm.span_dedup import _minima
from ordertrail.llm.suffix_sort import HashedText, repeated_parts

SPAN = 200
ANCHOR = 64

#: Bits for the place of an anchor, beside its hash. Longer texts are cut into parts that overlap.
PLACE = 20

#: Different contexts of one anchor that a task compares; those of more frequent anchors are compared by Spark.
MOST_CONTEXTS = 5_000

#: Bytes of contexts whose suffixes are sorted together.
TOGETHER = 2**21

PARTS = pa.schema({"key": pa.int64(), "digest": pa.int64(), "at": pa.int64(), "size": pa.int64()})


def contexts(data: bytes) -> list[np.ndarray]:
    """The contexts of a text: key of the anchor, digest, first byte, number of bytes, and bytes before the anchor."""
    found = [[np.empty(0, dtype=np.int64)] * 5]
    step = (1 << PLACE) - SPAN
    for offset in range(0, len(data) - SPAN + 1, step):
        text = HashedText(data[offset : offset + step + SPAN - 1])
        hashes = mixed(text.windows(ANCHOR)) >> np.uint64(PLACE) << np.uint64(PLACE)
        least = _minima(hashes | np.arange(len(hashes), dtype=np.uint64), SPAN - ANCHOR + 1)
        start = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        size = np.diff(np.append(start, len(least))) + SPAN - 1
        anchor = (least[start] & np.uint64((1 << PLACE) - 1)).astype(np.int64)
        digest = mixed(text.hashes(start, size) + size.astype(np.uint64))
        key = (least[start] >> np.uint64(PLACE)).astype(np.int64)
        found.append([key, digest.view(np.int64), start + offset, size, anchor - start])
    return [np.concatenate(part) for part in zip(*found, strict=True)]


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id",
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("id"),
        F.xxhash64("text").alias("print"),
        F.coalesce(F.col("text"), F.lit("")).alias("text"),
    )


def document_contexts(texts: DataFrame) -> DataFrame:
    """The contexts of all documents, one row each."""

    def make():
        def cut(columns: dict[str, list]) -> dict[str, list]:
            found = [contexts(text.encode()) for text in columns["text"]]
            sizes = [len(f[0]) for f in found]
            own = {k: np.repeat(np.array(columns[k], dtype=np.int64), sizes) for k in ("id", "print")}
            parts = [np.concatenate(part) for part in zip(*found, strict=True)]
            return own | dict(zip(("key", "digest", "start", "size", "lead"), parts, strict=True))

        return cut

    schema = "id bigint, print bigint, key bigint, digest bigint, start bigint, size bigint, lead bigint"
    return map_batches(texts.select("id", "print", "text"), make, schema)


def _with_bytes(texts: DataFrame, found: DataFrame) -> DataFrame:
    """Contexts with their bytes in ``part``, from the documents where they were found."""
    place = "struct<key: bigint, digest: bigint, start: bigint, size: bigint, lead: bigint, copies: bigint, frequent: boolean>"
    names = ["key", "digest", "start", "size", "lead", "copies", "frequent"]
    places = found.groupBy("id", "print").agg(F.collect_list(F.struct(*names)).alias("places"))
    wanted = texts.join(stored(places, "context-places"), ["id", "print"]).select("text", "places")

    def make():
        def cut(columns: dict[str, list]) -> dict[str, list]:
            data = [text.encode() for text in columns["text"]]
            parts = [[d[p["start"] : p["start"] + p["size"]] for p in some] for d, some in zip(data, columns["places"], strict=True)]
            return {"places": columns["places"], "parts": parts}

        return cut

    cut = map_batches(wanted, make, f"places array<{place}>, parts array<binary>")
    both = F.explode(F.arrays_zip("places", "parts")).alias("both")
    return cut.select(both).select("both.places.*", F.col("both.parts").alias("part"))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares the contexts of each anchor; rows of an anchor follow each other."""
    waiting: list[dict] = []
    size = 0
    for row in (r for b in batches for start in range(0, len(b), 4096) for r in b[start : start + 4096].to_pylist()):
        if size >= TOGETHER and row["key"] != waiting[-1]["key"]:
            yield _common_parts(waiting)
            waiting, size = [], 0
        waiting.append(row)
        size += len(row["part"])
    if waiting:
        yield _common_parts(waiting)


def _common_parts(rows: list[dict]) -> pa.RecordBatch:
    keys, digests, leads = (np.array([r[k] for r in rows]) for k in ("key", "digest", "lead"))
    ends = np.cumsum([len(r["part"]) for r in rows])
    starts = np.concatenate([[0], ends[:-1]])
    text = HashedText(b"".join(r["part"] for r in rows))
    row, at, size = repeated_parts(text, starts + leads, starts, ends, keys, SPAN).T
    return pa.RecordBatch.from_arrays(list(map(pa.array, (keys[row], digests[row], at - starts[row], size))), schema=PARTS)


def _windows_of_frequent(found: DataFrame) -> DataFrame:
    """What contexts of very frequent anchors have in common, window by window."""
    places = F.sequence(F.lit(1), F.length("part") - SPAN + 1)
    windows = F.transform(places, lambda at: F.md5(F.substring(F.col("part"), at, F.lit(SPAN))))
    rows = found.select("key", "digest", "copies", F.posexplode(windows).alias("at", "window"))
    repeated = rows.groupBy("window").agg(F.sum("copies").alias("n")).where("n > 1").select("window")
    return rows.join(repeated, "window").select("key", "digest", F.col("at").cast("bigint"), F.lit(SPAN).cast("bigint").alias("size"))


def repeated_strings(docs: DataFrame) -> DataFrame:
    """Parts of documents in which every ``SPAN`` bytes occur somewhere else, too.

    Returns ``id`` and ``print`` (which tell the document), ``start`` and
    ``size`` in bytes. Parts can overlap.
    """
    texts = _texts(docs)
    found = stored(document_contexts(texts), "contexts")
    anchors = found.groupBy("key").agg(F.count(F.lit(1)).alias("n"), (F.min("digest") != F.max("digest")).alias("differ"))
    anchors = stored(anchors.where("n > 1").select("key", "differ"), "shared-anchors")
    shared = stored(found.join(anchors, "key"), "shared-contexts")
    place = F.min(F.struct("id", "print", "start", "size", "lead")).alias("first")
    different = shared.where("differ").groupBy("key", "digest").agg(F.count(F.lit(1)).alias("copies"), place)
    different = stored(different.select("key", "digest", "copies", "first.*"), "different-contexts")
    frequent = different.groupBy("key").agg((F.count(F.lit(1)) > MOST_CONTEXTS).alias("frequent"))
    compared = stored(_with_bytes(texts, different.join(stored(frequent, "context-counts"), "key")), "context-bytes")

    few = compared.where("not frequent").select("key", "digest", "lead", "part")
    few = few.repartition("key").sortWithinPartitions("key")
    common = few.mapInArrow(_compare, "key bigint, digest bigint, at bigint, size bigint")
    common = common.union(_windows_of_frequent(compared.where("frequent")))
    copied = different.where("copies > 1").select("key", "digest", F.lit(0).cast("bigint").alias("at"), "size")
    parts = stored(common.union(copied).distinct(), "common-parts")
    of_some = shared.where("differ").drop("size").join(parts, ["key", "digest"])
    whole = shared.where("not differ").select("id", "print", "start", "size")
    return whole.union(of_some.select("id", "print", (F.col("start") + F.col("at")).alias("start"), "size"))


def without_repeated_strings(docs: DataFrame) -> DataFrame:
    """The documents without the strings that occur more than once.

    A byte of the UTF-8 text goes if it lies in ``SPAN`` bytes that also start
    anywhere else, in any document or in the same one, even if both overlap.
    So no copy stays. Strings are judged on the input, not on what is left.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (the removed runs)
    and ``kept`` (the other bytes, which need not be valid UTF-8) for each input
    row. A missing text counts as empty, and a repeated row as a copy.
    """
    spans = stored(repeated_strings(docs), "repeated-strings")
    places = spans.groupBy("id", "print").agg(F.collect_list(F.struct("start", "size")).alias("places"))
    joined = _texts(docs).join(stored(places, "repeated-places"), ["id", "print"], "left")

    def make():
        def cut(columns: dict[str, list]) -> dict[str, list]:
            out = {"doc_id": columns["doc_id"], "n_bytes": [], "n_removed": [], "n_spans": [], "kept": []}
            for text, spans in zip(columns["text"], columns["places"], strict=True):
                data, count = text.encode(), 0
                out["n_bytes"].append(len(data))
                if spans:
                    change = np.zeros(len(data) + 1, dtype=np.int64)
                    np.add.at(change, [s["start"] for s in spans], 1)
                    np.add.at(change, [s["start"] + s["size"] for s in spans], -1)
                    gone = np.cumsum(change[:-1]) > 0
                    count = int(gone[0]) + int((gone[1:] > gone[:-1]).sum())
                    data = np.frombuffer(data, dtype=np.uint8)[~gone].tobytes()
                out["n_removed"].append(out["n_bytes"][-1] - len(data))
                out["n_spans"].append(count)
                out["kept"].append(data)
            return out

        return cut

    schema = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"
    return map_batches(joined.select("doc_id", "text", "places"), make, schema)


def deduplicated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is found elsewhere, and a digest of the rest."""
    kept = without_repeated_strings(read_documents(spark, folder))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
