"""Repeated passages: long runs of words that a document with a smaller id already has.

Each window of ``SPAN`` words is an edge of a De Bruijn graph, from its first
words to its last ones. The graph has about as many edges as the corpus has
words, so it is never written out. Consecutive windows that share a minimizer
(the smallest hash of the shorter windows inside) form a path, which is one
row. Paths with a minimizer that always comes with the same words have no
branch, and their repeats are compared as a whole. Only paths that do branch
are taken apart into windows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertrail.llm.corpus import NO_ID, map_batches, read_documents, stored
from ordertrail.llm.hashing import WORD, WordHashes, mixed, window_hashes

SPAN = 50
MINIMIZER = 16


def paths(hashes: np.ndarray, span: int = SPAN, size: int = MINIMIZER) -> list[np.ndarray]:
    """The paths of a text: minimizer, two digests of the words, first window and number of windows."""
    windows = [window_hashes(hashes, span, base) for base in (0, 1)]
    if not len(windows[0]):
        return [np.empty(0, dtype=np.int64)] * 5
    smallest = _minima(window_hashes(hashes, size), span - size + 1)
    starts = np.concatenate([[0], np.flatnonzero(smallest[1:] != smallest[:-1]) + 1])
    counts = np.diff(np.append(starts, len(smallest)))
    place = (np.arange(len(smallest)) - np.repeat(starts, counts)).astype(np.uint64)
    digests = [np.add.reduceat(mixed(w + place * np.uint64(0x9E3779B97F4A7C15)), starts) for w in windows]
    return [smallest[starts].view(np.int64), *(d.view(np.int64) for d in digests), starts, counts]


def _minima(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each window of ``width`` values, from windows of doubling size."""
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:])


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id",
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("id"),
        F.xxhash64("text").alias("print"),
        "text",
    )


def document_paths(texts: DataFrame) -> DataFrame:
    """The paths of all documents, one row each."""

    def make():
        known = WordHashes()

        def cut(columns: dict[str, list]) -> dict[str, list]:
            found = [paths(known.of(WORD.findall(text or ""))) for text in columns["text"]]
            sizes = [len(f[0]) for f in found]
            own = {k: np.repeat(np.array(columns[k], dtype=np.int64), sizes) for k in ("id", "print")}
            parts = [np.concatenate(part) for part in zip(*found, strict=True)]
            return own | dict(zip(("minimizer", "a", "b", "start", "windows"), parts, strict=True))

        return cut

    schema = "id bigint, print bigint, minimizer bigint, a bigint, b bigint, start bigint, windows bigint"
    return map_batches(texts.select("id", "print", "text"), make, schema)


def path_windows(texts: DataFrame, branching: DataFrame) -> DataFrame:
    """The windows of the given paths: ``id``, ``print``, ``start`` and two digests."""
    places = branching.groupBy("id", "print").agg(F.collect_list(F.struct("start", "windows")).alias("places"))
    wanted = texts.join(stored(places, "branching-places"), ["id", "print"]).select("id", "print", "text", "places")

    def make():
        known = WordHashes()

        def cut(columns: dict[str, list]) -> dict[str, list]:
            at, digests = [], []
            for text, runs in zip(columns["text"], columns["places"], strict=True):
                hashes = known.of(WORD.findall(text))
                at.append(np.concatenate([np.arange(r["start"], r["start"] + r["windows"]) for r in runs]))
                digests.append([window_hashes(hashes, SPAN, base)[at[-1]].view(np.int64) for base in (0, 1)])
            sizes = [len(a) for a in at]
            own = {k: np.repeat(np.array(columns[k], dtype=np.int64), sizes) for k in ("id", "print")}
            a, b = (np.concatenate(part) for part in zip(*digests, strict=True))
            return own | {"start": np.concatenate(at), "a": a, "b": b}

        return cut

    return map_batches(wanted, make, "id bigint, print bigint, start bigint, a bigint, b bigint")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Runs of windows whose words a document with a smaller id has, too.

    Returns ``id`` and ``print`` (which tell the document), ``start`` (the
    first word), ``windows`` and ``source`` (the smallest such id). Equal
    means equal in two independent 64-bit digests of the words.
    """
    texts = _texts(docs)
    found = stored(document_paths(texts), "paths")
    ends = [F.min("id").alias("source"), F.max("id").alias("last")]
    sides = F.struct("a", "b", "windows")
    shared = found.groupBy("minimizer").agg(*ends, (F.min(sides) != F.max(sides)).alias("branches"))
    shared = stored(shared.where("source < last").drop("last"), "shared-minimizers")
    repeats = found.join(shared, "minimizer")
    whole = repeats.where("not branches and id > source").select("id", "print", "start", "windows", "source")
    windows = stored(path_windows(texts, repeats.where("branches")), "branching-windows")
    firsts = windows.groupBy("a", "b").agg(*ends).where("source < last").drop("last")
    single = windows.join(stored(firsts, "first-windows"), ["a", "b"]).where("id > source")
    return whole.union(single.select("id", "print", "start", F.lit(1).cast("bigint"), "source"))


def without_repeated_spans(docs: DataFrame) -> DataFrame:
    """The documents without the passages that were there before.

    A word goes if it lies in a window of ``SPAN`` words that a document with
    a smaller ``doc_id`` has, too; windows are judged on the input. Returns
    ``doc_id``, ``n_words``, ``n_removed`` and ``kept`` (the other words,
    joined by single spaces) for each input row. A missing text has no words,
    and a missing ``doc_id`` counts as the smallest one.
    """
    spans = stored(repeated_spans(docs), "repeated-spans")
    places = spans.groupBy("id", "print").agg(F.collect_list(F.struct("start", "windows")).alias("places"))
    joined = _texts(docs).join(stored(places, "repeated-places"), ["id", "print"], "left")

    def make():
        def cut(columns: dict[str, list]) -> dict[str, list]:
            out = {"doc_id": columns["doc_id"], "n_words": [], "n_removed": [], "kept": []}
            for text, spans in zip(columns["text"], columns["places"], strict=True):
                words = WORD.findall(text or "")
                out["n_words"].append(len(words))
                if spans:
                    change = np.zeros(len(words) + 1, dtype=np.int64)
                    np.add.at(change, [s["start"] for s in spans], 1)
                    np.add.at(change, [s["start"] + s["windows"] + SPAN - 1 for s in spans], -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                out["n_removed"].append(out["n_words"][-1] - len(words))
                out["kept"].append(" ".join(words))
            return out

        return cut

    schema = "doc_id bigint, n_words bigint, n_removed bigint, kept string"
    return map_batches(joined.select("doc_id", "text", "places"), make, schema)


def deduplicated_spans(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier ones, and a digest of the rest."""
    kept = without_repeated_spans(read_documents(spark, folder))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
