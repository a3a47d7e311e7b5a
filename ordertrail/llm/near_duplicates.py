"""Near duplicates: documents that share most of their five-word shingles."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_hexdigest

from ordertrail.llm.corpus import NO_ID, map_batches, read_documents, stored
from ordertrail.llm.graph import components
from ordertrail.llm.hashing import WORD, WordHashes, mixed, window_hashes

SHINGLE = 5
SIMILARITY = 0.8
TREES = 20
DEPTH = 8
RECALL = 0.9999

#: Texts that are compared with each other at once. Larger buckets are compared block by block.
BLOCK = 512


def prefix_length(trees: int, depth: int, similarity: float, recall: float) -> int:
    """How many minhashes of a tree must match, ``depth`` at most, to reach a recall.

    It is the largest number at which a pair of the given similarity agrees in
    some tree with at least the probability ``recall``.
    """
    for length in range(depth, 0, -1):
        if 1 - (1 - similarity**length) ** trees >= recall:
            return length
    raise ValueError("the forest needs more trees for this recall")


def shingles(hashes: np.ndarray) -> np.ndarray:
    """The distinct shingles of a text in order; a text of fewer words is one shingle."""
    return np.unique(window_hashes(hashes, min(SHINGLE, len(hashes)))) if len(hashes) else hashes


def forest_keys(values: np.ndarray, trees: int, length: int) -> np.ndarray:
    """For each tree, the first ``length`` minhashes of a set of shingles as one number."""
    factors = mixed(np.arange(1, trees * length + 1, dtype=np.uint64)) | np.uint64(1)
    least = np.full(trees * length, np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, len(values), 4096):
        part = values[start : start + 4096, None] * factors
        np.minimum(least, (part ^ (part >> np.uint64(32))).min(axis=0), out=least)
    return window_hashes(least, length)[::length].astype(np.int64)


def signatures(docs: DataFrame, trees: int, length: int) -> DataFrame:
    """``id``, ``print``, the digest of the shingles and the keys of each text; texts without words have none."""

    def make():
        known = WordHashes()

        def sign(columns: dict[str, list]) -> dict[str, list]:
            sets = [shingles(known.of(WORD.findall(text or ""))) for text in columns.pop("text")]
            return {
                **columns,
                "digest": [xxh3_128_hexdigest(s.tobytes()) for s in sets],
                "keys": [forest_keys(s, trees, length) if len(s) else None for s in sets],
            }

        return sign

    return map_batches(docs, make, "id bigint, print bigint, digest string, keys array<bigint>")


def linked(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which sets have at least the given Jaccard similarity, as a matrix; all pairs are compared exactly."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[column] > 1
    owner, column = owner[shared], (np.cumsum(count > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)))
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        low, high = np.searchsorted(column, [start, start + 4096])
        has = np.zeros((len(sets), 4096), dtype=np.float32)
        has[owner[low:high], column[low:high] - start] = 1
        common += has @ has.T
    size = np.array([len(s) for s in sets])
    return common >= similarity * (size[:, None] + size - common) - 1e-9


def _roots(links: np.ndarray) -> np.ndarray:
    """The smallest index that each row of a symmetric matrix is connected to."""
    roots = np.arange(len(links))
    while True:
        following = np.minimum(roots, np.where(links, roots, len(links)).min(axis=1))
        if (following == roots).all():
            return roots
        roots = following


def _compare(batches: Iterator[pa.RecordBatch], similarity: float, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Compare the texts of each bucket, or of two blocks of one; rows of a bucket follow each other."""
    rows = (row for batch in batches for start in range(0, len(batch), 256) for row in batch[start : start + 256].to_pylist())
    for (tree, *_, low, high), group in groupby(rows, key=lambda r: (r["tree"], r["key"], r["low"], r["high"])):
        members = {r["digest"]: r for r in group}
        digests = sorted(members)
        if len(digests) < 2:
            continue
        texts = [members[d] for d in digests]
        links = linked([np.frombuffer(t["shingles"], dtype=np.uint64) for t in texts], similarity)
        np.fill_diagonal(links, False)
        if low != high:
            block = np.array([t["block"] for t in texts])
            links &= block[:, None] != block
        for earlier in np.array([t["keys"] for t in texts]).T[:tree]:
            links &= earlier[:, None] != earlier
        found, roots = links.sum(axis=1), _roots(links)
        k = np.flatnonzero(found)
        columns = [[digests[i] for i in k], found[k], [digests[roots[i]] for i in k]]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types, strict=True)], schema=schema)


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """The near duplicates of each document.

    Texts with the same set of shingles are one class. Each tree hashes a fixed
    number of minhashes to one key, and classes with an equal key in some tree
    are candidates. Their shingles are then compared exactly.

    Returns one row per input row: ``doc_id``, ``class_id`` (the smallest
    ``doc_id`` of its class), ``n_links`` (how many other classes have at least
    the given similarity) and ``group_id`` (the smallest ``doc_id`` connected to
    it through links). Texts without words, missing ones too, are one class
    without links.

    Classes and links aren't expanded into pairs of documents. A bucket of any
    size is compared block by block, each pair in the first tree that
    proposes it, so nothing is capped and no task holds more than two blocks.
    """
    length = prefix_length(TREES, DEPTH, similarity, recall)
    texts = docs.select(
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)).alias("id"), F.xxhash64("text").alias("print"), "text"
    )
    signed = stored(signatures(texts, TREES, length), "signatures")
    classes = signed.groupBy("digest").agg(F.min(F.struct("id", "print", "keys")).alias("first"))
    classes = stored(classes.select("digest", "first.*"), "classes")
    links = stored(_links(texts, classes, similarity), "links")

    counts = links.groupBy("digest").agg(F.sum("n_links").alias("n_links"))
    groups = components(links.select(F.col("digest").alias("node"), F.col("root")))
    groups = groups.union(groups.select("root", "root")).distinct().toDF("digest", "root")
    owned = classes.select("digest", F.col("id").alias("class_id")).join(groups, "digest", "left")
    owned = stored(owned.withColumn("root", F.coalesce("root", "digest")).join(counts, "digest", "left"), "groups")
    first = owned.groupBy("root").agg(F.min("class_id").alias("group_id"))
    owned = stored(owned.join(stored(first, "group-ids"), "root"), "memberships")

    def shown(column: str) -> Column:
        return F.when(F.col(column) != NO_ID, F.col(column)).alias(column)

    return signed.join(owned, "digest").select(
        shown("id").alias("doc_id"),
        shown("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        shown("group_id"),
    )


def _links(texts: DataFrame, classes: DataFrame, similarity: float) -> DataFrame:
    """For each class and bucket, the number of links found there and a class that it is connected to."""
    keys = classes.select("digest", F.posexplode("keys").alias("tree", "key"))
    buckets = keys.groupBy("tree", "key").agg(
        F.count(F.lit(1)).alias("count"),
        F.bit_xor(F.xxhash64("digest")).alias("a"),
        F.bit_xor(F.xxhash64("digest", F.lit(1))).alias("b"),
    )
    # Near copies share buckets in most trees; a bucket with the members of an earlier one adds nothing.
    first = buckets.where("count > 1").groupBy("count", "a", "b").agg(F.min(F.struct("tree", "key")).alias("first"))
    sizes = stored(first.select("first.*", "count"), "buckets")
    blocks = F.ceil(F.col("count") / BLOCK).cast("int")
    members = keys.join(sizes, ["tree", "key"]).withColumn("block", F.pmod(F.xxhash64("digest"), blocks).cast("int"))
    paired = members.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    low, high = F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    places = paired.groupBy("digest").agg(F.collect_list(F.struct("tree", "key", low, high, "block")).alias("places"))
    places = classes.join(stored(places, "class-places"), "digest")
    wanted = texts.join(stored(places, "places"), ["id", "print"]).select("digest", "keys", "places", "text")

    def make():
        known = WordHashes()

        def cut(columns: dict[str, list]) -> dict[str, list]:
            sets = [shingles(known.of(WORD.findall(text))).tobytes() for text in columns.pop("text")]
            return {**columns, "shingles": sets}

        return cut

    place = "struct<tree: int, key: bigint, low: int, high: int, block: int>"
    cut = map_batches(wanted, make, f"digest string, keys array<bigint>, places array<{place}>, shingles binary")
    order = ["tree", "key", "low", "high"]
    placed = cut.select("digest", "keys", "shingles", F.inline("places")).repartition(*order).sortWithinPartitions(*order)
    schema = pa.schema([("digest", pa.string()), ("n_links", pa.int64()), ("root", pa.string())])
    return placed.mapInArrow(lambda b: _compare(b, similarity, schema), "digest string, n_links bigint, root string")


def first_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents without near duplicates of one with a smaller ``doc_id``; all columns are kept.

    Of rows with the same ``doc_id``, one stays. Only the ids of documents that
    go, or are there more than once, are joined to the documents.
    """
    found = near_duplicates(docs).groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n"), F.bool_or(F.col("doc_id").eqNullSafe(F.col("group_id"))).alias("stays")
    )
    special = stored(found.where("n > 1 OR NOT stays"), "grouped-ids")
    rows = docs.select(F.struct(*[F.col(c) for c in docs.columns]).alias("document"), F.col("doc_id").alias("own"))
    same = F.col("own").eqNullSafe(F.col("doc_id"))
    single = rows.join(special, same, "left_anti")
    repeated = rows.join(special.where("stays"), same, "left_semi").dropDuplicates(["own"])
    return single.union(repeated).select("document.*")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are near copies of each other."""
    return near_duplicates(read_documents(spark, folder))
