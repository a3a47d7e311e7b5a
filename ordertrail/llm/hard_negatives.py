"""Hard negatives: vectors of another label that are close to an anchor, yet clearly less close than its positives."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertrail.llm.corpus import stored

POSITIVES = 5
NEGATIVES = 3

#: A negative's score lies between these percentages of the positive's.
LOWEST, HIGHEST = 50, 95

#: What a component is multiplied with before it is rounded down.
SCALE = 256

#: Components of anchors that are broadcast at once; more anchors take more passes over the vectors.
COMPONENTS_AT_ONCE = 2**20

#: Scores that a task holds at once.
SCORES_AT_ONCE = 2**22

#: Whole numbers up to this many bits are exact in a double.
EXACT_BITS = 53

#: Less than every score.
NONE = np.iinfo(np.int64).min + 1

FOUND = "anchor_id bigint, place int, positive_id bigint, positive_score bigint, found_id bigint, score bigint"


class Anchors(NamedTuple):
    """Anchors and, for each, the positives to stay below; before these are known there is one place, without bounds."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    positive_ids: np.ndarray
    positive_scores: np.ndarray


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The exact inner products of the rows of two matrices of whole numbers.

    Several rows of ``right`` are packed into one: a bias makes their
    components positive, and each row has its own field of bits in one wide
    number. A single multiplication then serves all fields. The wide numbers
    are doubles as long as these are exact, and Python's integers beyond.
    """
    low = int(left.min(initial=0)), int(right.min(initial=0))
    a, b = left - low[0], right - low[1]
    width = max((int(a.max(initial=0)) * int(b.max(initial=0)) * a.shape[1]).bit_length(), 1)
    exact = width <= EXACT_BITS
    fields = EXACT_BITS // width if exact else 4
    whole, wide = (np.int64, np.float64) if exact else (object, object)
    a, b = a.astype(whole), b.astype(whole)
    rows = np.concatenate([b, np.zeros((-len(b) % fields, b.shape[1]), dtype=whole)])
    packed = sum(rows[k::fields] * (1 << width * k) for k in range(fields))
    products = (a.astype(wide) @ packed.astype(wide).T).astype(whole)
    out = np.empty((len(a), len(rows)), dtype=whole)
    for k in range(fields):
        out[:, k::fields] = products >> width * k & (1 << width) - 1
    bias = low[0] * b.sum(axis=1) + low[1] * a.sum(axis=1)[:, None] + low[0] * low[1] * a.shape[1]
    return (out[:, : len(b)] + bias).astype(np.int64)


def _best(scores: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` highest scores of each row with their ids; of equal scores, the smaller ids."""
    if scores.shape[1] > 4 * count:
        # Whatever reaches the last place by its score may be wanted; only ties make this more than the count.
        limit = np.partition(scores, -count, axis=1)[:, -count:].min(axis=1)
        wanted = (scores >= limit[:, None]) & (scores > NONE)
        order = np.argsort(~wanted, axis=1, kind="stable")[:, : max(int(wanted.sum(axis=1).max(initial=0)), count)]
        scores, ids = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)
    order = np.lexsort((ids, -scores), axis=1)[:, :count]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def _scan(anchors: Anchors, count: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Goes through vectors once and keeps the best ``count`` for each anchor and place."""
    seeking_positives = not anchors.positive_ids.shape[1]
    places = 1 if seeking_positives else anchors.positive_ids.shape[1]
    rows = max(SCORES_AT_ONCE // len(anchors.ids), 1)
    labels, own = np.unique(anchors.labels, return_inverse=True)
    number = {label: i for i, label in enumerate(labels)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shape = (places, len(anchors.ids), count)
        scores, ids = np.full(shape, NONE), np.zeros(shape, dtype=np.int64)
        for part in (b.slice(start, rows) for b in batches for start in range(0, len(b), rows)):
            names = np.array(part["vec_id"])
            found = inner_products(anchors.vectors, _matrix(part["vector"], anchors.vectors.shape[1]))
            same = own[:, None] == np.array([number.get(label, -1) for label in part["label"].to_pylist()])
            allowed = same & (anchors.ids[:, None] != names) if seeking_positives else ~same
            for p in range(places):
                fits = allowed
                if not seeking_positives:
                    score = anchors.positive_scores[:, p, None]
                    fits = fits & (found >= -(-score * LOWEST // 100)) & (found <= score * HIGHEST // 100)
                best = _best(np.where(fits, found, NONE), np.broadcast_to(names, found.shape), count)
                scores[p], ids[p] = _best(*(np.hstack(s) for s in zip((scores[p], ids[p]), best, strict=True)), count)
        p, a, k = np.nonzero(scores > NONE)
        empty = np.zeros(len(p), dtype=np.int64)
        positive = [empty, empty] if seeking_positives else [anchors.positive_ids[a, p], anchors.positive_scores[a, p]]
        columns = [anchors.ids[a], p.astype(np.int32), *positive, ids[p, a, k], scores[p, a, k]]
        yield pa.RecordBatch.from_arrays(
            list(map(pa.array, columns)), ["anchor_id", "place", "positive_id", "positive_score", "found_id", "score"]
        )

    return run


def _matrix(vectors: pa.ListArray | pa.ChunkedArray, size: int) -> np.ndarray:
    """Vectors as rows of ``size`` numbers; shorter ones end in zeros, which add nothing to a score."""
    out = np.zeros((len(vectors), size), dtype=np.int64)
    for row, vector in zip(out, vectors, strict=True):
        values = vector.values.to_numpy()[:size]
        row[: len(values)] = values
    return out


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and the ``vector`` in whole numbers, of the rows that have all three in full."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    complete = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False))
    return vectors.where(complete).select(F.col("vec_id").cast("bigint"), F.col("label").cast("string"), whole.alias("vector"))


def _ranked(found: DataFrame, count: int) -> DataFrame:
    """The best ``count`` of what the tasks found for each anchor and place, with their ``rank``."""
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """The hard negatives of each anchor and positive.

    ``vectors`` has the columns ``vec_id``, ``embedding`` and ``label``;
    ``is_anchor`` is a condition on ``vec_id``. Scores are inner products of
    the components times ``SCALE``, rounded down. Higher scores come first,
    of equal ones the smaller id. An anchor's positives are the first
    ``POSITIVES`` other rows of its label. Its negatives for a positive are
    the first ``NEGATIVES`` rows of other labels whose score is between
    ``LOWEST`` and ``HIGHEST`` percent of the positive's.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows take no part without an
    id, a label, a vector or one of its components, or with an infinite one.
    Vectors of different lengths are compared as if the shorter one ended in
    zeros. Repeated rows count each time, but an id is only once an anchor.

    Anchors are compared with all vectors, in blocks of a fixed size, which are
    broadcast one after another. Each task keeps the best it has seen.
    """
    spark = vectors.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = stored(whole_vectors(vectors).repartition(tasks, "vec_id"), "whole-vectors")
    anchors = rows.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("first"))
    anchors = stored(anchors.select("vec_id", "first.*"), "anchors")
    count, size = anchors.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    blocks = -(-count * max(size or 0, 1) // COMPONENTS_AT_ONCE)
    results = []
    for block in range(blocks):
        part = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        if part.num_rows:
            results.append(_of_block(rows, part, size))
    names = ["anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score"]
    found = reduce(DataFrame.union, results) if results else _ranked(spark.createDataFrame([], FOUND), NEGATIVES)
    return found.select(*names, F.col("score").alias("negative_score"))


def _of_block(rows: DataFrame, part: pa.Table, size: int) -> DataFrame:
    """The ranked negatives of one block of anchors."""
    ids = np.array(part["vec_id"])
    none = np.zeros((len(ids), 0), dtype=np.int64)
    anchors = Anchors(ids, np.array(part["label"]), _matrix(part["vector"], size), none, none)
    positives = _ranked(_scanned(rows, anchors, POSITIVES), POSITIVES).select("anchor_id", "rank", "found_id", "score").toArrow()
    places = np.argsort(ids)[np.searchsorted(np.sort(ids), np.array(positives["anchor_id"]))], np.array(positives["rank"]) - 1
    # A missing positive scores -1, for which no negative is possible.
    found = np.zeros((2, len(ids), POSITIVES), dtype=np.int64) - 1
    found[0][places], found[1][places] = np.array(positives["found_id"]), np.array(positives["score"])
    return _ranked(_scanned(rows, anchors._replace(positive_ids=found[0], positive_scores=found[1]), NEGATIVES), NEGATIVES)


def _scanned(rows: DataFrame, anchors: Anchors, count: int) -> DataFrame:
    shared = rows.sparkSession.sparkContext.broadcast(anchors)
    return rows.mapInArrow(lambda batches: _scan(shared.value, count)(batches), FOUND)
