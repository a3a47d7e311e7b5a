"""Packing documents into training sequences of a fixed length.

Cutting the sequences from the documents' lengths is a cutting-stock problem.
It depends on the documents only through a histogram of lengths, so it is
solved once, in a single task, from a table whose size doesn't depend on the
corpus. The solution says how many sequences follow each pattern of lengths;
documents, ranked by length, then take their places in parallel.
"""

from __future__ import annotations

import os
from functools import lru_cache
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ordertrail.llm.corpus import map_batches, read_documents, stored
from ordertrail.operators.ordering import with_position

CAPACITY = 4096
GRAIN = 16
END_ID = 2

#: Steps after which the search for better patterns ends.
MOST_STEPS = 2000

#: Distinct words whose ids a worker remembers, as written and without signs at their end.
REMEMBERED_WORDS = 500_000
#: Signs that the tokenizer parts from the letters before them.
SIGNS = ".,!?;:*$%&#|"


class Block(NamedTuple):
    """Documents of one length class that share a pattern: ``each`` to a sequence, from ``sequence`` on."""

    first: int
    sequence: int
    each: int


def best_pattern(values: np.ndarray, sizes: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of items that fits, by dynamic programming over the room."""
    best, item = np.zeros(room + 1), np.full(room + 1, -1)
    for used in range(1, room + 1):
        best[used] = best[used - 1]
        fitting = np.searchsorted(sizes, used, side="right")
        if fitting:
            totals = best[used - sizes[:fitting]] + values[:fitting]
            k = int(totals.argmax())
            if totals[k] > best[used] + 1e-12:
                best[used], item[used] = totals[k], k
    pattern, used = np.zeros(len(sizes), dtype=np.int64), room
    while used > 0:
        if item[used] < 0:
            used -= 1
        else:
            pattern[item[used]] += 1
            used -= sizes[item[used]]
    return float(best[room]), pattern


def filling_patterns(sizes: np.ndarray, counts: np.ndarray, room: int) -> np.ndarray:
    """One pattern (column) for each size, filled with the largest sizes that are left.

    Each pattern is used until one of its sizes runs out, and later patterns
    do without that size; so the patterns are linearly independent.
    """
    left, open_sizes = counts.astype(float), np.ones(len(sizes), dtype=bool)
    patterns = np.zeros((len(sizes), len(sizes)), dtype=np.int64)
    for _ in sizes:
        free, pattern = room, np.zeros(len(sizes), dtype=np.int64)
        for item in np.flatnonzero(open_sizes)[::-1]:
            pattern[item], free = divmod(free, sizes[item])
        used = np.flatnonzero(pattern)
        out = used[np.argmin(left[used] / pattern[used])]
        left = np.maximum(left - left[out] / pattern[out] * pattern, 0)
        open_sizes[out] = False
        patterns[:, out] = pattern
    return patterns


def cut_patterns(sizes: np.ndarray, counts: np.ndarray, room: int, gap: float = 0.001) -> tuple[np.ndarray, np.ndarray]:
    """Patterns and how often to use each, to place ``counts`` items of ``sizes`` in the fewest bins.

    The linear program starts from ``filling_patterns``. Each step prices a
    new pattern with the current duals and lets it replace another (the
    revised simplex method), until the solution is within ``gap`` of the best
    lower bound that the prices implied. Uses may be fractions. Every step's
    solution places all items, so that ``MOST_STEPS`` can only cost padding.
    """
    patterns = filling_patterns(sizes, counts, room)
    bound = counts @ sizes / room
    for _ in range(MOST_STEPS):
        inverse = np.linalg.inv(patterns)
        uses = np.maximum(inverse @ counts, 0)
        duals = np.maximum(inverse.sum(axis=0), 0)
        value, pattern = best_pattern(duals, sizes, room)
        bound = max(bound, duals @ counts / value)
        if value <= 1 + gap or uses.sum() <= (1 + gap) * bound:
            break
        column = inverse @ pattern
        rows = np.flatnonzero(column > 1e-9)
        patterns[:, rows[np.argmin(uses[rows] / column[rows])]] = pattern
    return patterns, np.maximum(np.linalg.inv(patterns) @ counts, 0)


def plan_blocks(histogram: dict[int, int], room: int) -> list[Block]:
    """Where the items go when they are sorted by size: blocks by first position.

    Patterns are used as often as the linear program says, rounded down. The
    items left over, a bounded number, are placed one by one, largest first.
    """
    sizes = np.array(sorted(histogram), dtype=np.int64)
    counts = np.array([histogram[s] for s in sizes.tolist()], dtype=np.int64)
    if not len(sizes):
        return []
    starts = np.concatenate([[0], np.cumsum(counts)[:-1]])
    left, blocks, sequence = counts.copy(), [], 0

    def place(item: int, each: int, bins: int) -> None:
        blocks.append(Block(int(starts[item] + counts[item] - left[item]), sequence, each))
        left[item] -= each * bins

    patterns, uses = cut_patterns(sizes, counts, room)
    for k in np.argsort(-uses, kind="stable"):
        pattern = patterns[:, k]
        used = np.flatnonzero(pattern)
        bins = int(min(np.floor(uses[k] + 1e-6), (left[used] // pattern[used]).min()))
        if bins > 0:
            for item in used:
                place(item, int(pattern[item]), bins)
            sequence += bins
    while left.any():
        free = room
        for item in np.flatnonzero(left)[::-1]:
            each = int(min(left[item], free // sizes[item]))
            if each:
                place(item, each, 1)
                free -= each * int(sizes[item])
        sequence += 1
    return sorted(blocks)


class WordEncoder(dict):
    """The ids of words, as bytes, by word; new words are encoded when asked for."""

    def __init__(self, tokenizer_json: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer, self._parts = Tokenizer.from_str(tokenizer_json), {}

    def _encoded(self, part: str) -> bytes:
        ids = self._parts.get(part)
        if ids is None:
            if len(self._parts) >= REMEMBERED_WORDS:
                self._parts.clear()
            ids = np.array(self._tokenizer.encode(part, add_special_tokens=False).ids, dtype="<u4").tobytes()
            self._parts[part] = ids
        return ids

    def __missing__(self, word: str) -> bytes:
        letters = word.rstrip(SIGNS)
        if letters.isalpha():
            end = word[len(letters) :]
            ids = self._encoded(letters.lower() if letters.isascii() else letters)
            ids += self._encoded(end) if end else b""
        else:
            ids = self._encoded(word)
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = ids
        return ids


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> WordEncoder:
    """The encoder that the tasks of a Python worker share."""
    return WordEncoder(tokenizer_json)


def token_pieces(docs: DataFrame, tokenizer_json: str, capacity: int = CAPACITY) -> DataFrame:
    """The token ids of each document, cut every ``capacity`` ids.

    Returns ``doc_id``, ``start``, ``length``, ``ids_crc32`` and
    ``doc_tokens`` for each piece. A document ends with the id ``END_ID``, so
    a missing or empty text gives one piece of one id.

    The tokenizer treats the words between spaces one by one, so a worker
    encodes each distinct word once and joins the remembered ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def make():
        encoder = _encoder(shared.value)
        end = np.array([END_ID], dtype="<u4").tobytes()

        def cut(columns: dict[str, list]) -> dict[str, list]:
            out: dict[str, list] = {k: [] for k in ("doc_id", "start", "length", "ids_crc32", "doc_tokens")}
            for doc_id, text in zip(columns["doc_id"], columns["text"], strict=True):
                parts = (text or "").replace("\n", " ").split(" ")
                ids = b"".join(map(encoder.__getitem__, parts)) + end
                total = len(ids) // 4
                for start in range(0, total, capacity):
                    piece = ids[4 * start : 4 * (start + capacity)]
                    row = (doc_id, start, len(piece) // 4, crc32(piece), total)
                    for values, value in zip(out.values(), row, strict=True):
                        values.append(value)
            return out

        return cut

    schema = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"
    return map_batches(docs.select("doc_id", "text"), make, schema)


class Items(NamedTuple):
    """How pieces make up the items of the plan; each array has one entry for each length up to the capacity.

    Short pieces of one length go together in bundles of ``together``, so that
    little is lost when sizes are rounded up. Those left over are items of
    their own.
    """

    first: np.ndarray
    together: np.ndarray
    bundles: np.ndarray
    first_bundle: np.ndarray
    first_single: np.ndarray

    def of(self, position: np.ndarray, length: np.ndarray) -> np.ndarray:
        """The items of pieces at positions in the order of lengths."""
        place, each = position - self.first[length], self.together[length]
        bundled = each * self.bundles[length]
        return np.where(place < bundled, self.first_bundle[length] + place // each, self.first_single[length] + place - bundled)


def bundled_items(histogram: dict[int, int], capacity: int, grain: int) -> tuple[Items, dict[int, int]]:
    """The items that pieces make up, and how many there are of each size in units of ``grain``."""
    lengths, room = np.arange(capacity + 1), capacity // grain
    counts = np.array([histogram.get(length, 0) for length in lengths.tolist()])
    # The bundles with which most pieces of a length fit into a sequence; of equally good ones, the smallest.
    each = np.arange(1, grain + 1)[:, None]
    units = np.maximum(-(-each * lengths // grain), 1)
    together = (each * (room // units)).argmax(axis=0) + 1
    bundles = np.where(together > 1, counts // together, 0)
    kinds = np.concatenate([units[together - 1, lengths], units[0]])
    numbers = np.concatenate([bundles, counts - together * bundles])
    # Items are numbered by size.
    order = np.argsort(kinds, kind="stable")
    starts = np.empty_like(numbers)
    starts[order] = np.cumsum(numbers[order]) - numbers[order]
    sizes = np.bincount(kinds, numbers).astype(np.int64)
    items = Items(np.cumsum(counts) - counts, together, bundles, *np.split(starts, 2))
    return items, {size: count for size, count in enumerate(sizes.tolist()) if count}


def planned(spark: SparkSession, sizes: dict[int, int], room: int) -> pd.DataFrame:
    """The blocks of ``plan_blocks``, by first position.

    The plan is made in a task, not on the driver: Spark gives its Python
    workers one thread for linear algebra, while numpy's threads can block
    forever in a process that has started a Java machine.
    """

    def plan(classes: pd.DataFrame) -> pd.DataFrame:
        histogram = dict(zip(classes["size"].tolist(), classes["count"].tolist(), strict=True))
        return pd.DataFrame(plan_blocks(histogram, room), columns=Block._fields)

    table = spark.createDataFrame(list(sizes.items()), "size bigint, count bigint")
    blocks = table.groupBy().applyInPandas(plan, "first bigint, sequence bigint, each bigint")
    return blocks.toPandas().sort_values("first")


def pack(pieces: DataFrame, capacity: int = CAPACITY, grain: int = GRAIN) -> DataFrame:
    """Assign pieces to sequences of at most ``capacity`` tokens.

    ``pieces`` needs ``doc_id``, ``start`` and ``length`` (from 1 to
    ``capacity``); its other columns are kept. Adds ``sequence_id`` and
    ``offset``, which is gapless from 0 in each sequence. The plan counts in
    units of ``grain`` tokens.
    """
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    items, sizes = bundled_items(histogram, capacity, grain)
    blocks = planned(pieces.sparkSession, sizes, capacity // grain)
    first, sequence, each = (blocks[name].to_numpy(np.int64) for name in Block._fields)

    @F.pandas_udf("bigint")
    def assigned(position: pd.Series, length: pd.Series) -> pd.Series:
        at = items.of(position.to_numpy(), length.to_numpy())
        k = np.searchsorted(first, at, side="right") - 1
        return pd.Series(sequence[k] + (at - first[k]) // each[k])

    ranked = with_position(pieces, [F.col(c) for c in ("length", "doc_id", "start")], "position", start=0)
    before = Window.partitionBy("sequence_id").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    return ranked.withColumn("sequence_id", assigned("position", "length")).select(
        *pieces.columns, "sequence_id", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset")
    )


def packed_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """The place of each document's tokens in training sequences.

    ``tokenizer`` is a tokenizer file, by default ``word_bpe_49k.json`` in
    the folder that the environment variable TOKENIZER_DIR names.
    """
    return pack_documents(read_documents(spark, folder), tokenizer)


def pack_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Tokenize the documents and pack them; see ``token_pieces`` and ``pack``."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        pieces = token_pieces(docs, file.read())
    return pack(stored(pieces, "pieces"))
