"""Packing of pieces by length. All lengths are made up for these tests."""

import random

import pytest

from ordertrail.llm.packing import CAPACITY, pack

SCHEMA = "doc_id bigint, start bigint, length bigint, position int"


def padding(spark, lengths):
    """The padding's share of all tokens, after a check that sequences are gapless and hold each piece once."""
    pieces = [(i, 0, n, 7) for i, n in enumerate(lengths)]
    rows = sorted(map(tuple, pack(spark.createDataFrame(pieces, SCHEMA).drop("position")).select("sequence_id", "offset", "length", "doc_id").collect()))
    ends = {}
    for sequence, offset, length, _ in rows:
        assert offset == ends.get(sequence, 0)
        ends[sequence] = offset + length
    assert sorted((i, n) for *_, n, i in rows) == list(enumerate(lengths))
    assert max(ends.values()) <= CAPACITY
    return 1 - sum(lengths) / CAPACITY / len(ends)


@pytest.mark.parametrize("length", [1, 17, 100])
def test_short_pieces_fill_their_sequences(spark, length):
    assert padding(spark, [length] * 40_000) < 0.03


def test_mixed_lengths(spark):
    rng = random.Random(8)
    lengths = [min(int(rng.lognormvariate(5, 1.5)) + 1, CAPACITY) for _ in range(20_000)] + [CAPACITY, 256, 257] * 40
    assert padding(spark, lengths) < 0.02


def test_no_pieces(spark):
    assert pack(spark.createDataFrame([], SCHEMA).drop("position")).isEmpty()
