"""Hard negatives against brute force. All vectors are made up for these tests."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordertrail.llm import hard_negatives as module
from ordertrail.llm.hard_negatives import hard_negatives, inner_products

SCHEMA = "vec_id bigint, embedding array<float>, label int, score string, vector int"


def expected(rows):
    whole = [(i, [math.floor(256 * x) for x in e], l) for i, e, l, *_ in rows if e is not None and None not in e and l is not None]
    whole = [r for r, source in zip(whole, [r for r in rows if r[1] is not None and None not in r[1] and r[2] is not None], strict=True)]
    out = []
    for i, vector, label in {r[0]: r for r in whole if r[0] % 5 == 0}.values():
        scored = sorted((-sum(a * b for a, b in zip(vector, v, strict=True)), j, l) for j, v, l in whole if j != i)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [(n, j) for n, j, l in scored if l != label and 50 * -p <= 100 * -n <= 95 * -p]
            out += [(i, positive, k + 1, j, -p, -n) for k, (n, j) in enumerate(near[:3])]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)

    def near(centre):
        return [float(np.float32(c + rng.gauss(0, 0.25))) for c in centre]

    centres = [[rng.uniform(-1, 1) for _ in range(8)] for _ in range(4)]
    rows = [(i, near(centres[i % 4]), rng.choice([i % 4, i % 4, 5]), "extra", 1) for i in range(300)]
    rows += [(i, rows[7][1], 2, "extra", 1) for i in range(300, 340)]
    rows += [(340, None, 1, None, None), (345, [0.5, None] * 4, 1, None, None), (350, near(centres[0]), None, None, None)]
    return [*rows, rows[11], rows[12]]


@pytest.mark.parametrize("at_once", [2**20, 200])
def test_equals_brute_force(spark, rows, monkeypatch, at_once):
    monkeypatch.setattr(module, "COMPONENTS_AT_ONCE", at_once)
    got = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0).collect()
    found = expected(rows)
    assert len(found) > 100
    assert sorted(map(tuple, got)) == found


def test_infinite_components_and_empty_tables(spark):
    rows = [(0, [1.0, float("inf")], 1, None, None), (5, [float("nan"), 1.0], 1, None, None)]
    for some in (rows, []):
        got = hard_negatives(spark.createDataFrame(some, SCHEMA), F.col("vec_id") % 5 == 0)
        assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
        assert got.isEmpty()


@pytest.mark.parametrize("size", [1, 40, 300, 2**20, 2**28])
def test_packed_products_are_exact(size):
    rng = np.random.default_rng(size)
    a, b = rng.integers(-size, size, (7, 20)), rng.integers(-size, size, (11, 20))
    assert (inner_products(a, b) == a @ b.T).all()
