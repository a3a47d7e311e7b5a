"""Repeated strings against brute force. All texts are made up for these tests."""

import random
from collections import Counter
from hashlib import sha256
from itertools import groupby

import numpy as np
import pytest

from ordertrail.llm import byte_dedup
from ordertrail.llm.byte_dedup import SPAN, without_repeated_strings
from ordertrail.llm.suffix_sort import HashedText, repeated_parts, suffix_ranks

SCHEMA = "doc_id bigint, text string, n_bytes int, start string, kept int"


def expected(rows):
    data = [(i, (text or "").encode()) for i, text, *_ in rows]
    windows = Counter(d[k : k + SPAN] for _, d in data for k in range(len(d) - SPAN + 1))
    out = []
    for i, d in data:
        gone = np.zeros(len(d), dtype=bool)
        for k in range(len(d) - SPAN + 1):
            if windows[d[k : k + SPAN]] > 1:
                gone[k : k + SPAN] = True
        kept = bytes(b for b, g in zip(d, gone, strict=True) if not g)
        out.append((i, len(d), int(gone.sum()), sum(g for g, _ in groupby(gone.tolist())), sha256(kept).hexdigest()))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)

    def prose(n):
        return "".join(rng.choice("abcdefgh éя\n") for _ in range(n))

    passage, line = prose(600), prose(120)
    texts = [None, "", "short", "short", prose(3000), passage, prose(50) + passage, passage[:199], passage[:200], passage[200:390] + "x"]
    # Parts of the passage that reach differently far to both sides of any place in it.
    texts += [prose(30) + passage[a : a + n] + prose(30) for a, n in [(rng.randrange(400), rng.randrange(150, 260)) for _ in range(60)]]
    texts += [prose(rng.randrange(90, 150)) + line + prose(rng.randrange(90, 150)) for _ in range(40)]
    texts += ["a" * 500, "b" * 200, "c" * 201, "ab" * 300, "-" * 150 + prose(80) + "-" * 150, prose(150) * 3, "é" * 99 + "z"]
    texts += [texts[4][100:320] + texts[4][90:310]]
    rows = [(i, text, 3, "extra", None) for i, text in enumerate(texts)]
    return [*rows, rows[10], (500, prose(400), None, None, None), (500, prose(400), None, None, None)]


def found(docs):
    return sorted((r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], sha256(r["kept"]).hexdigest()) for r in docs.collect())


@pytest.mark.parametrize("most", [5_000, 3])
def test_equals_brute_force(spark, rows, monkeypatch, most):
    monkeypatch.setattr(byte_dedup, "MOST_CONTEXTS", most)
    assert found(without_repeated_strings(spark.createDataFrame(rows, SCHEMA))) == expected(rows)


def test_very_long_text_and_no_documents(spark):
    rng = random.Random(4)
    long = "".join(rng.choices("abcdefghijklmnop", k=1_300_000))
    again = long[1_048_000:1_049_000]
    rows = [(1, long, None, None, None), (2, again, None, None, None)]
    got = {r["doc_id"]: r for r in without_repeated_strings(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (got[1]["n_removed"], got[1]["n_spans"], got[2]["kept"]) == (1000, 1, b"")
    assert bytes(got[1]["kept"]).decode() == long.replace(again, "")
    assert without_repeated_strings(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_suffixes_are_sorted_within_groups():
    rng = random.Random(6)
    data = bytes(rng.choices(b"ab", k=4000))
    starts = np.array(sorted(rng.sample(range(3900), 700)))
    groups = np.sort(np.array([rng.randrange(9) ** 2 for _ in starts]))
    ends = starts + np.array([rng.randrange(1, 60) for _ in starts])
    ranks = suffix_ranks(HashedText(data), starts, ends, groups)
    for group in set(groups.tolist()):
        own = np.flatnonzero(groups == group)
        suffixes = [data[starts[i] : ends[i]] for i in own]
        assert [suffixes[k] for k in np.argsort(ranks[own])] == sorted(suffixes)
        assert sorted(ranks[own].tolist()) == list(range(len(own)))


def test_no_part_in_common():
    one = np.array([0])
    assert len(repeated_parts(HashedText(b"abc"), one, one, one + 3, one, 2)) == 0
