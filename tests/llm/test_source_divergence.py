"""Source divergence against a plain count. All texts are made up for these tests."""

import random
import re
from collections import Counter

import pytest

from ordertrail.llm import source_divergence as module
from ordertrail.llm.source_divergence import source_divergence
from ordertrail.llm.vocabulary import build

SCHEMA = "doc_id bigint, text string, lang string, source string, n int, term string, kept int"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def expected(rows, listed):
    docs = [(lang or "", source or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))) for _, text, lang, source, *_ in rows]
    out = []
    for lang in {d[0] for d in docs}:
        mine = [d for d in docs if d[0] == lang]
        frequency = Counter(t for *_, terms in mine for t in set(terms))
        kept = sorted((t for t, n in frequency.items() if n >= 3), key=str.encode)

        def shares(some):
            count = Counter(t for *_, terms in some for t in terms)
            total = sum(count[t] for t in kept)
            return count, {t: 1 + 10**9 * (count[t] + 1) // (total + len(kept)) for t in kept}

        _, q = shares(mine)
        groups = {s: shares([d for d in mine if d[1] == s]) for s in {d[1] for d in mine}}
        for source, (count, p) in groups.items():
            pairs = [(-sum((p[t] - r[t]) ** 2 // r[t] for t in kept), s) for s, (_, r) in groups.items() if s != source]
            terms = [(-((p[t] - q[t]) ** 2 // q[t]), t) for t in kept if count[t] and p[t] > q[t]]
            for part, items in (("pair", pairs), ("term", terms)):
                items = sorted(items, key=lambda i: (i[0], i[1].encode()))[: listed if part == "term" else None]
                out += [(lang, source, part, item, -value, k + 1) for k, (value, item) in enumerate(items)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(9)
    words = ["Straße", "straße", "été", "Été", "ÉTÉ", "слово", "a", "ab", "abc", "Zebra", "zebra", "x1y", "don't", "\U0001f600", "ﬁn"]
    words += ["".join(rng.choice("abcde") for _ in range(rng.randint(1, 6))) for _ in range(400)]
    rows = []
    for i in range(160):
        source = rng.choice(["web", "books", "Web", "é", None])
        some = words[:: 1 + len(source or "")]
        text = rng.choice([" ", "_", "\n"]).join(rng.choice(some) for _ in range(rng.randint(0, 60)))
        rows.append((i, text, rng.choice(["en", "de", "en"]), source, 1, "extra", 2))
    rows += [(200, None, "en", "empty", 1, None, None), (201, "only once", "xx", "web", 1, None, None), (202, None, None, None, 1, None, None)]
    rows += [(203, "long word " * 30_000, "xx", "long", 1, None, None), rows[3], rows[3]]
    return rows


@pytest.mark.parametrize(("together", "at_once", "gathered", "block"), [(200_000, 2**25, 1_000_000, 512), (7, 900, 50, 10)])
def test_equals_plain_count(spark, rows, monkeypatch, together, at_once, gathered, block):
    for name, value in {"TERMS_TOGETHER": together, "BYTES_AT_ONCE": at_once, "GATHERED": gathered, "BLOCK": block, "LISTED": 30}.items():
        monkeypatch.setattr(module, name, value)
    got = source_divergence(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got)) == expected(rows, 30)


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_transducer_gives_places_in_order():
    terms = sorted({str(n).encode() for n in range(0, 5000, 3)} | {"été".encode(), b"a", b"ab", b"abc"})
    found = build(terms)
    assert [found.ordinal(t) for t in terms] == list(range(len(terms)))
    assert [found.term(i) for i in range(len(terms))] == terms
    assert {found.ordinal(t) for t in (b"", b"1", b"abcd", b"\xc3", b"4999999")} == {-1}
    # Numbers that end alike share their states.
    assert len(found.final) < 40
    assert build([]).ordinal(b"") == -1
