"""Duplicate detection against brute force. All texts are made up for these tests."""

import random
import re
from hashlib import sha256

import pytest

from ordertrail.llm.exact_dedup import exact_duplicates
from ordertrail.llm.line_dedup import without_repeated_lines
from ordertrail.llm.near_duplicates import first_of_each_group, near_duplicates, prefix_length
from ordertrail.llm.span_dedup import deduplicated_spans, without_repeated_spans

SCHEMA = "doc_id bigint, text string, found int, id string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)

    def prose(n):
        return " ".join(rng.choice("abcdefghij") + str(rng.randrange(300)) for _ in range(n))

    passage, long = prose(70), prose(200)
    edited = long.split(" ")
    edited[100] = "other"
    texts = [long, long, long.replace(" ", "  \n"), " ".join(edited), prose(30) + " " + passage, passage, None, "", "one", "one"]
    texts += [f"{prose(20)} {passage[5:]} {prose(9)}", "x " * 120, prose(3000)]
    return [(i + 1, t, 7, "extra") for i, t in enumerate(texts)]


def test_exact_duplicates(spark, rows):
    got = {r["doc_id"]: r for r in exact_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    squeezed = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t, *_ in rows}
    for i, text in squeezed.items():
        group = [j for j, other in squeezed.items() if other == text]
        expected = (min(group), len(group), i == min(group), sha256(text.encode()).hexdigest())
        assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"], got[i]["text_sha256"]) == expected


def test_repeated_passages(spark, rows):
    got = {r["doc_id"]: r for r in without_repeated_spans(spark.createDataFrame(rows, SCHEMA)).collect()}
    first = {}
    for i, text, *_ in rows:
        words = WORD.findall(text or "")
        gone = set()
        for k in range(len(words) - 49):
            if first.setdefault(tuple(words[k : k + 50]), i) < i:
                gone.update(range(k, k + 50))
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        assert (got[i]["n_words"], got[i]["n_removed"], got[i]["kept"]) == (len(words), len(gone), kept)
    assert got[6]["kept"] == ""


def test_near_duplicates(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    got = {r["doc_id"]: r for r in near_duplicates(docs).collect()}
    sets = {}
    for i, text, *_ in rows:
        w = WORD.findall(text or "")
        sets[i] = frozenset(tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))) if w else frozenset()
    for i, own in sets.items():
        links = [s for s in set(sets.values()) if own and s != own and len(own & s) >= 0.8 * len(own | s)]
        assert (got[i]["class_id"], got[i]["n_links"]) == (min(j for j in sets if sets[j] == own), len(links))
    assert {got[i]["group_id"] for i in (1, 2, 3, 4)} == {1}
    kept = first_of_each_group(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {r["group_id"] for r in got.values()}


def test_forest_is_deep_enough():
    length = prefix_length(20, 8, 0.8, 0.9999)
    assert 1 - (1 - 0.8**length) ** 20 >= 0.9999 > 1 - (1 - 0.8 ** (length + 1)) ** 20


def test_repeated_lines(spark):
    texts = [(1, "a\nb\nc\nd"), (2, "x\n b \n\nc\nd\ny"), (3, "b\nc"), (4, None), (None, ""), (5, "q\nr\ns\nq\nr\ns\nt")]
    docs = spark.createDataFrame([(i, t, 7, "extra") for i, t in texts], SCHEMA)
    got = {r["doc_id"]: (r["text"], r["n_removed"], r["found"]) for r in without_repeated_lines(docs).collect()}
    assert got == {
        1: ("a\nb\nc\nd", 0, 7),
        2: ("x\ny", 3, 7),
        3: ("b\nc", 0, 7),
        4: (None, 0, 7),
        None: ("", 0, 7),
        5: ("q\nr\ns\nt", 3, 7),
    }


def test_long_repeated_lines(spark):
    long, first, second = (" ".join(f"{c}{i}" for i in range(n)) for c, n in (("l", 60), ("f", 20), ("s", 30)))
    texts = [f"a\n{long}\nb\n{first}\n{second}\nc", f"x\n {long} \ny\n{first}\nz", f"{first}\n{second}", f"{long}\nb\nq\n{long}"]
    texts += [f"{second}\n{first}", f"new\n{long}\nnew\nnew"]
    docs = spark.createDataFrame([(i, t, 7, "extra") for i, t in enumerate(texts)], SCHEMA)
    got = {r["doc_id"]: (r["text"], r["n_removed"]) for r in without_repeated_lines(docs).collect()}
    assert got == {
        0: (texts[0], 0),
        1: (f"x\ny\n{first}\nz", 1),
        2: ("", 2),
        3: ("q", 3),
        4: (texts[4], 0),
        5: ("new\nnew\nnew", 1),
    }


def test_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([], SCHEMA)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    for operator in (exact_duplicates, near_duplicates, without_repeated_lines):
        assert operator(docs).isEmpty()
    assert deduplicated_spans(spark, str(tmp_path)).isEmpty()
