"""Surrogates of personal data. All names, numbers and addresses are made up for these tests."""

import pytest
from pyspark.sql import functions as F

from ordertrail.llm.private_data import other_number, replace_private_data

SCHEMA = "doc_id bigint, text string, n_entities int, found string"


def texts(spark, *given):
    docs = spark.createDataFrame([(i, t, 1, "extra") for i, t in enumerate(given)], SCHEMA)
    found = replace_private_data(docs, "key", count=None)
    assert found.columns == docs.columns
    return [r["text"] for r in sorted(found.collect(), key=lambda r: r["doc_id"])]


def valid(card):
    digits = [int(c) for c in card if c.isdigit()]
    return sum(d if i % 2 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0


def test_one_person_in_many_forms(spark):
    first, second, other, *rest = texts(
        spark,
        "Mr. John Smith, Mr John Smith, MR JOHN SMITH",
        "Mrs Anna Schmidt met Mrs Schmidt and Mr Schmidt.",
        "Ms Anna Schmidt",
        "Mrs Eva Roth, Mrs Ida Roth and Mrs Roth",
        None,
        "",
        "nobody",
    )
    a, b, c = first.split(", ")
    assert a.removeprefix("Mr. ") == b.removeprefix("Mr ") != "John Smith"
    assert c == "MR JOHN SMITH"
    anna, last = second.removesuffix(".").split(" met ")
    assert last.split(" and ")[0] == "Mrs " + anna.split(" ")[-1]
    assert last.split(" and ")[1].removeprefix("Mr ") not in (anna.split(" ")[-1], "Schmidt")
    assert other.removeprefix("Ms ") == anna.removeprefix("Mrs ")
    assert "Roth" not in rest[0]
    assert rest[1:] == [None, "", "nobody"]


def test_cards_stay_valid_and_addresses_keep_their_form(spark):
    card, wrong, ip = texts(spark, "4539 1488 0343 6467", "4539-1488-0343-6468", "from 10.0.0.255")
    assert valid("4539 1488 0343 6467") and valid(card) and card != "4539 1488 0343 6467"
    assert not valid(wrong) and wrong[4] == "-"
    assert card.replace(" ", "")[:15] == wrong.replace("-", "")[:15]
    octets = ip.removeprefix("from ").split(".")
    assert len(octets) == 4 and all(0 <= int(o) < 256 for o in octets) and ip != "from 10.0.0.255"


@pytest.mark.parametrize(("low", "high"), [(10, 10), (10, 100), (1, 7)])
def test_a_full_number_space_is_permuted(spark, low, high):
    numbers = spark.range(low * high).select("id", other_number(F.col("id"), F.lit(low), F.lit(high), "key").alias("other"))
    found = dict(map(tuple, numbers.collect()))
    assert sorted(found.values()) == list(range(low * high))
    assert all(a != b for a, b in found.items())


def test_no_documents(spark):
    assert replace_private_data(spark.createDataFrame([], SCHEMA), "key", count="n").isEmpty()


def test_many_names_stay_apart(spark):
    names = ["".join(chr(97 + n // 26**k % 26) for k in range(3)).capitalize() for n in range(3000)]
    found = texts(spark, *[f"Mr {name}" for name in names])
    assert len(set(found)) == len(names)
    assert not set(found) & {f"Mr {name}" for name in names}
