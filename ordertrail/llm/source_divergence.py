"""Source divergence: how far the sources of a language are apart in their words, and which words set them apart."""

from __future__ import annotations

import pickle
import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertrail.llm.corpus import read_documents, stored
from ordertrail.llm.vocabulary import Vocabulary, build

#: Letters of A to Z and characters beyond ASCII, in UTF-8 after A to Z are in lower case.
TERM = re.compile(rb"[a-z\x80-\xff]+")

#: A term is kept if this many documents of its language have it.
DOCUMENTS = 3

#: Shares are whole numbers of this unit.
UNIT = 1_000_000_000

#: How many terms are listed for each source.
LISTED = 200

#: Terms of one transducer, and bytes of transducers that are broadcast at once; more take more passes.
TERMS_TOGETHER = 200_000
BYTES_AT_ONCE = 2**25

#: Counts that a task gathers before it passes them on.
GATHERED = 1_000_000

#: Terms whose shares are compared at once.
BLOCK = 512

FREQUENCIES = pa.schema({"lang": pa.string(), "term": pa.string(), "n": pa.int64()})
COUNTS = pa.schema({"lang": pa.string(), "source": pa.string(), "ordinal": pa.int64(), "n": pa.int64()})
ITEMS = pa.schema({"lang": pa.string(), "ordinal": pa.int64(), "item": pa.string()})
DISTANCES = pa.schema({"lang": pa.string(), "source": pa.string(), "item": pa.string(), "value": pa.int64()})


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, str, list[bytes]]]:
    """Language, source and terms of each text."""
    for batch in batches:
        texts = batch["text"].cast(pa.large_binary())
        for lang, source, text in zip(batch["lang"], batch["source"], texts, strict=True):
            yield lang.as_py(), source.as_py(), TERM.findall(text.as_py().lower())


def _batch(schema: pa.Schema, *columns: Sequence) -> pa.RecordBatch:
    """Columns as a batch; terms may be given as bytes."""
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types, strict=True)], schema=schema)


def kept_terms(texts: DataFrame) -> DataFrame:
    """``lang`` and ``term`` of the terms that enough documents of the language have."""

    def count(batches: Iterator[pa.RecordBatch], most: int = GATHERED) -> Iterator[pa.RecordBatch]:
        found: dict[str, Counter] = defaultdict(Counter)
        for lang, _, terms in _rows(batches):
            found[lang].update(set(terms))
            if sum(map(len, found.values())) > most:
                yield from passed(found)
                found.clear()
        yield from passed(found)

    def passed(found: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for lang, terms in found.items():
            yield _batch(FREQUENCIES, [lang] * len(terms), list(terms), list(terms.values()))

    counts = texts.mapInArrow(count, "lang string, term string, n bigint")
    return counts.groupBy("lang", "term").agg(F.sum("n").alias("n")).where(F.col("n") >= DOCUMENTS).select("lang", "term")


def transducers(terms: DataFrame) -> DataFrame:
    """The terms of each language in transducers of a bounded size: ``lang``, ``first``, ``terms`` and ``packed``."""

    def make(batches: Iterator[pa.RecordBatch], most: int = TERMS_TOGETHER) -> Iterator[pa.RecordBatch]:
        lang, some = None, []
        for row in (r for b in batches for r in zip(b["lang"].to_pylist(), b["term"].to_pylist(), strict=True)):
            if some and (row[0] != lang or len(some) == most):
                yield packed(lang, some)
                some = []
            lang = row[0]
            some.append(row[1].encode())
        if some:
            yield packed(lang, some)

    def packed(lang: str, some: list[bytes]) -> pa.RecordBatch:
        row = {"lang": lang, "first": some[0].decode(), "terms": len(some), "packed": pickle.dumps(tuple(build(some)))}
        return pa.RecordBatch.from_pylist([row])

    parts = int(terms.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = terms.repartitionByRange(parts, "lang", "term").sortWithinPartitions("lang", "term")
    return ranges.mapInArrow(make, "lang string, first string, terms bigint, packed binary")


class Ordinals(dict):
    """The place of terms among all kept ones of a language, -1 for others; remembers what was asked for."""

    def __init__(self, parts: list[tuple[bytes, int, Vocabulary]]) -> None:
        self.firsts = [first for first, *_ in parts]
        self.parts = [(before, vocabulary) for _, before, vocabulary in parts]

    def __missing__(self, term: bytes) -> int:
        if len(self) >= GATHERED:
            self.clear()
        part = bisect_right(self.firsts, term) - 1
        before, vocabulary = self.parts[part] if part >= 0 else (0, None)
        place = vocabulary.ordinal(term) if vocabulary else -1
        value = self[term] = before + place if place >= 0 else -1
        return value


def term_counts(texts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """How often each source has each kept term: ``lang``, ``source``, ``ordinal`` and ``n``.

    The texts run through the transducers, which are broadcast. When these are
    larger than ``BYTES_AT_ONCE``, each pass takes a part of them.
    """
    size = F.length("packed").alias("size")
    parts = vocabulary.select("lang", "first", "terms", size).orderBy("lang", "first").collect()
    passes: dict[int, dict[tuple[str, str], int]] = defaultdict(dict)
    before: Counter = Counter()
    for part, end in zip(parts, accumulate(p["size"] for p in parts), strict=True):
        passes[end // BYTES_AT_ONCE][part["lang"], part["first"]] = before[part["lang"]]
        before[part["lang"]] += part["terms"]
    counts = [_counted(texts, vocabulary, places) for places in passes.values()]
    empty = texts.sparkSession.createDataFrame([], "lang string, source string, ordinal bigint, n bigint")
    return reduce(DataFrame.union, counts, empty).groupBy("lang", "source", "ordinal").agg(F.sum("n").alias("n"))


def _counted(texts: DataFrame, vocabulary: DataFrame, places: dict[tuple[str, str], int]) -> DataFrame:
    """Counts of the terms of those transducers that ``places`` names, with the terms before each."""
    low, high = min(places), max(places)
    key = F.struct("lang", "first")
    chosen = vocabulary.where((key >= F.struct(*map(F.lit, low))) & (key <= F.struct(*map(F.lit, high))))
    found = [(r["lang"], r["first"].encode(), places[r["lang"], r["first"]], bytes(r["packed"])) for r in chosen.collect()]
    shared = texts.sparkSession.sparkContext.broadcast(sorted(found))

    def count(batches: Iterator[pa.RecordBatch], most: int = GATHERED) -> Iterator[pa.RecordBatch]:
        parts = defaultdict(list)
        for lang, first, before, packed in shared.value:
            parts[lang].append((first, before, Vocabulary(*pickle.loads(packed))))
        ordinals = {lang: Ordinals(some) for lang, some in parts.items()}
        counts: dict[tuple[str, str], Counter] = defaultdict(Counter)
        for lang, source, terms in _rows(batches):
            if lang in ordinals:
                counts[lang, source].update(terms)
            if sum(map(len, counts.values())) > most:
                yield from passed(counts, ordinals)
                counts.clear()
        yield from passed(counts, ordinals)

    def passed(counts: dict[tuple[str, str], Counter], ordinals: dict[str, Ordinals]) -> Iterator[pa.RecordBatch]:
        for (lang, source), terms in counts.items():
            place = np.fromiter(map(ordinals[lang].__getitem__, terms), np.int64, len(terms))
            n, kept = np.fromiter(terms.values(), np.int64, len(terms)), place >= 0
            size = int(kept.sum())
            yield _batch(COUNTS, pa.repeat(lang, size), pa.repeat(source, size), place[kept], n[kept])

    return texts.mapInArrow(count, "lang string, source string, ordinal bigint, n bigint")


def _named(listed: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """The terms at the listed places, in ``item``, from the transducers that hold them."""
    earlier = Window.partitionBy("lang").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    parts = vocabulary.select("lang", "first", "terms", F.coalesce(F.sum("terms").over(earlier), F.lit(0)).alias("before"))
    places = listed.select("lang", "ordinal").distinct().join(parts, "lang")
    places = places.where("ordinal >= before AND ordinal < before + terms").groupBy("lang", "first", "before")
    wanted = places.agg(F.collect_list("ordinal").alias("ordinals")).join(vocabulary, ["lang", "first"])

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (b.slice(i, 1).to_pylist()[0] for b in batches for i in range(len(b))):
            terms = Vocabulary(*pickle.loads(row["packed"]))
            items = [terms.term(o - row["before"]) for o in row["ordinals"]]
            yield _batch(ITEMS, pa.repeat(row["lang"], len(items)), row["ordinals"], items)

    return wanted.select("lang", "before", "ordinals", "packed").mapInArrow(name, "lang string, ordinal bigint, item string")


def _share(n: Column, total: Column, kept: Column) -> Column:
    """The share of a term with one occurrence added to each, in whole units from 1 on; exact at any size."""
    wide = [F.lit(UNIT).cast("decimal(10,0)") * (n + 1).cast("decimal(20,0)"), (total + kept).cast("decimal(20,0)")]
    return F.call_function("div", *wide) + 1


def _block_distances(shares: pa.Table, sources: pa.Table) -> pa.Table:
    """For each two sources, the summed distance over the terms of one block."""
    names = sources["source"].to_pylist()
    row = {name: i for i, name in enumerate(names)}
    first, width = sources["first"][0].as_py(), sources["width"][0].as_py()
    p = np.repeat(np.array(sources["absent"])[:, None], width, axis=1)
    p[[row[s] for s in shares["source"].to_pylist()], np.array(shares["ordinal"]) - first] = np.array(shares["p"])
    values = [((own - p) ** 2 // p).sum(axis=1) for own in p]
    langs, own = sources["lang"].to_pylist() * len(names), [name for name in names for _ in names]
    return pa.Table.from_batches([_batch(DISTANCES, langs, own, names * len(names), np.concatenate(values))])


def source_divergence(docs: DataFrame) -> DataFrame:
    """How the words of each source differ from those of the other sources, and of all, in its language.

    ``docs`` has the columns ``lang``, ``source`` and ``text``; missing values
    count as empty ones, and repeated rows as further documents. Terms are runs
    of letters, A to Z in lower case. A language keeps those that ``DOCUMENTS``
    of its documents have. The distance between two shares p and q of a term
    is (p - q)² / q, rounded down.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. In
    part ``pair`` the items are the other sources of the language, with the
    distance summed over all kept terms. In part ``term`` they are the
    ``LISTED`` terms that the source has more often than its language, with
    their distance. Higher values rank first, then items in the order of their
    bytes.
    """
    texts = _texts(docs)
    terms = stored(kept_terms(texts), "kept-terms")
    vocabulary = stored(transducers(terms), "transducers")
    counts = stored(term_counts(texts, vocabulary), "term-counts")

    kept = vocabulary.groupBy("lang").agg(F.sum("terms").alias("kept"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(kept, "lang", "left")
    sources = stored(sources.na.fill(0, ["total", "kept"]), "sources")
    shares = counts.join(sources, ["lang", "source"]).select(
        "lang", "source", "ordinal", _share(F.col("n"), F.col("total"), F.col("kept")).alias("p")
    )

    blocks = F.explode(F.sequence(F.lit(0), F.call_function("div", F.col("kept") - 1, F.lit(BLOCK)))).alias("block")
    absent = _share(F.lit(0), F.col("total"), F.col("kept")).alias("absent")
    first, width = F.col("block") * BLOCK, F.least(F.lit(BLOCK), F.col("kept") - F.col("block") * BLOCK)
    blocked = sources.where("kept > 0").select("lang", "source", "kept", absent, blocks)
    blocked = blocked.select("lang", "source", "absent", "block", first.alias("first"), width.alias("width"))
    dealt = shares.withColumn("block", F.call_function("div", F.col("ordinal"), F.lit(BLOCK)))
    distances = (
        dealt.groupBy("lang", "block")
        .cogroup(blocked.groupBy("lang", "block"))
        .applyInArrow(_block_distances, "lang string, source string, item string, value bigint")
    )
    distances = distances.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    others = sources.select("lang", F.col("source").alias("item"))
    pairs = sources.select("lang", "source").join(others, "lang").where("source != item")
    pairs = pairs.join(distances, ["lang", "source", "item"], "left").na.fill(0, ["value"])
    group = Window.partitionBy("lang", "source")
    pairs = pairs.withColumn("rank", F.row_number().over(group.orderBy(F.desc("value"), "item")))

    whole = sources.groupBy("lang", "kept").agg(F.sum("total").alias("total"))
    common = counts.groupBy("lang", "ordinal").agg(F.sum("n").alias("n")).join(whole, "lang")
    common = common.select("lang", "ordinal", _share(F.col("n"), F.col("total"), F.col("kept")).alias("q"))
    more = shares.join(common, ["lang", "ordinal"]).where("p > q").withColumn("value", F.expr("(p - q) * (p - q) div q"))
    listed = more.withColumn("rank", F.row_number().over(group.orderBy(F.desc("value"), "ordinal")))
    listed = stored(listed.where(F.col("rank") <= LISTED).select("lang", "source", "ordinal", "value", "rank"), "listed-terms")
    listed = listed.join(_named(listed, vocabulary), ["lang", "ordinal"])

    columns = ["lang", "source", F.col("part"), "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).select(columns).union(listed.withColumn("part", F.lit("term")).select(columns))


def corpus_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """The divergence of the sources of all documents."""
    return source_divergence(read_documents(spark, folder))
