"""Quality rules: each rule is evaluated once, and policies choose among the outcomes.

The ledger keeps the measurements of each document and one bit per rule that
it fails. A policy is a set of rules, stored as a bit mask, so that changing a
policy or asking what a rule costs never reads the texts again.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertrail.llm.corpus import let, read_documents, words

SYMBOLS = "[#*$%&|<>]"
VISIBLE = "[^\\x20\\x09-\\x0D]"
WINDOW = 5


class Rule(NamedTuple):
    name: str
    fails: Callable[[], Column]


def _share(part: str, whole: str, percent: int) -> Callable[[], Column]:
    """Fails when ``part`` is over ``percent`` percent of ``whole``."""
    return lambda: F.col(part) * 100 > F.col(whole) * percent


#: A rule's place in this list is its bit in the ledger; add new rules at the end.
RULES = [
    Rule("few_words", lambda: F.col("n_words") < 10),
    Rule("repeated_windows", _share("n_repeat_words", "n_words", 20)),
    Rule("symbols", _share("n_symbols", "n_words", 10)),
    Rule("repeated_lines", _share("n_dup_lines", "n_lines", 50)),
    Rule("exclamations", _share("n_exclamations", "n_words", 30)),
    Rule("short_words", lambda: F.col("word_chars") < F.col("n_words") * 2),
]

#: Rules that each version of the policy applies.
POLICIES = {
    "1": ("few_words", "repeated_windows"),
    "2": ("few_words", "repeated_windows", "symbols", "repeated_lines", "exclamations", "short_words"),
}

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_exclamations"]


def mask(version: str) -> int:
    """The rules of a policy as a bit mask."""
    return sum(1 << i for i, rule in enumerate(RULES) if rule.name in POLICIES[version])


def _repeated_words(tokens: Column) -> Column:
    """Words that lie in a window of five words found at least twice in the text."""

    def covered(starts: Column) -> Column:
        steps = F.transform(
            starts, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - p, F.lit(WINDOW)))
        )
        return F.aggregate(steps, F.lit(0), lambda total, n: total + n)

    def repeated(windows: Column) -> Column:
        placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(s: Column) -> Column:
            same = F.filter(
                s,
                lambda x, i: F.coalesce(x["h"] == F.get(s, i - 1)["h"], F.lit(False))
                | F.coalesce(x["h"] == F.get(s, i + 1)["h"], F.lit(False)),
            )
            return F.sort_array(F.transform(same, lambda x: x["i"]))

        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(
            let(let(placed, starts), covered)
        )

    def windows(hashes: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(hashes) - WINDOW)
        return F.transform(places, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(WINDOW)]))

    return F.when(F.size(tokens) <= WINDOW, F.lit(0)).otherwise(
        let(let(F.transform(tokens, lambda w: F.xxhash64(w)), windows), repeated)
    )


def _measures(text: Column) -> Column:
    tokens = let(
        words(text),
        lambda w: F.struct(
            F.size(w).alias("n_words"),
            F.length(F.array_join(w, "")).alias("word_chars"),
            _repeated_words(w).alias("n_repeat_words"),
        ),
    )
    lines = let(
        F.filter(F.split(text, "\n"), lambda x: x.rlike(VISIBLE)),
        lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")),
    )
    return F.struct(
        tokens.alias("tokens"),
        lines.alias("lines"),
        F.regexp_count(text, F.lit(SYMBOLS)).alias("n_symbols"),
        F.regexp_count(text, F.lit("!")).alias("n_exclamations"),
    )


def ledger(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The measurements of each document and the bits of the rules that it fails.

    Returns the columns ``keep`` (``doc_id`` alone by default) packed in
    ``document``, the measurements as bigint, and ``failed``, a bigint with
    bit *i* set when rule *i* fails. Each document is judged within its row;
    nothing is shuffled. A missing text counts as empty and so has no words.
    """
    kept = F.struct(*[F.col(c) for c in keep or ["doc_id"]]).alias("document")
    measured = docs.select(kept, _measures(F.coalesce(F.col("text"), F.lit(""))).alias("m"))
    values = {name: F.col(f"m.{name}") for name in ("n_symbols", "n_exclamations")}
    values |= {name: F.col(f"m.tokens.{name}") for name in ("n_words", "word_chars", "n_repeat_words")}
    values |= {name: F.col(f"m.lines.{name}") for name in ("n_lines", "n_dup_lines")}
    flat = measured.select("document", *[values[name].cast("bigint").alias(name) for name in MEASURES])
    bits = [F.when(rule.fails(), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES)]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return flat.select("*", failed.cast("bigint").alias("failed"))


def passes(version: str) -> Column:
    """Whether a row of the ledger passes a policy."""
    return F.col("failed").bitwiseAND(F.lit(mask(version))) == 0


def ablations(entries: DataFrame, version: str) -> DataFrame:
    """What each rule of a policy rejects, and what it alone rejects.

    Returns ``rule``, ``n_failed`` (documents that fail the rule) and
    ``n_only`` (documents that would pass without it), from the bits alone.
    The ledger is first counted by its distinct bit patterns.
    """
    patterns = entries.groupBy(F.col("failed").bitwiseAND(F.lit(mask(version))).alias("failed")).count()
    rules = F.array(
        *[
            F.struct(F.lit(rule.name).alias("rule"), F.lit(1 << i).cast("bigint").alias("bit"))
            for i, rule in enumerate(RULES)
            if rule.name in POLICIES[version]
        ]
    )
    each = patterns.select("failed", "count", F.inline(rules))
    return each.groupBy("rule").agg(
        F.sum(F.when(F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("failed") == F.col("bit"), F.col("count")).otherwise(0)).alias("n_only"),
    )


def well_formed(docs: DataFrame, version: str = "2") -> DataFrame:
    """The documents that pass a policy, with all their columns."""
    return ledger(docs, docs.columns).where(passes(version)).select("document.*")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and the verdict of the current policy for each document."""
    return ledger(read_documents(spark, folder)).select(
        "document.doc_id",
        *MEASURES[:5],
        (~passes("1")).alias("base_failed"),
        (passes("1") & passes("2")).alias("kept"),
        "failed",
    )
