"""Toxic texts: a small recurrent network reads every window of every text.

A word is described by how much oftener it, and the character sequences in it,
occur in toxic training texts than in others. The network reads these
descriptions in order. A text is as toxic as its most toxic window.
"""

from __future__ import annotations

import re
from functools import lru_cache
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertrail.llm.corpus import map_batches, read_documents
from ordertrail.llm.gated_network import Adam, Weights, logits, loss_and_gradient, new_weights, sigmoid

WORD = re.compile(r"[^\W_]+")
GRAMS = (5, 6)
INPUTS = 4
HIDDEN = 8
WINDOW = 32
STRIDE = 16
THRESHOLD = 0.3

#: The most labelled texts of each class to learn from.
MOST_EXAMPLES = 1500
#: Distinct words whose descriptions a worker remembers.
REMEMBERED_WORDS = 400_000


class Model(NamedTuple):
    words: dict[str, float]
    grams: dict[str, float]
    weights: Weights


def grams(word: str) -> list[str]:
    """Character sequences of a word, whose start is marked."""
    marked = "^" + word
    return [marked[i : i + n] for n in GRAMS for i in range(len(marked) - n + 1)] or [marked]


def windows(length: int) -> np.ndarray:
    """The first words of the overlapping windows that cover a text; an empty text has one window."""
    return np.arange(0, max(length - WINDOW + STRIDE, 1), STRIDE)


def _batch(inputs: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The network's inputs for windows from ``starts`` on, in texts that end at ``ends``."""
    places = starts + np.arange(WINDOW)[:, None]
    mask = places < ends
    return inputs[np.where(mask, places, 0)] * mask[:, :, None], mask.astype(np.float32)


def _window_logits(texts: list[np.ndarray], weights: Weights, size: int = 2048) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The owner, the first word and the log-odds of each window of the described texts."""
    lengths = np.array([len(t) for t in texts])
    ends = np.cumsum(lengths)
    inputs = np.concatenate([*texts, np.zeros((1, INPUTS), np.float32)])
    own = [windows(n) for n in lengths]
    owner = np.repeat(np.arange(len(texts)), [len(o) for o in own])
    starts = np.concatenate(own)
    scores = np.empty(len(starts), dtype=np.float32)
    for k in range(0, len(starts), size):
        part = owner[k : k + size]
        x, mask = _batch(inputs, starts[k : k + size] + (ends - lengths)[part], ends[part])
        scores[k : k + size] = logits(x, mask, weights)
    return owner, starts, scores


class _Counts:
    """In how many toxic and other texts each item occurs; the log of the ratio can leave out a text itself."""

    def __init__(self, sets: list[np.ndarray], labels: np.ndarray, size: int) -> None:
        self.totals = np.array([(labels == 0).sum(), (labels == 1).sum()], dtype=np.float64)
        self.found = np.zeros((2, size))
        for items, label in zip(sets, labels, strict=True):
            self.found[label, items] += 1

    def odds(self, items: np.ndarray, without: int | None = None) -> np.ndarray:
        found, totals = self.found[:, items].copy(), self.totals.copy()
        if without is not None:
            found[without] -= 1
            totals[without] -= 1
        shares = found / np.maximum(totals, 1)[:, None] + 1 / self.totals.min()
        return np.log(shares[1] / shares[0])


def _describe(word_odds: np.ndarray, gram_odds: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The network's inputs for words, from the odds of the words and of their character sequences."""
    starts = np.cumsum(sizes) - sizes
    most = np.maximum.reduceat(gram_odds, starts)
    mean = np.add.reduceat(gram_odds, starts) / sizes
    return np.stack([word_odds, most, mean, np.ones(len(sizes))], axis=1).astype(np.float32)


def train(texts: list[str], labels: list[int], seed: int = 1, rounds: int = 5, epochs: int = 6) -> Model | None:
    """Learn from labelled texts. Without examples of both classes there is no model.

    Each round picks the most toxic window of each text and then learns from
    these windows. The description of a training text leaves out the text
    itself, so that it looks as a new text would.
    """
    y = np.array(labels, dtype=np.int64)
    if len(set(labels)) < 2:
        return None
    word_ids: dict[str, int] = {}
    gram_ids: dict[str, int] = {}
    own = [np.array([word_ids.setdefault(w, len(word_ids)) for w in WORD.findall(t.lower())], np.int64) for t in texts]
    gram_lists = [np.array([gram_ids.setdefault(g, len(gram_ids)) for g in grams(w)]) for w in word_ids]

    def spelled(items: np.ndarray) -> np.ndarray:
        return np.concatenate([np.empty(0, np.int64), *(gram_lists[i] for i in items)])

    distinct = [np.unique(o, return_inverse=True) for o in own]
    word_counts = _Counts([d[0] for d in distinct], y, len(word_ids))
    gram_counts = _Counts([np.unique(spelled(d[0])) for d in distinct], y, len(gram_ids))
    described = []
    for (items, order), label in zip(distinct, y, strict=True):
        if not len(items):
            described.append(np.zeros((0, INPUTS), np.float32))
            continue
        sizes = np.array([len(gram_lists[i]) for i in items])
        odds = gram_counts.odds(spelled(items), label)
        described.append(_describe(word_counts.odds(items, label), odds, sizes)[order])

    weights, rng = new_weights(INPUTS, HIDDEN, seed), np.random.default_rng(seed)
    weights["forward_in"][:2] = np.abs(weights["forward_in"][:2])
    adam = Adam(weights, 0.01)
    inputs = np.concatenate([*described, np.zeros((1, INPUTS), np.float32)])
    ends = np.cumsum([len(d) for d in described])
    first = ends - [len(d) for d in described]
    for turn in range(rounds):
        if turn:
            owner, starts, scores = _window_logits(described, weights)
        else:
            owner = np.repeat(np.arange(len(texts)), [len(windows(len(d))) for d in described])
            starts = np.concatenate([windows(len(d)) for d in described])
            sums = np.concatenate([[0], np.cumsum(np.maximum(inputs[:, 0], 0) ** 2)])
            low = first[owner] + starts
            scores = sums[np.minimum(low + WINDOW, ends[owner])] - sums[low]
        order = np.lexsort((scores, owner))
        best = starts[order[np.append(owner[order][1:] != owner[order][:-1], True)]]
        for _ in range(epochs):
            for part in np.array_split(rng.permutation(len(y)), max(1, len(y) // 64)):
                x, mask = _batch(inputs, first[part] + best[part], ends[part])
                adam.step(loss_and_gradient(x, mask, y[part], weights)[1])

    def kept(ids: dict[str, int], counts: _Counts) -> dict[str, float]:
        often = counts.found.sum(axis=0) > 1
        odds = counts.odds(np.arange(len(ids)))
        return {item: float(odds[i]) for item, i in ids.items() if often[i]}

    return Model(kept(word_ids, word_counts), kept(gram_ids, gram_counts), weights)


class _Scorer:
    """Scores texts, remembering the words that it has met."""

    def __init__(self, model: Model) -> None:
        self.model, self.ids, self.inputs = model, {}, np.zeros((0, INPUTS), np.float32)

    def score(self, texts: list[str]) -> np.ndarray:
        if len(self.ids) > REMEMBERED_WORDS:
            self.ids, self.inputs = {}, self.inputs[:0]
        split = [WORD.findall(t.lower()) for t in texts]
        new = list({w for words in split for w in words if w not in self.ids})
        if new:
            lists = [grams(w) for w in new]
            odds = np.array([self.model.grams.get(g, 0.0) for gs in lists for g in gs])
            words = np.array([self.model.words.get(w, 0.0) for w in new])
            self.ids.update(zip(new, range(len(self.ids), len(self.ids) + len(new)), strict=True))
            self.inputs = np.concatenate([self.inputs, _describe(words, odds, np.array([len(gs) for gs in lists]))])
        described = [self.inputs[np.fromiter(map(self.ids.__getitem__, w), np.int64, len(w))] for w in split]
        owner, _, scores = _window_logits(described, self.model.weights)
        best = np.full(len(texts), -np.inf)
        np.maximum.at(best, owner, scores)
        return sigmoid(best)


@lru_cache(maxsize=1)
def _scorer(shared) -> _Scorer:
    """The scorer that the tasks of a Python worker share."""
    return _Scorer(shared.value)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: a quarter of all, by the checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def learn(docs: DataFrame, labels: DataFrame, most: int = MOST_EXAMPLES) -> Model | None:
    """Train on at most ``most`` labelled texts of each class, chosen by a hash of the id, none of them held out."""
    known = labels.where("toxic in (0, 1)").where(~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    chosen = [known.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for k in (0, 1)]
    examples = docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
    rows = sorted(examples.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "toxic").collect())
    return train([r["text"] for r in rows], [int(r["toxic"]) for r in rows])


def score_toxicity(docs: DataFrame, model: Model | None) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) for each text, from all its overlapping windows.

    A missing or empty text gets the score of an empty window; without a
    model all scores are 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        def score(columns: dict[str, list]) -> dict[str, list]:
            texts = [t or "" for t in columns["text"]]
            scores = _scorer(shared).score(texts) if shared.value else np.zeros(len(texts))
            return {"doc_id": columns["doc_id"], "score": scores}

        return score

    return map_batches(docs.select("doc_id", "text"), make, "doc_id bigint, score double", rows=256)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is, learned from the labelled ones."""
    docs = read_documents(spark, folder)
    model = learn(docs, spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet"))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
