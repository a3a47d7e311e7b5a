"""Sorting suffixes by hashes: common extensions of many pairs of places in a text, found by binary search."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from ordertrail.llm.hashing import mixed

#: An odd factor and its inverse modulo 2**64.
FACTOR = 0xC2B2AE3D27D4EB4F
INVERSE = pow(FACTOR, -1, 2**64)

#: A number for each byte.
NUMBERS = mixed(np.arange(1, 257, dtype=np.uint64))


@lru_cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = (np.cumprod(np.full(size, f, dtype=np.uint64)) for f in (FACTOR, INVERSE))
    return up, down


class HashedText:
    """Bytes with prefix sums of a polynomial modulo 2**64, from which any part can be hashed."""

    def __init__(self, data: bytes) -> None:
        self.data = data
        self.bytes = np.frombuffer(data, dtype=np.uint8)
        up, self.down = _powers(1 << len(data).bit_length())
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(NUMBERS[self.bytes] * up[: len(data)], out=self.sums[1:])

    def hashes(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        return (self.sums[start + length] - self.sums[start]) * self.down[start]

    def windows(self, size: int) -> np.ndarray:
        """The hashes of all windows of ``size`` bytes."""
        return (self.sums[size:] - self.sums[:-size]) * self.down[: len(self.data) - size + 1]

    def common_after(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many bytes from each of two places on are equal, ``most`` at most."""
        return _longest(lambda some, size: self.hashes(a[some], size) == self.hashes(b[some], size), most)

    def common_before(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many bytes before each of two places are equal, ``most`` at most."""
        return _longest(lambda some, size: self.hashes(a[some] - size, size) == self.hashes(b[some] - size, size), most)


def _longest(equal, most: np.ndarray) -> np.ndarray:
    """The largest sizes up to ``most`` at which places are ``equal``, as they are at all smaller sizes."""
    found = np.zeros(len(most), dtype=np.int64)
    step = 1 << int(most.max(initial=0)).bit_length()
    while step := step >> 1:
        some = np.flatnonzero(found + step <= most)
        longer = some[equal(some, found[some] + step)]
        found[longer] += step
    return found


def suffix_ranks(text: HashedText, starts: np.ndarray, ends: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """The place of each suffix in the order of its group, from 0 on; ``groups`` are numbers in ascending order.

    A merge sort of all groups at once. In each round, every suffix looks up
    its place in the sorted run next to its own by binary search. To compare
    two suffixes takes a logarithmic number of steps: their common extension
    is found by hashes, and the byte after it decides.
    """
    first = np.searchsorted(groups, groups)
    size = np.searchsorted(groups, groups, side="right") - first
    rank = np.arange(len(starts)) - first
    order = np.arange(len(starts))

    def before(a: np.ndarray, b: np.ndarray, ties: np.ndarray) -> np.ndarray:
        """Whether suffixes ``a`` come before ``b``; equal ones do where ``ties`` says so."""
        most = np.minimum(ends[a] - starts[a], ends[b] - starts[b])
        same = text.common_after(starts[a], starts[b], most)
        places = [starts[s] + same for s in (a, b)]
        bytes_ = [text.bytes[np.minimum(p, ends[s] - 1)].astype(np.int64) for p, s in zip(places, (a, b), strict=True)]
        x, y = (np.where(p < ends[s], byte, -1) for p, s, byte in zip(places, (a, b), bytes_, strict=True))
        return np.where(x == y, ties, x < y)

    width = 1
    while len(some := np.flatnonzero(size > width)):
        run = rank[some] // width
        right = run % 2 == 1
        beside = np.minimum((run ^ 1) * width, size[some])
        low, high = beside.copy(), np.minimum(beside + width, size[some])
        while len(open_ := np.flatnonzero(low < high)):
            middle = (low[open_] + high[open_]) // 2
            less = before(order[first[some[open_]] + middle], some[open_], right[open_])
            low[open_[less]] = middle[less] + 1
            high[open_[~less]] = middle[~less]
        rank[some] = rank[some] - right * width + low - beside
        order[first[some] + rank[some]] = some
        width *= 2
    return rank


def repeated_parts(text: HashedText, anchors: np.ndarray, low: np.ndarray, high: np.ndarray, groups: np.ndarray, span: int):
    """Parts of at least ``span`` bytes around an anchor that are also around another one of its group.

    ``low`` and ``high`` bound the bytes that belong to each anchor. Returns the
    number of the anchor, the first byte and the length of each part.

    Of all anchors that agree on some bytes before them, the neighbours in the
    order of suffixes agree longest on what follows. So each round compares
    neighbours only, then splits the anchors by one byte more before them than
    all have in common. Matches are verified byte by byte.
    """
    rank = suffix_ranks(text, anchors, high, groups)
    items, classes = np.lexsort((rank, groups)), np.sort(groups)
    found = []
    while len(items) > 1:
        pairs = np.flatnonzero(classes[1:] == classes[:-1])
        a, b = items[pairs], items[pairs + 1]
        before = text.common_before(anchors[a], anchors[b], np.minimum(anchors[a] - low[a], anchors[b] - low[b]))
        after = text.common_after(anchors[a], anchors[b], np.minimum(high[a] - anchors[a], high[b] - anchors[b]))
        for k in np.flatnonzero(before + after >= span).tolist():
            size = int(before[k] + after[k])
            places = [int(anchors[s[k]] - before[k]) for s in (a, b)]
            if text.data[places[0] : places[0] + size] == text.data[places[1] : places[1] + size]:
                found += [(int(a[k]), places[0], size), (int(b[k]), places[1], size)]
        if not len(pairs):
            break
        _, number = np.unique(classes, return_inverse=True)
        shared = np.full(number.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(shared, number[pairs], before)
        more = shared[number] + 1
        some = np.flatnonzero((shared[number] < np.iinfo(np.int64).max) & (more <= anchors[items] - low[items]))
        items, number, more = items[some], number[some], more[some]
        split = text.hashes(anchors[items] - more, more)
        order = np.lexsort((rank[items], split, number))
        items, number, split = items[order], number[order], split[order]
        classes = np.cumsum(np.concatenate([[0], (number[1:] != number[:-1]) | (split[1:] != split[:-1])])[: len(items)])
    return np.array(found, dtype=np.int64).reshape(-1, 3)
