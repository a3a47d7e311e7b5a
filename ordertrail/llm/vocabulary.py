"""A sorted vocabulary as a minimal acyclic transducer, which maps each term to its place in the order."""

from __future__ import annotations

from array import array
from bisect import bisect_right
from collections.abc import Iterable
from os.path import commonprefix
from typing import NamedTuple


class Vocabulary(NamedTuple):
    """States are numbered; the arcs of state ``s`` are at ``first[s]`` to ``first[s + 1]``.

    An arc has a byte in ``labels``, a state in ``targets``, and in ``before``
    the number of terms that come earlier than all that follow it.
    """

    first: array
    final: bytes
    labels: bytes
    targets: array
    before: array

    def ordinal(self, term: bytes) -> int:
        """How many terms of the vocabulary come before ``term``; -1 if it isn't one of them."""
        state, place = len(self.final) - 1, 0
        for label in term:
            arc = self.labels.find(label, self.first[state], self.first[state + 1])
            if arc < 0:
                return -1
            place += self.before[arc]
            state = self.targets[arc]
        return place if self.final[state] else -1

    def term(self, ordinal: int) -> bytes:
        """The term that ``ordinal`` others come before."""
        state, found = len(self.final) - 1, bytearray()
        while ordinal or not self.final[state]:
            arc = bisect_right(self.before, ordinal, self.first[state], self.first[state + 1]) - 1
            ordinal -= self.before[arc]
            found.append(self.labels[arc])
            state = self.targets[arc]
        return bytes(found)


def build(terms: Iterable[bytes]) -> Vocabulary:
    """The transducer of terms that come in ascending order, each once.

    Only the states along the last term can still change. Once a term leaves
    them, they are merged with equal ones; so the transducer stays minimal and
    its size follows the different endings, not the number of terms.
    """
    known: dict[tuple, int] = {}
    path: list[tuple[list[int], list[int], bool]] = [([], [], False)]

    def settle(depth: int) -> None:
        while len(path) > depth:
            labels, targets, final = path.pop()
            state = known.setdefault((bytes(labels), tuple(targets), final), len(known))
            if path:
                path[-1][1].append(state)

    last = b""
    for term in terms:
        shared = len(commonprefix([last, term]))
        settle(shared + 1)
        for label in term[shared:]:
            path[-1][0].append(label)
            path.append(([], [], False))
        path[-1] = (*path[-1][:2], True)
        last = term
    settle(0)

    # A state is numbered after all that it leads to, so one pass counts the terms below each.
    first, before, below = array("q", [0]), array("q"), array("q")
    for labels, targets, final in known:
        count = int(final)
        for target in targets:
            before.append(count)
            count += below[target]
        below.append(count)
        first.append(first[-1] + len(labels))
    targets = array("q", (t for _, some, _ in known for t in some))
    return Vocabulary(first, bytes(f for *_, f in known), b"".join(labels for labels, *_ in known), targets, before)
