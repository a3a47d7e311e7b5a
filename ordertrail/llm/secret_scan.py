"""Secrets in texts: known forms, and strings that are too random to be words."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log2

from pyspark.sql import DataFrame, SparkSession

from ordertrail.llm.corpus import map_batches, read_documents

ASSIGNED = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "entropy")

#: Strings that may be secrets without any known form.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
WINDOW = 20

#: The least entropy, in bits a character, of a suspicious window by its characters.
#: One random window in a hundred has less. One letter case with signs is mostly words
#: in addresses, which are as mixed as random characters; so that limit is higher.
LEAST_BITS = (
    (re.compile(r"[0-9a-fA-F]+"), 2.9),
    (re.compile(r"[a-z0-9]+|[A-Z0-9]+"), 3.4),
    (re.compile(r"[a-z0-9+/_=-]+|[A-Z0-9+/_=-]+"), 3.9),
    (re.compile(r"[A-Za-z0-9+/_=-]+"), 3.64),
)

#: Harmless strings: without a digit, without a letter, words joined by signs, UUIDs, and placeholders.
ALLOWED = re.compile(
    r"[^0-9]+|[^A-Za-z]+|(?:[A-Za-z]+|[0-9]+)(?:[+/_=-]+(?:[A-Za-z]+|[0-9]+))*[+/_=-]*"
    r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|.*(?:example|placeholder|changeme|xxxx).*",
    re.IGNORECASE,
)

_TERM = [0.0, *(n * log2(n) for n in range(1, WINDOW + 1))]


def looks_random(string: str) -> bool:
    """Whether some window of a string has the entropy of random characters and isn't harmless.

    The window moves by one character; the counts of the character that
    enters and of the one that leaves change the entropy in constant time.
    """
    counts = Counter(string[:WINDOW])
    total = sum(_TERM[n] for n in counts.values())
    lowest = min(bits for _, bits in LEAST_BITS)
    for start in range(len(string) - WINDOW + 1):
        if start:
            for character, step in ((string[start - 1], -1), (string[start + WINDOW - 1], 1)):
                n = counts[character]
                counts[character] = n + step
                total += _TERM[n + step] - _TERM[n]
        entropy = log2(WINDOW) - total / WINDOW
        if entropy >= lowest:
            window = string[start : start + WINDOW]
            least = next(bits for characters, bits in LEAST_BITS if characters.fullmatch(window))
            if entropy >= least and not ALLOWED.fullmatch(window):
                return True
    return False


def _outside(start: int, end: int, spans: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """The parts of a range that none of the spans (in order) covers."""
    for a, b in spans:
        if start < b and a < end:
            if start < a:
                yield start, a
            start = b
    if start < end:
        yield start, end


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """Secrets of a text as (kind, start, end) by start, then kind.

    Spans of kind ``entropy`` are whole strings, up to where a known form is.
    """
    spans = [("assign", *m.span()) for m in ASSIGNED.finditer(text) if len(m[1]) >= 6]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    known = sorted((start, end) for _, start, end in spans)
    for m in CANDIDATE.finditer(text):
        if not ALLOWED.fullmatch(m[0]):
            spans += [("entropy", a, b) for a, b in _outside(*m.span(), known) if looks_random(text[a:b])]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def _joined(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_secrets(docs: DataFrame) -> DataFrame:
    """The secrets of each document.

    Returns ``doc_id``, the number of spans of each known form (``n_assign``,
    ``n_access``, ``n_hex``), ``base_sha256`` (the digest of those spans),
    ``spans`` (all spans as ``kind:start:end``, in code points, joined by
    commas) and ``n_entropy``. One row per input row; a missing or empty text
    has no spans, and other columns are ignored.
    """

    def make():
        from hashlib import sha256

        def scan(columns: dict[str, list]) -> dict[str, list]:
            spans = [secret_spans(text or "") for text in columns["text"]]
            counts = [Counter(kind for kind, _, _ in found) for found in spans]
            base = [_joined([s for s in found if s[0] != "entropy"]) for found in spans]
            return {
                "doc_id": columns["doc_id"],
                **{f"n_{kind}": [c[kind] for c in counts] for kind in KINDS},
                "base_sha256": [sha256(b.encode()).hexdigest() for b in base],
                "spans": [_joined(found) for found in spans],
            }

        return scan

    schema = "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string, n_entropy bigint"
    return map_batches(docs.select("doc_id", "text"), make, schema)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds passwords, keys and other secrets."""
    return find_secrets(read_documents(spark, folder))
