"""Encoding texts as vocabulary pieces, and decoding them."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from functools import lru_cache
from math import inf

import numpy as np
import pyarrow as pa
from ahocorasick import Automaton
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from ordertrail.llm.corpus import map_batches, read_documents

#: Stands for a space in the pieces of a vocabulary.
SPACE = "▁"
#: In place of an id, for a character to be written as bytes.
UNKNOWN = -1
#: Spaces and the word after them. Pieces have spaces only at their start, so none crosses these.
CHUNK = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Distinct chunks whose ids a worker remembers.
REMEMBERED_CHUNKS = 400_000


class PieceCodec:
    """Finds the pieces with the highest total score, and turns ids back into text.

    ``encode`` puts a space before the text and writes spaces as ``SPACE``. A
    character that no piece covers becomes its UTF-8 bytes. ``decode`` gives
    the text back, except that a ``SPACE`` character in it becomes a space.
    """

    def __init__(self, model: bytes) -> None:
        vocabulary = SentencePieceProcessor(model_proto=model)
        self._pieces, self._bytes, self._text = Automaton(), {}, []
        scores, letters = [], set()
        for i in range(vocabulary.get_piece_size()):
            piece, score = vocabulary.id_to_piece(i), vocabulary.get_score(i)
            if vocabulary.is_byte(i):
                self._bytes[int(piece[1:-1], 16)] = i
                self._text.append(bytes([int(piece[1:-1], 16)]))
            elif vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_unused(i):
                self._text.append(b"")
            else:
                if piece.rstrip(SPACE).rfind(SPACE) > len(piece) - len(piece.lstrip(SPACE)):
                    raise ValueError(f"the piece {piece!r} has a space after its start")
                self._pieces.add_word(piece, (i, len(piece), score))
                self._text.append(piece.replace(SPACE, " ").encode())
                scores.append(score)
                letters.update(piece)
        self._unknown = min(scores) - 10
        for letter in letters:
            if letter not in self._pieces:
                self._pieces.add_word(letter, (UNKNOWN, 1, self._unknown))
        self._pieces.make_automaton()
        self._known: dict[str, bytes] = {}

    def segment(self, chunk: str) -> list[int]:
        """The ids of the best pieces, in one pass over the characters.

        At each position the automaton gives all pieces that end there,
        longest first; each may improve the best score up to that position.
        """
        size = len(chunk)
        best, back = [0.0] + [-inf] * size, [(UNKNOWN, 1)] * (size + 1)
        done = 0
        for end, (i, length, score) in self._pieces.iter(chunk):
            while done < end:
                best[done + 1] = best[done] + self._unknown
                done += 1
            done = end + 1
            total = best[done - length] + score
            if total > best[done]:
                best[done], back[done] = total, (i, length)
        ids, at = [], size
        while at:
            i, length = back[at]
            ids += [self._bytes[b] for b in reversed(chunk[at - 1].encode())] if i == UNKNOWN else [i]
            at -= length
        return ids[::-1]

    def encode(self, text: str) -> np.ndarray:
        chunks = CHUNK.findall((" " + text).replace(" ", SPACE)) if text else []
        known = self._known
        for chunk in {c for c in chunks if c not in known}:
            known[chunk] = np.array(self.segment(chunk), dtype="<i4").tobytes()
        ids = np.frombuffer(b"".join(map(known.__getitem__, chunks)), dtype="<i4")
        if len(known) > REMEMBERED_CHUNKS:
            known.clear()
        return ids

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join(map(self._text.__getitem__, ids)).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=1)
def _codec(model: bytes) -> PieceCodec:
    """The codec that the tasks of a Python worker share."""
    return PieceCodec(model)


def _lists(values: list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, values)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([*values, np.empty(0, np.int32)]).astype(np.int32))


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """``doc_id`` and the piece ids of each text; a missing or empty text has none."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        codec = _codec(shared.value)

        def encode(columns: dict[str, list]) -> dict[str, list]:
            return {"doc_id": columns["doc_id"], "ids": _lists([codec.encode(t or "") for t in columns["text"]])}

        return encode

    return map_batches(docs.select("doc_id", "text"), make, "doc_id bigint, ids array<int>")


def decode_ids(encoded: DataFrame, model: bytes) -> DataFrame:
    """``doc_id``, ``ids`` and the text that the ids stand for; missing ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)

    def make():
        codec = _codec(shared.value)

        def decode(columns: dict[str, list]) -> dict[str, list]:
            return {**columns, "text": [codec.decode(i or []) for i in columns["ids"]]}

        return decode

    return map_batches(encoded.select("doc_id", "ids"), make, "doc_id bigint, ids array<int>, text string")


def encoded_documents(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """The piece ids of each document, and the text that they decode to.

    ``model_file`` is a vocabulary, by default ``piece_bpe_32k.model`` in the
    folder that the environment variable TOKENIZER_DIR names.
    """
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    return decode_ids(encode_texts(read_documents(spark, folder), model), model)
