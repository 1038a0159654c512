"""SentencePiece BPE encoding and decoding through a table of last tokens.

For every prefix of a text, the BPE encoding of that prefix ends in one certain
token. The table of these last tokens is filled from left to right: an automaton
gives the pieces that end at a position, and a piece is the last token if it may
follow the last token of the prefix before it. Two tokens may be neighbours if
merging their joined text gives the same two tokens again. Walking the table
backwards yields the ids. Work grows linearly with the text, and each pair of
tokens is merged only once per worker.

Texts are cut where no piece of the vocabulary can cross (before a space mark, around
line ends, after a word), so that each distinct word is encoded once and reused.
"""

from __future__ import annotations

import hashlib
import re
from array import array
from collections.abc import Callable
from typing import Any

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

SPACE = "\u2581"
LETTER = "[A-Za-z\u00c0-\u024f]"
BY_SPACE = re.compile(rf"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
BY_WORD = re.compile(rf"{SPACE}*{LETTER}+(?!\w)|{BY_SPACE.pattern}")
REMEMBERED = 250_000
"""Words and token pairs that a worker keeps before it starts afresh."""

_LOADED: dict[str, PieceCodec] = {}


class _Words(dict):
    """What `make` makes of a word's ids; words of usual length are remembered."""

    def __init__(self, encode: Callable[[str], list[int]], make: Callable[[list[int]], Any]):
        super().__init__()
        self.encode, self.make = encode, make

    def __missing__(self, word: str) -> Any:
        part = self.make(self.encode(word))
        if len(word) <= 64:
            self[word] = part
        return part


class PieceCodec:
    """Encoder and decoder for one SentencePiece model of type BPE.

    Takes models with an identity normaliser, a dummy prefix and byte fallback, and
    without pieces that the user defined; others raise ValueError.
    """

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        rules, trained = proto.normalizer_spec, proto.trainer_spec
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        if (
            trained.model_type != trained.BPE
            or not trained.byte_fallback
            or rules.precompiled_charsmap
            or rules.remove_extra_whitespaces
            or not (rules.add_dummy_prefix and rules.escape_whitespaces)
            or any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in proto.pieces)
        ):
            raise ValueError("only BPE models with byte fallback and unchanged text are supported")
        self.ids, self.scores, self.bytes, self.texts = {}, {}, {}, {}
        for number, piece in enumerate(proto.pieces):
            if piece.type == kinds.NORMAL:
                self.ids[piece.piece] = number
                self.scores[piece.piece] = piece.score
                self.texts[number] = piece.piece.replace(SPACE, " ").encode()
            elif piece.type == kinds.BYTE:
                value = int(piece.piece[1:-1], 16)
                self.bytes[value] = number
                self.texts[number] = bytes([value])
        crossed = re.compile(rf"[^{SPACE}]{SPACE}|\n.|.\n", re.DOTALL)
        if any(crossed.search(p) for p in self.ids):
            raise ValueError("the vocabulary has pieces that go on after a space or line end")
        after_word = re.compile(rf"{LETTER}[^\w{SPACE}]")
        self.cuts = BY_SPACE if any(after_word.search(p) for p in self.ids) else BY_WORD
        self.matches = ahocorasick.Automaton()
        for piece in self.ids:
            if self.merged(piece) == [piece]:
                self.matches.add_word(piece, piece)
        self.matches.make_automaton()
        self.pairs: dict[tuple[str, str], bool] = {}
        self.packed = _Words(self.encode_word, lambda ids: array("i", ids).tobytes())
        self.written = _Words(self.encode_word, lambda ids: (",".join(map(str, ids)), self._joined(ids)))

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text by merging the best pair again and again, leftmost first."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.scores.get(a + b, -float("inf")) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -float("inf"):
                break
            at = scores.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def may_follow(self, left: str, right: str) -> bool:
        """Whether two tokens are neighbours in an encoding; remembered in `pairs`."""
        if len(self.pairs) >= REMEMBERED:
            self.pairs.clear()
        fits = self.pairs[left, right] = self.merged(left + right) == [left, right]
        return fits

    def pieces(self, text: str) -> list[str]:
        """Pieces of a text whose spaces are already marks."""
        last = list(text)  # a character in no piece stands alone and becomes bytes
        known, settled = self.pairs.get, -1
        for end, piece in self.matches.iter(text):
            if end == settled:
                continue
            before = end - len(piece)
            if before >= 0:
                fits = known((last[before], piece))
                if not (self.may_follow(last[before], piece) if fits is None else fits):
                    continue
            last[end], settled = piece, end
        found, end = [], len(text) - 1
        while end >= 0:
            found.append(last[end])
            end -= len(last[end])
        return found[::-1]

    def encode_word(self, word: str) -> list[int]:
        ids: list[int] = []
        for piece in self.pieces(word):
            number = self.ids.get(piece)
            ids.extend([self.bytes[b] for b in piece.encode()] if number is None else [number])
        return ids

    def _parts(self, text: str, words: _Words) -> list:
        """What `words` holds for each word of a text."""
        if not text:
            return []
        if len(words) >= REMEMBERED:
            words.clear()
        return list(map(words.__getitem__, self.cuts.findall(SPACE + text.replace(" ", SPACE))))

    def _joined(self, ids: list[int]) -> bytes:
        return b"".join([self.texts[i] for i in ids])

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text, without begin and end ids."""
        return np.frombuffer(b"".join(self._parts(text, self.packed)), np.int32)

    def decode(self, ids: list[int]) -> str:
        """Text of ids; the space put before the first word is taken off again."""
        return self._joined(ids).removeprefix(b" ").decode("utf-8", "replace")

    def digest(self, text: str | None) -> tuple[int, str, str]:
        """Token count and SHA-256 of the ids and of the text decoded from them."""
        parts = self._parts(text or "", self.written)
        ids = ",".join([ids for ids, _ in parts])
        return (
            ids.count(",") + 1 if ids else 0,
            hashlib.sha256(ids.encode()).hexdigest(),
            hashlib.sha256(b"".join([word for _, word in parts]).removeprefix(b" ")).hexdigest(),
        )


def codec(model: bytes) -> PieceCodec:
    """The codec of a model, built once per worker."""
    key = hashlib.sha256(model).hexdigest()
    if key not in _LOADED:
        _LOADED[key] = PieceCodec(model)
    return _LOADED[key]


def encode_texts(documents: DataFrame, model: bytes, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the token ids of every text as an array of int; a null text has none.

    A column already named `ids` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("array<int>")
    def encoded(texts: pa.Array) -> pa.Array:
        # One text at a time leaves Arrow's memory, and its ids go back there packed.
        found = [codec(shared.value).encode(t.as_py() or "") for t in texts]
        ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *found]))

    return documents.withColumn(ids, encoded(F.col(text)))


def decode_ids(tokens: DataFrame, model: bytes, ids: str = "token_ids", text: str = "text") -> DataFrame:
    """Add the text of every array of token ids; null ids give an empty text."""
    shared = tokens.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def decoded(rows: pd.Series) -> pd.Series:
        return rows.map(lambda r: "" if r is None else codec(shared.value).decode(list(r)))

    return tokens.withColumn(text, decoded(F.col(ids)))


def token_digests(documents: DataFrame, model: bytes) -> DataFrame:
    """Per document: number of tokens and digests of its ids and its decoded text.

    The ids are hashed where they are made, so that no row carries them on. Null and
    empty texts have no tokens. Rows that repeat are encoded each; other columns are left out.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: pd.Series) -> pd.DataFrame:
        rows = [codec(shared.value).digest(t) for t in texts]
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    found = documents.select("doc_id", digests(F.col("text")).alias("found"))
    return found.select("doc_id", "found.*")
