"""Byte-level BPE encoding and decoding with a SentencePiece model built from a rank file.

The vocabulary is a list of byte strings in merge order. Each byte becomes one
printable character, each byte string one piece whose score is its negative
rank, and the model is written out directly, with identity normalisation: no
training takes place. SentencePiece then merges the best-scored neighbours
first, which is the order of the ranks. Decoding maps ids back to bytes.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpusvec.llm.batches import id_and_text, slices

#: How texts are cut before merging; merges never cross these pre-tokens.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Byte b is the character FIRST_CHAR + b inside the model: no control characters, no white space.
FIRST_CHAR = 0x100

#: Encoded pre-tokens a task remembers before it starts over.
REMEMBERED = 200_000


def read_ranks(path: str) -> list[bytes]:
    """The byte strings of a rank file (``base64 rank`` per line), ordered by rank."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(piece) for piece, rank in map(bytes.split, filter(bytes.strip, lines))}
    if sorted(ranks) != list(range(len(ranks))):
        raise ValueError(f"{path}: ranks must be 0 to {len(ranks) - 1} without gaps")
    return [ranks[i] for i in range(len(ranks))]


def _as_chars(piece: bytes) -> str:
    return "".join(chr(FIRST_CHAR + b) for b in piece)


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes(out) + bytes([n])


def _field(number: int, value: int | float | bytes) -> bytes:
    """One protocol-buffer field: varint, 32-bit float or length-delimited bytes."""
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def serialize_model(pieces: list[bytes]) -> bytes:
    """A SentencePiece BPE model whose piece ids are the positions in ``pieces``."""
    normal, unknown, bpe = 1, 2, 2
    body = [_field(1, _field(1, _as_chars(p).encode()) + _field(2, float(-i)) + _field(3, normal)) for i, p in enumerate(pieces)]
    body.append(_field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, unknown)))
    trainer = _field(3, bpe)
    keep_text = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(body) + _field(2, trainer) + _field(3, keep_text)


class ByteBpe:
    """Encoder and decoder over one vocabulary; made once per task."""

    def __init__(self, pieces: list[bytes], model: bytes | None = None):
        import regex
        import sentencepiece

        self.pieces = pieces
        self._whole = {p: i for i, p in enumerate(pieces)}
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._model = sentencepiece.SentencePieceProcessor()
        self._model.LoadFromSerializedProto(model or serialize_model(pieces))
        self._chars = {b: chr(FIRST_CHAR + b) for b in range(256)}
        self._known: dict[str, tuple[int, ...]] = {}

    def _learn(self, tokens: list[str]) -> None:
        """Encode pre-tokens not met before. One that is a piece by itself takes that id."""
        rest = []
        for token in tokens:
            whole = self._whole.get(token.encode())
            if whole is None:
                rest.append(token)
            else:
                self._known[token] = (whole,)
        mapped = [t.encode().decode("latin-1").translate(self._chars) for t in rest]
        for token, ids in zip(rest, self._model.Encode(mapped, out_type=int, num_threads=1), strict=True):
            self._known[token] = tuple(ids)

    def encode(self, text: str) -> np.ndarray:
        tokens = self._split(text)
        if len(self._known) > REMEMBERED:
            self._known.clear()
        if new := list(set(tokens).difference(self._known)):
            self._learn(new)
        return np.fromiter(chain.from_iterable(map(self._known.__getitem__, tokens)), np.int32)

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.pieces.__getitem__, ids))


def encode_documents(docs: DataFrame, pieces: list[bytes], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, ids array<int>)`` for every row of ``docs``.

    A null or empty text gives an empty array. Equal rows stay separate rows.
    The vocabulary, of fixed size, is sent to the executors once.
    """
    shared = docs.sparkSession.sparkContext.broadcast((pieces, serialize_model(pieces)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = ByteBpe(*shared.value)
        for batch in batches:
            for part in slices(batch):
                ids = [codec.encode(t or "") for t in part.column(1).to_pylist()]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                values = pa.array(np.concatenate(ids) if ids else np.empty(0, np.int32), pa.int32())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(pa.array(ends), values)], ["doc_id", "ids"])

    return id_and_text(docs, id_col, text_col).mapInArrow(encode, "doc_id bigint, ids array<int>")


def decode_documents(encoded: DataFrame, pieces: list[bytes]) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for; null ids give null. Ids beyond the vocabulary fail the job."""
    shared = encoded.sparkSession.sparkContext.broadcast(pieces)

    @F.pandas_udf("binary")
    def decoded(ids):
        table = shared.value.__getitem__
        return ids.map(lambda x: b"".join(map(table, x.tolist())), na_action="ignore")

    return encoded.withColumn("decoded", decoded("ids"))


def ids_digest(ids: Column) -> Column:
    """SHA-256 (hex) of the decimal ids joined by single spaces."""
    return F.sha2(F.array_join(ids.cast("array<string>"), " ").cast("binary"), 256)
