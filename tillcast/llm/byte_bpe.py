"""Byte-level BPE by a sentencepiece model that is written straight from a rank file.

Each vocabulary entry becomes a sentencepiece BPE piece: its bytes are mapped
to one character each and its score is the negative rank, so that merges happen
in rank order. The model has no normalisation, so the bytes come back exactly.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How the public byte-level vocabularies split a text before they merge bytes.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Bytes are written as the characters from here on: letters of one script, which sentencepiece never splits.
FIRST_CHARACTER = 0x4E00
CACHED_PARTS = 200_000
_TO_CHARACTERS = {b: chr(FIRST_CHARACTER + b) for b in range(256)}
_BPE, _NORMAL, _UNKNOWN = 2, 1, 2


def read_ranks(lines: Iterator[bytes]) -> dict[bytes, int]:
    """Token bytes and ranks from lines of base64 text and a number."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def _field(number: int, value: bytes | int | float | str) -> bytes:
    """One field of a protocol buffer message."""
    def varint(n: int) -> bytes:
        out = bytearray()
        while n > 127:
            out.append(n & 127 | 128)
            n >>= 7
        return bytes([*out, n])

    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return varint(number << 3) + varint(value)
    value = value.encode() if isinstance(value, str) else value
    return varint(number << 3 | 2) + varint(len(value)) + value


def sentencepiece_model(ranks: dict[bytes, int]) -> bytes:
    """The serialised model. Piece 0 is the unknown piece; the token of the n-th lowest rank is piece n."""
    pieces = [_field(1, "<unk>") + _field(2, 0.0) + _field(3, _UNKNOWN)]
    pieces += [_field(1, "".join(map(_TO_CHARACTERS.get, token))) + _field(2, float(-rank)) + _field(3, _NORMAL)
               for token, rank in sorted(ranks.items(), key=lambda x: x[1])]
    trainer = _field(3, _BPE) + _field(4, len(pieces))
    normalizer = _field(1, "identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(_field(1, p) for p in pieces) + _field(2, trainer) + _field(3, normalizer)


class ByteBpe:
    """Encodes texts to ids (ranks) and decodes them. Special tokens are ordinary text."""

    def __init__(self, ranks: dict[bytes, int], model: bytes, pattern: str = SPLIT_PATTERN) -> None:
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        ordered = sorted(ranks.items(), key=lambda x: x[1])
        self._rank_of_piece = [None, *(rank for _, rank in ordered)]
        self._whole = ranks
        self._bytes = {rank: token for token, rank in ordered}
        self._split = regex.compile(pattern).findall
        self._parts: dict[str, bytes] = {}

    def _encode_part(self, part: str) -> bytes:
        data = part.encode()
        rank = self._whole.get(data)
        if rank is None:
            pieces = self._model.encode("".join(map(_TO_CHARACTERS.get, data)))
            ids = [self._rank_of_piece[p] for p in pieces]
        else:
            ids = [rank]
        if len(self._parts) >= CACHED_PARTS:
            self._parts.clear()
        packed = self._parts[part] = struct.pack(f"<{len(ids)}I", *ids)
        return packed

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        known = self._parts.get
        return b"".join([known(part) or self._encode_part(part) for part in self._split(text)])

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self._bytes.__getitem__, memoryview(ids).cast("I")))


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text",
                     with_ids: bool = True) -> DataFrame:
    """Token ids of every whole text, with digests of the ids and of the bytes they decode to.

    Returns doc_id, n_tokens, ids (array of int; left out without ``with_ids``),
    ids_sha256 and decoded_sha256, one row per row of ``docs``. A null text is
    an empty one: no ids. Other columns are not read. The vocabulary is the
    only thing sent to the executors; its size is that of the rank file.
    """
    schema = f"doc_id {docs.schema[id_col].dataType.simpleString()}, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    schema += ", ids array<int>" if with_ids else ""
    shared = docs.sparkSession.sparkContext.broadcast((ranks, sentencepiece_model(ranks)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(*shared.value)
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                coded = [bpe.encode(text or "") for text in part[1].to_pylist()]
                columns = [part[0], pa.array([len(c) // 4 for c in coded], pa.int64()),
                           pa.array([hashlib.sha256(c).hexdigest() for c in coded]),
                           pa.array([hashlib.sha256(bpe.decode(c)).hexdigest() for c in coded])]
                if with_ids:
                    columns.append(pa.array([list(memoryview(c).cast("I")) for c in coded], pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(
                    columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"][:len(columns)])

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(encode, schema)
