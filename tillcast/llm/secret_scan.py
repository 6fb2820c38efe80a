"""Secrets in text: known credential formats, and strings that a primed compressor can't foresee."""

from __future__ import annotations

import hashlib
import random
import re
import string
from bisect import bisect
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_LABEL = re.compile(r"password|passwd|secret|token|api_?key", re.I | re.A)
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "novel")

#: Words near which an unforeseeable string is likely to be a credential.
_SENSITIVE = re.compile(r"passw|secret|token|api.?key|credential|private|bearer|auth|signature|login|access.?key", re.I | re.A)
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
#: Random strings of any alphabet reach nearly 1; identifiers and long words stay below this.
MIN_NOVELTY = 0.8
#: Names and formats that code is full of; the compressor knows them before it sees a candidate.
IDENTIFIERS = """
application configuration environment connection container controller repository
password secret token api_key access_key client_id client_secret private_key public_key
authorization authentication username localhost example production development staging
0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 00000000 xxxxxxxx
getInstance setProperty toString initialize request response header message exception
http:// https:// www. .com .org .json .yaml .html .properties import return function class
2019-01-01 2020-01-01 2021-01-01 2022-01-01 2023-01-01 2024-01-01 version release snapshot
"""


#: Kinds of characters that keys are made of.
_ALPHABETS = (string.ascii_lowercase, string.ascii_uppercase, string.digits, "+/_=-")
_UPPER_HEX = re.compile("[0-9A-F]+")


@lru_cache(maxsize=4096)
def _random_strings(alphabet: str, length: int, times: int = 4) -> list[bytes]:
    """The same random strings in every process."""
    rng = random.Random(f"{alphabet} {length}")
    return ["".join(rng.choices(alphabet, k=length)).encode() for _ in range(times)]


def like(candidate: str) -> list[bytes]:
    """Random strings of the candidate's length and kinds of characters."""
    alphabet = "0123456789ABCDEF" if _UPPER_HEX.fullmatch(candidate) else "".join(
        kind for kind in _ALPHABETS if not set(kind).isdisjoint(candidate))
    return _random_strings(alphabet, len(candidate))


class SecretScanner:
    """Spans of secrets in one text. ``reach`` characters on each side of a candidate count as its surroundings."""

    def __init__(self, identifiers: str = IDENTIFIERS, reach: int = 160, min_novelty: float = MIN_NOVELTY) -> None:
        words = zstandard.ZstdCompressionDict(identifiers.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self._size = lambda data, c=zstandard.ZstdCompressor(level=19, dict_data=words): len(c.compress(data))
        self.reach, self.min_novelty = reach, min_novelty

    def novelty(self, text: str, start: int, end: int) -> float:
        """Bytes that the candidate adds to its compressed surroundings, as a share of what random strings like it would add."""
        around, candidate = (text[max(0, start - self.reach):start] + text[end:end + self.reach]).encode(), text[start:end]
        before, others = self._size(around), like(candidate)
        return (self._size(around + candidate.encode()) - before) * len(others) / (sum(self._size(around + s) for s in others) - before * len(others))

    def spans(self, text: str) -> list[tuple[int, int, str]]:
        """(start, end, kind) by start, then kind as listed in ``KINDS``."""
        found = []
        if _LABEL.search(text):
            found += [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
        if "AKIA" in text:
            found += [(*m.span(), "access") for m in _ACCESS.finditer(text)]
        found += [(*m.span(), "hex") for m in _HEX.finditer(text)]
        found += self._novel(text, found)
        return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))

    def _novel(self, text: str, known: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
        near = [m.start() for m in _SENSITIVE.finditer(text)]
        out = []
        for m in _CANDIDATE.finditer(text) if near else ():
            start, end = m.span()
            word = bisect(near, end + self.reach) - 1
            if word < 0 or near[word] < start - self.reach or any(s < end and start < e for s, e, _ in known):
                continue
            if self.novelty(text, start, end) >= self.min_novelty:
                out.append((start, end, "novel"))
        return out


def _joined(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 identifiers: str = IDENTIFIERS, min_novelty: float = MIN_NOVELTY) -> DataFrame:
    """All secrets of every whole text, one row per row of ``docs``.

    Returns doc_id, n_assign, n_access, n_hex, n_novel, base_sha256 (digest of
    the spans of known formats) and spans (``kind:start:end`` in characters,
    comma-joined). A null or empty text has none. Other columns are not read.
    """
    schema = (f"doc_id {docs.schema[id_col].dataType.simpleString()}, n_assign bigint, n_access bigint, n_hex bigint, "
              "n_novel bigint, base_sha256 string, spans string")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = SecretScanner(identifiers, min_novelty=min_novelty)
        for batch in batches:
            found = [scanner.spans(str(text)) if text.is_valid else [] for text in batch[1]]
            counts = [pa.array([sum(s[2] == kind for s in spans) for spans in found], pa.int64()) for kind in KINDS]
            base = [_joined([s for s in spans if s[2] != "novel"]) for spans in found]
            yield pa.RecordBatch.from_arrays(
                [batch[0], *counts, pa.array([hashlib.sha256(b.encode()).hexdigest() for b in base], pa.string()),
                 pa.array(list(map(_joined, found)), pa.string())],
                ["doc_id", "n_assign", "n_access", "n_hex", "n_novel", "base_sha256", "spans"])

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(scan, schema)
