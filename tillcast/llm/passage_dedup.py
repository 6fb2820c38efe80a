"""Remove passages that an earlier document holds too, byte by byte.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts in a
document with a smaller id. Strings that are equal have the same smallest
20-byte hash inside, their anchor, so texts are cut into stretches of one
anchor each, and stretches of equal anchors meet in one pool:

1. Each stretch sends its anchor and a digest. A stretch that reads the same in
   an earlier document goes as a whole. Where an anchor stands in one document
   only, nothing repeats.
2. Different stretches with one anchor send their texts, once each. In every
   pool their Burrows-Wheeler transforms are merged (``suffix_merge``), which
   gives the strings they share.
3. Each document gathers the spans found in it.

Pools and buckets of documents grow in number with the texts, not in size, and
travel as packed arrays of numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm import suffix_merge, tokens
from tillcast.session import cut_lineage

LENGTH = 50
_ANCHOR = 20
#: Text per pool and per bucket of documents.
POOL_BYTES = 16 << 20
_MERGE_BYTES = 1 << 19
_SHARDS = 8
_TYPES = {"doc": np.int64, "start": np.uint32, "length": np.uint32, "anchor": np.uint32, "digest": np.uint64, "text": np.uint8}
_SCHEMA = "place int, removed boolean, " + ", ".join(f"{name} binary" for name in _TYPES)

Columns = dict[str, np.ndarray]


def _take(columns: Columns, which: np.ndarray) -> Columns:
    return {name: values[which] for name, values in columns.items()}


def _join(parts: list[Columns]) -> Columns:
    return {name: np.concatenate([part[name] for part in parts]) for name in parts[0]}


def _packed(place: np.ndarray, columns: Columns, removed: bool) -> pa.RecordBatch:
    """One row per place with the columns' values there as bytes."""
    order = np.argsort(place, kind="stable")
    place = place[order]
    first = np.flatnonzero(np.append(True, place[1:] != place[:-1])) if len(place) else np.zeros(0, int)
    ends = np.append(first[1:], len(place))
    data = {"place": pa.array(place[first].astype(np.int32)), "removed": pa.array(np.full(len(first), removed))}
    for name, kind in _TYPES.items():
        if name in columns:
            values = columns[name][order].astype(kind)
            data[name] = pa.array([values[a:b].tobytes() for a, b in zip(first, ends)], pa.binary())
        else:
            data[name] = pa.nulls(len(first), pa.binary())
    return pa.record_batch(data)


def _unpacked(table: pa.Table) -> Columns:
    """The values of all rows of ``table``; columns without any are left out."""
    out = {}
    for name, kind in _TYPES.items():
        if table[name].null_count < len(table) or not len(table):
            out[name] = np.frombuffer(b"".join(value for value in table[name].to_pylist() if value), kind)
    return out


def _bucket(doc: np.ndarray, buckets: int) -> np.ndarray:
    return doc % buckets


def _merged_spans(doc: np.ndarray, start: np.ndarray, length: np.ndarray) -> Columns:
    """Spans with overlapping and adjacent ones of a document made one."""
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order].astype(np.int64)
    end = start + length[order]
    if not len(doc):
        return {"doc": doc, "start": start, "length": end}
    new_doc = np.append(True, doc[1:] != doc[:-1])
    # Documents are laid out one after the other, so that one running maximum serves all.
    base = (np.cumsum(new_doc) - 1) * (int(end.max()) + 2)
    reach = np.maximum.accumulate(end + base)
    first = np.flatnonzero(new_doc | np.append(True, start[1:] + base[1:] > reach[:-1]))
    last = np.append(first[1:], len(doc)) - 1
    return {"doc": doc[first], "start": start[first], "length": reach[last] - base[last] - start[first]}


def _stretches(chunk: tokens.Chunk) -> Columns:
    """Stretches of windows with one anchor: row, start in the row, length in bytes, anchor and digest."""
    n = len(chunk.data)
    if n < LENGTH:
        return {"row": np.zeros(0, int)} | {name: np.zeros(0, _TYPES[name]) for name in ("start", "length", "anchor", "digest")}
    data = np.append(chunk.data, np.zeros(8, np.uint8))
    grams = n - _ANCHOR + 1
    eight = np.ndarray(n, "<u8", data, strides=(1,))
    least = eight[:grams] * np.uint64(0x9E3779B97F4A7C15)
    least ^= least >> np.uint64(32)
    least += eight[8:8 + grams]
    least *= np.uint64(0xD6E8FEB86659FD93)
    least ^= least >> np.uint64(32)
    least += eight[_ANCHOR - 8:_ANCHOR - 8 + grams]
    least *= np.uint64(0xFF51AFD7ED558CCD)
    least ^= least >> np.uint64(29)
    width, wanted = 1, LENGTH - _ANCHOR + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    lengths = np.diff(chunk.bounds)
    whole = np.repeat(chunk.bounds[1:], lengths)[:len(least)] - np.arange(len(least)) >= LENGTH
    changed = np.append(True, least[1:] != least[:-1])
    first = np.flatnonzero(whole & (changed | ~np.append(False, whole[:-1])))
    last = np.flatnonzero(whole & (np.append(changed[1:], True) | ~np.append(whole[1:], False)))
    row = np.searchsorted(chunk.bounds, first, "right") - 1
    return {"row": row, "start": first - chunk.bounds[row], "length": last - first + LENGTH,
            "anchor": tokens.mix(least[first]), "digest": tokens.span_hashes(chunk.data, first, last + LENGTH)}


def _earlier_copies(columns: Columns, order: np.ndarray, same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For stretches in ``order``, where ``same`` tells that one reads like its predecessor: group and its smallest document."""
    group = np.cumsum(~same) - 1
    least = np.minimum.reduceat(columns["doc"][order], np.flatnonzero(~same)) if len(order) else np.zeros(0, np.int64)
    return group, least


def _ask(pools: int, buckets: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Send each stretch to its anchor's pool; of equal ones in a batch only those of the first document."""
    for batch in filter(len, batches):
        docs = batch["doc_id"].to_numpy()
        parts = []
        for chunk in tokens.text_chunks(batch["text"], 1 << 18):
            found = _stretches(chunk)
            found["doc"] = docs[chunk.first + found.pop("row")]
            parts.append(found)
        found = _join(parts)
        order = np.argsort(found["digest"])
        digest = found["digest"][order]
        group, least = _earlier_copies(found, order, np.append(False, digest[1:] == digest[:-1])[:len(order)])
        later = np.zeros(len(order), bool)
        later[order] = found["doc"][order] > least[group]
        spans = _merged_spans(*(found[name][later] for name in ("doc", "start", "length")))
        # Known spans travel beside the pools, in buckets below zero.
        yield _packed(-1 - _bucket(spans["doc"], buckets), spans, True)
        asked = _take(found, ~later)
        pool = asked["anchor"] % np.uint64(pools)
        asked["anchor"] = asked["anchor"] >> np.uint64(32)
        yield _packed(pool.astype(np.int64), asked, False)


def _answer(buckets: int, table: pa.Table) -> pa.Table:
    """Spans of a pool that read the same in an earlier document, and stretches whose texts must be compared."""
    if table["place"][0].as_py() < 0:
        spans = _unpacked(table)
        return pa.Table.from_batches([_packed(_bucket(spans["doc"], buckets), spans, True)])
    asked = _unpacked(table)
    order = np.lexsort((asked["digest"], asked["anchor"]))
    anchor, digest = asked["anchor"][order], asked["digest"][order]
    same_anchor = np.append(False, anchor[1:] == anchor[:-1])
    same = same_anchor & np.append(False, digest[1:] == digest[:-1])
    group, least = _earlier_copies(asked, order, same)
    doc = asked["doc"][order]
    later = doc > least[group]
    spans = _merged_spans(doc[later], asked["start"][order][later], asked["length"][order][later])
    # An anchor matters if different stretches with it stand first in different documents.
    texts = np.flatnonzero(~same)
    anchors = np.cumsum(~same_anchor) - 1
    bounds = np.flatnonzero(~same_anchor[texts])
    open_anchors = np.minimum.reduceat(least, bounds) < np.maximum.reduceat(least, bounds)
    wanted = _take({name: asked[name] for name in ("doc", "start", "length", "anchor")}, order[~later & open_anchors[anchors]])
    return pa.Table.from_batches([_packed(_bucket(spans["doc"], buckets), spans, True),
                                  _packed(_bucket(wanted["doc"], buckets), wanted, False)])


def _rows_of(texts: pa.Table, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts' bytes, each one's first byte, and the row of each document in ``docs``."""
    column = texts["text"].combine_chunks() if len(texts) else pa.array([], pa.string())
    column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, values = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, int)
    ids = texts["doc_id"].to_numpy()
    order = np.argsort(ids)
    return np.frombuffer(values, np.uint8) if values else np.zeros(0, np.uint8), offsets, order[np.searchsorted(ids[order], docs)]


def _fetch(pools: int, texts: pa.Table, asked: pa.Table) -> pa.Table:
    """The texts of the wanted stretches, dealt to pools by their anchors."""
    wanted = _unpacked(asked)
    if not len(asked):
        return pa.Table.from_batches([_packed(np.zeros(0, int), {}, False)])
    data, offsets, row = _rows_of(texts, wanted["doc"])
    order = np.argsort(wanted["anchor"] % np.uint32(pools), kind="stable")
    wanted, row = _take(wanted, order), row[order]
    first, length = offsets[row] + wanted["start"], wanted["length"].astype(np.int64)
    ends = np.cumsum(length)
    text = data[np.arange(ends[-1]) + np.repeat(first - ends + length, length)]
    pool = (wanted["anchor"] % np.uint32(pools)).astype(np.int64)
    packed = _packed(pool, wanted, False)
    last = np.flatnonzero(np.append(pool[1:] != pool[:-1], True))
    letters = pa.array([part.tobytes() for part in np.split(text, ends[last[:-1]])], pa.binary())
    return pa.Table.from_batches([packed.set_column(packed.schema.get_field_index("text"), "text", letters)])


def _compare(buckets: int, table: pa.Table) -> pa.Table:
    """Spans in which stretches of a pool share a string with an earlier document."""
    given = _unpacked(table)
    ends = np.cumsum(given["length"], dtype=np.int64)
    parts = -(-int(ends[-1]) // _MERGE_BYTES)
    part = tokens.mix(given["anchor"].astype(np.uint64)) % np.uint64(parts)
    spans = []
    for number in range(parts):
        chosen = np.flatnonzero(part == number)
        if not len(chosen):
            continue
        length = given["length"][chosen].astype(np.int64)
        # Room for END behind each text.
        after = np.cumsum(length + 1)
        text = np.full(after[-1], suffix_merge.END, np.uint8)
        inside = np.ones(len(text), bool)
        inside[after - 1] = False
        total = np.cumsum(length)
        text[inside] = given["text"][np.arange(total[-1]) + np.repeat(ends[chosen] - total, length)]
        cuts = np.unique(np.searchsorted(after, np.linspace(0, after[-1], _SHARDS + 1)[1:-1]))
        bounds = np.unique([0, *after[cuts], after[-1]])
        shards = [suffix_merge.transform(text[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        place, interval = suffix_merge.repeated(shards, LENGTH)
        string = np.repeat(np.arange(len(chosen)), length + 1)[place]
        whole = after[string] - 1 - place >= LENGTH
        place, interval, string = place[whole], interval[whole], string[whole]
        if not len(place):
            continue
        doc = given["doc"][chosen][string]
        new = np.append(True, interval[1:] != interval[:-1])
        later = doc > np.minimum.reduceat(doc, np.flatnonzero(new))[np.cumsum(new) - 1]
        start = given["start"][chosen][string] + (place - (after[string] - 1 - length[string]))
        spans.append(_merged_spans(doc[later], start[later], np.full(later.sum(), LENGTH)))
    found = _join(spans) if spans else {"doc": np.zeros(0, np.int64), "start": np.zeros(0, int), "length": np.zeros(0, int)}
    return pa.Table.from_batches([_packed(_bucket(found["doc"], buckets), found, True)])


def _remove(with_kept: bool, texts: pa.Table, removed: pa.Table) -> pa.Table:
    """Each text's removed spans, and digest and bytes of the rest."""
    spans = _unpacked(removed) if len(removed) else {"doc": np.zeros(0, np.int64), "start": np.zeros(0, int), "length": np.zeros(0, int)}
    spans = _merged_spans(spans["doc"], spans["start"], spans["length"])
    ids = texts["doc_id"].to_numpy()
    data, offsets, _ = _rows_of(texts, ids[:0])
    first, end = np.searchsorted(spans["doc"], ids), np.searchsorted(spans["doc"], ids, "right")
    rest, digests, found = [], [], []
    for row, (a, b) in enumerate(zip(first, end)):
        text = data[offsets[row]:offsets[row + 1]]
        starts, ends = spans["start"][a:b], (spans["start"] + spans["length"])[a:b] if b > a else spans["start"][a:b]
        pieces = [text[s:e] for s, e in zip(np.append(0, ends), np.append(starts, len(text)))]
        kept = b"".join(pieces)
        digests.append(hashlib.sha256(kept).hexdigest())
        rest.append(kept if with_kept else None)
        found.append([{"start": int(s), "end": int(e)} for s, e in zip(starts, ends)])
    return pa.table({"doc_id": ids, "n_bytes": np.diff(offsets) if len(ids) else np.zeros(0, np.int64),
                     "removed": pa.array(found, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                     "kept_sha256": pa.array(digests, pa.string()), "kept": pa.array(rest, pa.binary())})


def drop_repeated_passages(docs: DataFrame, with_kept: bool = True) -> DataFrame:
    """One row per document: its size in bytes, the removed spans (bytes, end exclusive), and the rest with its SHA-256.

    Reads ``doc_id`` (a whole number, never twice) and ``text`` (null: empty);
    rows without ``doc_id`` are ignored. What repeats is judged on the texts as
    given, and strings never reach from one document into another. ``kept`` is
    binary, since a cut can fall into a character; without ``with_kept`` it is null.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Odd, so that ids with a common step spread over all buckets.
    pools = (size // POOL_BYTES + spark.sparkContext.defaultParallelism) | 1
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    answers = cut_lineage(texts.mapInArrow(lambda batches: _ask(pools, pools, batches), _SCHEMA)
                          .groupBy("place").applyInArrow(lambda table: _answer(pools, table), _SCHEMA), spark)

    placed = texts.withColumn("place", F.pmod("doc_id", F.lit(pools)).cast("int")).groupBy("place")
    compared = (placed.cogroup(answers.where("not removed").groupBy("place")).applyInArrow(lambda a, b: _fetch(pools, a, b), _SCHEMA)
                .groupBy("place").applyInArrow(lambda table: _compare(pools, table), _SCHEMA))
    removed = answers.where("removed").unionByName(compared).groupBy("place")
    return placed.cogroup(removed).applyInArrow(
        lambda a, b: _remove(with_kept, a, b),
        "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept_sha256 string, kept binary")
