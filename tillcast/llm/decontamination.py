"""Benchmark passages in training documents: rare seeds find candidates, local alignment scores them."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.tokens import SPACES_AND_MARKS, Words, mix, text_chunks, words

#: Benchmark words that are sent to the executors at once; larger benchmarks take several passes.
BLOCK_WORDS = 500_000
SHORT, LONG = 3, 6
#: A seed is rare if its words would meet by chance at most this often in the whole corpus.
CHANCE = 0.5
#: From this many words on, a part of an item is as telling as a whole one.
TELLING = 50
MATCH, MISMATCH, GAP = 2, -1, -1


def _runs(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each place on, across row ends too."""
    padded = np.concatenate([hashes, np.zeros(length, np.uint64)])
    out = np.full(len(hashes), length, np.uint64)
    for k in range(length):
        out = out * np.uint64(0x9E3779B97F4A7C15) + padded[k:k + len(hashes)]
    return mix(out)


@dataclass
class Seeds:
    """Runs of one length with the item and place they come from, sorted by hash."""

    length: int
    hashes: np.ndarray
    items: np.ndarray
    places: np.ndarray

    def __post_init__(self) -> None:
        order = np.argsort(self.hashes, kind="stable")
        self.hashes, self.items, self.places = self.hashes[order], self.items[order], self.places[order]
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self.hashes >> np.uint64(44)] = True

    def find(self, found: Words) -> tuple[np.ndarray, np.ndarray]:
        """Places in the text and the seeds that begin there."""
        runs = _runs(found.hashes, self.length)
        at = np.flatnonzero(self.seen[runs >> np.uint64(44)])
        first, last = np.searchsorted(self.hashes, runs[at]), np.searchsorted(self.hashes, runs[at], "right")
        times = last - first
        seeds = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(first, times)
        return np.repeat(at, times), seeds


def align(items: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Smith-Waterman scores of pairs of word sequences, all pairs of a batch at once (0 and 1 pad them)."""
    steps = np.arange(windows.shape[1], dtype=np.int32) * -GAP
    scores = np.zeros((len(items), windows.shape[1] + 1), np.int32)
    best = np.zeros(len(items), np.int32)
    for k in range(items.shape[1]):
        now = np.where(items[:, k:k + 1] == windows, MATCH, MISMATCH) + scores[:, :-1]
        now = np.maximum(np.maximum(now, scores[:, 1:] + GAP), 0)
        now = np.maximum.accumulate(now + steps, axis=1) - steps
        scores[:, 1:] = now
        best = np.maximum(best, now.max(axis=1))
    return best


class LeakFinder:
    """Finds the items of one block in texts. ``items`` are arrays of word hashes, ``expected`` their words' frequencies."""

    def __init__(self, items: list[np.ndarray], frequencies: list[np.ndarray], n_words: int) -> None:
        self.items = items
        found: dict[int, list] = {SHORT: [], LONG: []}
        for k, (item, share) in enumerate(zip(items, frequencies)):
            def rare(length: int) -> np.ndarray:
                logs = np.convolve(np.log(share), np.ones(length), "valid")
                return logs + np.log(max(n_words, 1)) <= np.log(CHANCE)

            short = rare(SHORT)
            found[SHORT].append((_runs(item, SHORT)[:len(short)][short], k, np.flatnonzero(short)))
            if len(item) >= LONG:
                # Longer seeds where no short one is rare, or everywhere if none is rare at all.
                bare = np.convolve(short, np.ones(LONG - SHORT + 1), "valid") == 0
                long = bare & rare(LONG)
                long = long if long.any() or short.any() else np.ones(len(bare), bool)
                found[LONG].append((_runs(item, LONG)[:len(long)][long], k, np.flatnonzero(long)))
            elif not short.any():
                found[SHORT][-1] = (_runs(item, SHORT)[:len(short)], k, np.arange(len(short)))
        self.seeds = [Seeds(length, np.concatenate([f[0] for f in parts]), np.concatenate([np.full(len(f[0]), f[1]) for f in parts]),
                            np.concatenate([f[2] for f in parts])) for length, parts in found.items() if parts]

    def leaks(self, found: Words, min_similarity: float) -> list[tuple[int, int, float]]:
        """(row, item, similarity) of each item found in each row."""
        spots = []
        for seeds in self.seeds:
            at, seed = seeds.find(found)
            row = np.searchsorted(found.bounds, at, "right") - 1
            spots.append(np.stack([row, seeds.items[seed], at - seeds.places[seed]], axis=1))
        spots = np.concatenate(spots) if spots else np.zeros((0, 3), np.int64)
        # Seeds of one copy lie on about the same diagonal.
        spots = spots[np.unique(np.stack([spots[:, 0], spots[:, 1], spots[:, 2] // 8], axis=1), axis=0, return_index=True)[1]]
        sizes = np.array([len(i) for i in self.items])[spots[:, 1]]
        order = np.argsort(sizes, kind="stable")
        best: dict[tuple[int, int], float] = {}
        at = 0
        while at < len(order):
            count = max(1, min(2048, (1 << 21) // int(2 * sizes[order[at]] + 16)))
            picked = order[at:at + count]
            at += count
            longest = int(sizes[picked].max())
            margin = longest // 4 + 8
            items = np.zeros((len(picked), longest), np.uint64)
            for line, k in zip(items, spots[picked, 1]):
                line[:len(self.items[k])] = self.items[k]
            place = spots[picked, 2][:, None] + np.arange(-margin, longest + margin)
            inside = (place >= found.bounds[spots[picked, 0]][:, None]) & (place < found.bounds[spots[picked, 0] + 1][:, None])
            windows = np.where(inside, found.hashes[np.clip(place, 0, len(found.hashes) - 1)], np.uint64(1))
            similarity = align(items, windows) / (MATCH * np.minimum(sizes[picked], TELLING))
            for (row, item, _), value in zip(spots[picked], similarity):
                if value >= min_similarity:
                    best[int(row), int(item)] = max(best.get((int(row), int(item)), 0.0), min(float(value), 1.0))
        return [(row, item, value) for (row, item), value in best.items()]


def _blocks(benchmark: DataFrame, item_col: str, text_col: str, min_words: int) -> Iterator[tuple[list, list[np.ndarray]]]:
    """Ids and word hashes of the items, a bounded number of words at a time."""
    ids, items, size = [], [], 0
    for row in benchmark.select(item_col, text_col).where(F.col(text_col).isNotNull()).distinct().toLocalIterator():
        for chunk in text_chunks(pa.array([row[1]])):
            hashes = words(chunk, SPACES_AND_MARKS).hashes
            if len(hashes) >= min_words:
                ids, items, size = [*ids, row[0]], [*items, hashes], size + len(hashes)
        if size >= BLOCK_WORDS:
            yield ids, items
            ids, items, size = [], [], 0
    if items:
        yield ids, items


def _finder(docs: DataFrame, text_col: str, items: list[np.ndarray]) -> LeakFinder:
    """Count the items' words in all documents to tell which of their runs are rare."""
    vocabulary = np.unique(np.concatenate(items))
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        counts = np.zeros(len(known) + 1, np.int64)
        for batch in batches:
            for chunk in text_chunks(batch[0]):
                hashes = words(chunk, SPACES_AND_MARKS).hashes
                at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                counts[:-1] += np.bincount(at[known[at] == hashes], minlength=len(known))
                counts[-1] += len(hashes)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["word", "n"])

    counts = np.zeros(len(vocabulary) + 1, np.int64)
    table = docs.select(text_col).mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    counts[table["word"].to_numpy()] = table["n"].to_numpy()
    total = max(int(counts[-1]), 1)
    return LeakFinder(items, [(counts[np.searchsorted(vocabulary, i)] + 1) / (total + 1) for i in items], total)


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", min_similarity: float = 0.5, min_words: int = 5) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds, whole, edited or in a long part.

    Returns doc_id, item_id and similarity, the alignment's share of the best
    possible score, once for each pair. Case and ASCII punctuation don't count.
    Items with a null text or under ``min_words`` words are not searched for,
    as chance can't be told from a copy. Null or empty documents hold nothing;
    an empty benchmark gives an empty result.
    """
    spark = docs.sparkSession
    kinds = [f.dataType.simpleString() for f in (docs.schema[id_col], benchmark.schema[item_col])]
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, similarity double"
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    pairs = spark.createDataFrame([], schema)
    for ids, items in _blocks(benchmark, item_col, text_col, min_words):
        shared = spark.sparkContext.broadcast((ids, _finder(rows, "text", items)))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            ids, finder = shared.value
            for batch in batches:
                for chunk in text_chunks(batch["text"]):
                    found = finder.leaks(words(chunk, SPACES_AND_MARKS), min_similarity)
                    yield pa.RecordBatch.from_arrays(
                        [batch["doc_id"].take(pa.array([chunk.first + f[0] for f in found], pa.int64())),
                         pa.array([ids[f[1]] for f in found], benchmark_type), pa.array([f[2] for f in found], pa.float64())],
                        ["doc_id", "item_id", "similarity"])

        benchmark_type = pa.array([ids[0]]).type
        pairs = pairs.unionByName(rows.mapInArrow(search, schema))
    return pairs.groupBy("doc_id", "item_id").agg(F.max("similarity").alias("similarity"))


def drop_leaked(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", min_similarity: float = 0.5,
                min_words: int = 5) -> DataFrame:
    """``docs`` without the rows that hold a benchmark item, as ``find_leaks`` finds them; columns are unchanged."""
    for _, items in _blocks(benchmark, benchmark.columns[0], "text", min_words):
        shared = docs.sparkSession.sparkContext.broadcast(_finder(docs, text_col, items))

        def clean(batches: Iterator[pa.RecordBatch], shared=shared, at=docs.columns.index(text_col)) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(len(batch), bool)
                for chunk in text_chunks(batch[at]):
                    for row, _, _ in shared.value.leaks(words(chunk, SPACES_AND_MARKS), min_similarity):
                        keep[chunk.first + row] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
