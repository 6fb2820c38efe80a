"""Exact Jaccard self-join of documents on word shingles with trees of bit signatures.

Documents that could be similar enough are brought together by the pigeonhole
principle: two sets that differ in at most ``d`` elements agree in at least one
of ``d + 1`` parts (for low similarities, by shared minimum hashes). In each group of such candidates a signature tree finds the
links: its nodes hold the OR of their members' token bitmaps and the range of
their set sizes, and a pair of nodes is left out as soon as the largest overlap
that these allow is too small.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.components import connected_components
from tillcast.llm.tokens import mix, shingles, text_chunks, words
from tillcast.session import cut_lineage

FAN_OUT = 8
#: Shingles that one task holds at once.
BLOCK_SHINGLES = 4_000_000
_BAND_RATIO = 1.3
EXACT_FROM = 0.88
_FACTORS = np.random.default_rng(5).integers(1, 2**63, (2, 240), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct shingle hashes of each text."""
    for chunk in text_chunks(texts):
        hashes, bounds = shingles(words(chunk), length)
        for row in range(chunk.rows):
            yield chunk.first + row, np.unique(hashes[bounds[row]:bounds[row + 1]])


def _band_tops(up_to: int) -> list[int]:
    tops = [1]
    while tops[-1] < up_to:
        tops.append(max(tops[-1] + 1, int(tops[-1] * _BAND_RATIO)))
    return tops


def part_keys(members: np.ndarray, similarity: float) -> np.ndarray:
    """Keys of which any two different sets of at least this similarity share one.

    Sets are compared within bands of size; each is filed in the bands where
    the larger set of a pair can be. Parts with hardly any element would bring
    strangers together: there are enough parts to do without them, and a set
    that has too many of them files these too.
    """
    n = len(members)
    tops = np.array(_band_tops(floor(n / similarity + 1e-9)))
    keys = []
    for band in range(int(np.searchsorted(tops, n)), len(tops)):
        differing = floor(2 * int(tops[band]) * (1 - similarity) / (1 + similarity) + 1e-9)
        if not differing:
            continue
        spare = differing // 8 + 1
        parts = differing + 1 + spare
        part = (members % np.uint64(parts)).astype(np.int64)
        sizes = np.bincount(part, minlength=parts)
        sums = np.zeros(parts, np.uint64)
        np.add.at(sums, part, mix(members))
        slight = sizes <= max(1, n // parts // 3)
        names = np.arange(parts, dtype=np.uint64) + np.uint64(band << 32)
        chosen = ~slight if slight.sum() <= spare else slice(None)
        keys.append(mix(mix(sums + names) + names)[chosen])
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def minhash_keys(members: np.ndarray, rows: int = 6, bands: int = 40) -> np.ndarray:
    """Keys of which two sets of similarity 0.8 share one but in six cases of a million, and closer ones more surely."""
    least = np.concatenate([(members * a + (members >> np.uint64(32)) * b).min(initial=2**64 - 1, axis=1)
                            for a, b in zip(_FACTORS[0].reshape(bands, rows, 1), _FACTORS[1].reshape(bands, rows, 1))])
    keys = np.arange(bands, dtype=np.uint64)
    for value in mix(least).reshape(bands, rows).T:
        keys = mix(keys * np.uint64(31) + value)
    return keys


def candidate_keys(members: np.ndarray, similarity: float) -> np.ndarray:
    """Exact keys from ``EXACT_FROM`` on; below it, equal parts get so small that sets of strangers share them."""
    return part_keys(members, similarity) if similarity >= EXACT_FROM else minhash_keys(members)


class SignatureTree:
    """Sets with their bitmaps; level 0 holds single sets, each further level groups of ``FAN_OUT`` nodes."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        sizes = np.array([len(s) for s in sets])
        bits = 1 << int(np.clip(8 * sizes.max(), 512, 1 << 17) - 1).bit_length()
        maps = np.zeros((len(sets), bits // 64), np.uint64)
        for row, members in zip(maps, sets):
            at = (members >> np.uint64(20)) % np.uint64(bits)
            np.bitwise_or.at(row, (at >> np.uint64(6)).astype(np.int64), np.uint64(1) << (at & np.uint64(63)))
        collisions = sizes - np.bitwise_count(maps).sum(axis=1)
        self.levels = [(maps, sizes, sizes, collisions)]
        while len(self.levels[-1][0]) > 1:
            maps, low, high, collisions = self.levels[-1]
            first = np.arange(0, len(maps), FAN_OUT)
            self.levels.append((np.bitwise_or.reduceat(maps, first), np.minimum.reduceat(low, first),
                                np.maximum.reduceat(high, first), np.maximum.reduceat(collisions, first)))

    def possible(self, level: int, a: np.ndarray, b: np.ndarray, similarity: float) -> np.ndarray:
        """Which pairs of nodes can hold a pair of sets that is similar enough."""
        maps, low, high, collisions = self.levels[level]
        ok = (high[a] >= similarity * low[b] - 1e-9) & (high[b] >= similarity * low[a] - 1e-9)
        at = np.flatnonzero(ok)
        step = max(1, (1 << 21) // maps.shape[1])
        for k in range(0, len(at), step):
            i, j = a[at[k:k + step]], b[at[k:k + step]]
            overlap = np.bitwise_count(maps[i] & maps[j]).sum(axis=1) + np.minimum(collisions[i], collisions[j])
            ok[at[k:k + step]] = overlap >= similarity * (low[i] + low[j]) / (1 + similarity) - 1e-9
        return ok


def links_within(sets: list[np.ndarray], similarity: float) -> list[tuple[int, int]]:
    """Enough links between the sets to connect all that are connected by similar pairs."""
    root = np.arange(len(sets))
    links: list[tuple[int, int]] = []

    def compare(i: int, j: int) -> None:
        a, b = sets[i], sets[j]
        if root[i] == root[j] or min(len(a), len(b)) < similarity * max(len(a), len(b)) - 1e-9:
            return
        if len(a) > len(b):
            a, b = b, a
        both = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
        if both >= similarity * (len(a) + len(b) - both) - 1e-9:
            links.append((i, j))
            root[root == root[j]] = root[i]

    # Most copies resemble the middle one or a neighbour in size: joined first, they need no comparison with each other.
    by_size = sorted(range(len(sets)), key=lambda i: (len(sets[i]), int(sets[i][0])))
    for i, j in zip(by_size, by_size[1:]):
        compare(by_size[len(sets) // 2], i)
        compare(i, j)
    if len(sets) < 3 or (root == root[0]).all():
        return links
    order = np.array(sorted(by_size, key=lambda i: root[i]))
    tree = SignatureTree([sets[i] for i in order])

    def fresh(level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Pairs of nodes that are not in one component as a whole."""
        first = np.arange(0, len(order), FAN_OUT**level)
        least, most = np.minimum.reduceat(root[order], first), np.maximum.reduceat(root[order], first)
        return (least[a] != most[b]) | (least[b] != most[a])

    def visit(level: int, a: np.ndarray, b: np.ndarray) -> None:
        keep = fresh(level, a, b)
        a, b = a[keep], b[keep]
        keep = tree.possible(level, a, b, similarity)
        a, b = a[keep], b[keep]
        if not level:
            for i, j in zip(order[a], order[b]):
                compare(i, j)
            return
        width = len(tree.levels[level - 1][0])
        step = np.arange(FAN_OUT)
        # A bounded number of pairs at once; what they link is known to those that follow.
        for k in range(0, len(a), 4096):
            left = (a[k:k + 4096, None, None] * FAN_OUT + step[:, None] + 0 * step).ravel()
            right = (b[k:k + 4096, None, None] * FAN_OUT + 0 * step[:, None] + step).ravel()
            inside = (left < width) & (right < width) & ((left < right) | ((left == right) & (level > 1)))
            if inside.any():
                visit(level - 1, left[inside], right[inside])

    visit(len(tree.levels) - 1, np.array([0]), np.array([0]))
    return links


def _candidate_groups(sets: DataFrame, block_shingles: int) -> DataFrame:
    """(doc_id, pool, left, right): the documents to compare with each other, a large pool in pairs of blocks."""
    spark = sets.sparkSession
    classes = sets.where("n_shingles > 0").groupBy("digest", "digest2").agg(
        F.min("doc_id").alias("id"), F.any_value("keys").alias("keys"), F.any_value("n_shingles").alias("n"))
    filed = classes.select("id", F.explode("keys").alias("key"))
    first = filed.groupBy("key").agg(F.min("id").alias("a"), F.count("*").alias("n")).where("n > 1")
    pairs = filed.join(first, "key").where("id <> a").select("a", F.col("id").alias("b")).distinct()
    pools = connected_components(pairs, spark).select(F.col("node").alias("id"), F.col("component").alias("pool"))
    members = pools.join(classes.select("id", "n"), "id")
    blocks = members.groupBy("pool").agg(F.ceil(F.sum("n") / block_shingles).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    placed = members.join(blocks, "pool").select("id", "pool", "blocks", own.alias("own"))
    other = F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("own"))))
    return placed.withColumn("other", other).select(
        F.col("id").alias("doc_id"), "pool", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"))


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 3,
                      similarity: float = 0.9, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Components of documents linked by a Jaccard similarity of at least ``similarity`` (0.8 or more).

    From a similarity of 0.88 on no link is lost; below, see ``minhash_keys``.

    Returns doc_id, n_shingles and component_id, the smallest id reachable by
    links, one row per row of ``docs``. A set holds the distinct runs of
    ``length`` words (split at ASCII white space, A-Z lower-cased); a shorter
    text is one run. Documents without words, or with a null text, are linked
    with nothing. Rows that share an id are one document; ids are integers, and
    a null id has a null component. Other columns are not read.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sums, others, keys = [], [], [], []
            for _, members in shingle_sets(batch["text"], length):
                sizes.append(len(members))
                sums.append(mix(members).sum(dtype=np.uint64))
                others.append(mix(members ^ np.uint64(0x5BF03635)).sum(dtype=np.uint64))
                keys.append(candidate_keys(members, similarity).view(np.int64) if len(members) else np.zeros(0, np.int64))
            bounds = np.concatenate([[0], np.cumsum([len(k) for k in keys])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(np.array(sums, np.uint64).view(np.int64)),
                 pa.array(np.array(others, np.uint64).view(np.int64)),
                 pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate([*keys, np.zeros(0, np.int64)])))],
                ["doc_id", "n_shingles", "digest", "digest2", "keys"])

    def link(table: pa.Table) -> pa.Table:
        ids, sets = table["doc_id"].to_numpy(), []
        for column in table["text"].chunks:
            sets += [members for _, members in shingle_sets(column, length)]
        full = [i for i, s in enumerate(sets) if len(s)]
        found = links_within([sets[i] for i in full], similarity) if full else []
        return pa.table({"a": pa.array([ids[full[i]] for i, _ in found], pa.int64()),
                         "b": pa.array([ids[full[j]] for _, j in found], pa.int64())})

    sets = cut_lineage(rows.mapInArrow(
        describe, "doc_id bigint, n_shingles bigint, digest bigint, digest2 bigint, keys array<bigint>"), spark)
    groups = cut_lineage(_candidate_groups(sets, block_shingles), spark)
    near = rows.join(groups, "doc_id").groupBy("pool", "left", "right").applyInArrow(link, "a bigint, b bigint")
    filled = sets.where("n_shingles > 0 and doc_id is not null")
    same = filled.groupBy("digest", "digest2").agg(F.min("doc_id").alias("a"))
    copies = filled.join(same, ["digest", "digest2"]).where("a <> doc_id").select("a", F.col("doc_id").alias("b"))
    components = connected_components(near.unionByName(copies), spark)
    return (sets.select("doc_id", "n_shingles").join(components, F.col("doc_id") == F.col("node"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 5,
                     similarity: float = 0.8) -> DataFrame:
    """``docs`` with only the smallest id of each group of near copies; columns are unchanged, null ids stay."""
    found = similar_documents(docs, id_col, text_col, length, similarity)
    extra = found.where("component_id <> doc_id").select(F.col("doc_id").alias(id_col)).distinct()
    return docs.join(extra, docs[id_col] == extra[id_col], "left_anti")
