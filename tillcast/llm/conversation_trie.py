"""Prefix trie of conversations: which openings they share, and what storing each once would save.

Every conversation is a path of turns from a textless root, and conversations
that begin alike share nodes. A first pass counts prefix digests in a
count-min sketch. Where the estimate is one, a prefix surely belongs to a
single conversation, so the rest of that conversation becomes nodes on the
spot. Only prefixes that may be shared are grouped exactly.

A node is known by its smallest member and its depth. From the depth on where
a conversation is the smallest member, it stays so down to its end. That lets
the sums over a subtree be taken over the members of its top node, in one
aggregation for all depths.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.llm import bit_filter
from tillcast.session import cut_lineage

_SPACE = "\\x20\\x09-\\x0D"
#: Ids that one row holds while the ends of a node are hashed.
_ENDS_PER_ROW = 1 << 16
_EMPTY_SHA256 = hashlib.sha256(b"").hexdigest()


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, at, turn_1, turn_2, words): each turn's place from 1, a 128-bit hash and the number of words.

    Turns stand in the order of ``turn``, null first; those with one number in
    the order of role and text (by its first 32 characters and a hash).
    """
    turns = conversations.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = turns.select(
        "conv_id", "turn", "role", F.substring("text", 1, 32).alias("start"), F.xxhash64("role", "text").alias("turn_1"),
        F.xxhash64(F.lit(1), "text", "role").alias("turn_2"), F.regexp_count("text", F.lit(f"[^{_SPACE}]+")).cast("long").alias("words"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "start", "turn_1", "turn_2")
    return turns.select("conv_id", F.row_number().over(order).alias("at"), "turn_1", "turn_2", "words")


def with_shared_openings(turns: DataFrame, family: int = 20, openings: int = 4) -> DataFrame:
    """``turns`` after each conversation's opening was replaced by that of the first of its family.

    Conversation c takes its first h turns from conversation c - c % ``family``
    (none if that is absent), where h is the checksum of c's digits modulo
    ``openings``; its own first h turns go. Places are kept, so they may have gaps.
    """
    head = F.crc32(F.col("conv_id").cast("string")) % openings
    first = F.col("conv_id") - F.col("conv_id") % family
    taken = turns.where((F.col("conv_id") == first) & (F.col("at") < openings)).withColumnRenamed("conv_id", "first")
    takers = turns.where("at = 1").select("conv_id", first.alias("first"), head.alias("head"))
    copied = takers.join(taken, "first").where("at <= head").select(*turns.columns)
    return turns.where(F.col("at") > head).unionByName(copied)


def _prefixes(turns: DataFrame) -> DataFrame:
    """Each turn's depth and a digest of the turns down to it, sorted by conversation and depth within each partition.

    A digest is the exclusive or of all turns hashed with their depths, which a
    running window finds without holding a conversation in memory.
    """
    path = Window.partitionBy("conv_id").orderBy("at")
    down = path.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = turns.select("conv_id", "at", "words", "turn_1", "turn_2", F.row_number().over(path).alias("depth"))
    hashed = numbered.select("conv_id", "at", "words", "depth", F.xxhash64("depth", "turn_1", "turn_2").alias("part_1"),
                             F.xxhash64("turn_2", "depth", "turn_1").alias("part_2"))
    return hashed.select("conv_id", "depth", "words", F.bit_xor("part_1").over(down).alias("node_1"),
                         F.bit_xor("part_2").over(down).alias("node_2"), F.lead("depth").over(path).isNull().alias("last"),
                         F.lead("depth", 2).over(path).isNull().alias("next_last"))


def _cells(bits: int) -> list[Column]:
    """A digest's cells in the two rows of the sketch, which lie one after the other."""
    half = bits // 2
    return [bit_filter.place(F.xxhash64("node_1", "node_2"), half), bit_filter.place(F.xxhash64("node_2", "node_1"), half) + half]


def _begun(conversation: np.ndarray, alone: np.ndarray, carried: bool) -> np.ndarray:
    """For sorted rows, whether one ``alone`` was at or above each row of its conversation; ``carried`` is that of the row before."""
    at = np.arange(len(alone))
    first = np.maximum.accumulate(np.where(np.append(True, conversation[1:] != conversation[:-1]), at, 0))
    return (np.maximum.accumulate(np.where(alone, at, -1)) >= first) | (carried & (first == 0))


def _screened(turns: DataFrame, bits: int) -> DataFrame:
    """Prefixes with ``tail`` and ``above_tail``: they, or the ones right above them, surely belong to one conversation."""
    crowded = (_prefixes(turns).select(F.explode(F.array(*_cells(bits))).alias("cell"))
               .groupBy("cell").agg(F.count("*").alias("n")).where("n > 1").select("cell"))
    array = turns.sparkSession.sparkContext.broadcast(bit_filter.collect_bits(crowded, bits))

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, carried = None, False
        for batch in filter(len, batches):
            conversation = batch["conv_id"].to_numpy()
            one, two = (bit_filter.is_set(array.value, batch[name].to_numpy()) for name in ("cell_1", "cell_2"))
            same = conversation[0] == last
            tail = _begun(conversation, ~(one & two), bool(same and carried))
            above = np.append(same and carried, tail[:-1] & (conversation[1:] == conversation[:-1]))
            last, carried = conversation[-1], tail[-1]
            yield pa.record_batch({name: batch[name] for name in batch.schema.names[:-2]} | {"tail": tail, "above_tail": above})

    prefixes = _prefixes(turns)
    schema = ", ".join(f"{name} {kind}" for name, kind in prefixes.dtypes)
    return (prefixes.select("*", *[cell.alias(f"cell_{i}") for i, cell in enumerate(_cells(bits), 1)])
            .mapInArrow(screen, f"{schema}, tail boolean, above_tail boolean"))


def _ends(members: DataFrame) -> DataFrame:
    """(node_1, node_2, ends_sha256) of the conversations that end at each node, by streaming their sorted ids."""
    rows = (members.groupBy("node_1", "node_2", F.floor(F.col("conv_id") / _ENDS_PER_ROW).alias("block"))
            .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
            .repartition("node_1", "node_2").sortWithinPartitions("node_1", "node_2", "block"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            out = []
            for one, two, ids in zip(*(batch[name].to_pylist() for name in ("node_1", "node_2", "ids"))):
                if (one, two) == node:
                    state.update(b",")
                else:
                    if node:
                        out.append((*node, state.hexdigest()))
                    node, state = (one, two), hashlib.sha256()
                state.update(ids.encode())
            yield _digest_rows(out)
        if node:
            yield _digest_rows([(*node, state.hexdigest())])

    return rows.select("node_1", "node_2", "ids").mapInArrow(digests, "node_1 long, node_2 long, ends_sha256 string")


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    one, two, digest = zip(*rows) if rows else ((), (), ())
    return pa.record_batch({"node_1": pa.array(one, pa.int64()), "node_2": pa.array(two, pa.int64()),
                            "ends_sha256": pa.array(digest, pa.string())})


def prefix_trie(turns: DataFrame, conversations: DataFrame, sketch_bits: int = bit_filter.BITS) -> DataFrame:
    """One row per distinct prefix of the given conversations.

    ``turns`` has (conv_id, at, turn_1, turn_2, words) as from
    ``ordered_turns``; ``conversations`` has all ids (``conv_id``, distinct),
    also of those without turns. A node's row tells its smallest member and depth
    (together its key), the parent's smallest member (null at the root), the numbers of members, of children and of
    childless nodes below or at it, the words saved below and at it when
    each node is kept once, and a digest of the members that end there. The
    size of the sketch changes only how many rows are grouped. Without
    conversations there is no root and the result is empty.
    """
    spark = turns.sparkSession
    screened = cut_lineage(_screened(turns, sketch_bits), spark)
    root = (conversations.join(screened.where("depth = 1").select("conv_id", F.col("last").alias("next_last")), "conv_id", "left")
            .selectExpr("conv_id", "0 as depth", "0L as words", "0L as node_1", "0L as node_2", "next_last is null as last",
                        "coalesce(next_last, true) as next_last"))
    shared = screened.where("not tail").select(*root.columns).unionByName(root)
    nodes = shared.groupBy("node_1", "node_2").agg(F.min("conv_id").alias("owner"), F.count("*").alias("members"),
                                                   F.count_if("last").alias("ends"))
    # Upwards along each conversation, so that running values are those of its part below a node.
    up = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    unowned_words = F.sum(F.when(F.col("owned"), 0).otherwise(F.col("words")))
    paths = cut_lineage(
        shared.join(nodes, ["node_1", "node_2"]).withColumn("owned", F.expr("owner = conv_id")).select(
            "*", F.lead("owner").over(up).alias("above"), (F.row_number().over(up) == 1).alias("deepest"),
            unowned_words.over(up.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("saves"),
            F.first(F.expr("not last or (owned and members = ends)")).over(up).alias("leaf"),
            (F.expr("not last") & F.coalesce(F.lag("owned").over(up), F.lit(True))).alias("child")), spark)

    sums = paths.groupBy("node_1", "node_2").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").cast("long").alias("depth"),
        F.max(F.when(F.col("owned"), F.col("above"))).alias("parent_conv_id"), F.count("*").alias("n_convs"),
        F.count_if("child").alias("n_children"), F.count_if("leaf").alias("n_leaves"), F.sum("saves").alias("saved_tokens"))
    grouped = (sums.join(_ends(paths.where("last")), ["node_1", "node_2"], "left")
               .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(_EMPTY_SHA256))).drop("node_1", "node_2"))
    tops = paths.where("deepest and not last").selectExpr("conv_id", "depth + 1 as depth", "owner as parent", "next_last as last")
    rest = screened.where("above_tail").selectExpr("conv_id", "depth", "conv_id as parent", "last")
    return grouped.unionByName(_lone_nodes(tops.unionByName(rest)))


def _lone_nodes(rows: DataFrame) -> DataFrame:
    """Nodes with one member, from (conv_id, depth, parent, last)."""
    own_end = F.sha2(F.col("conv_id").cast("string"), 256)
    return rows.select(
        "conv_id", F.col("depth").cast("long").alias("depth"), F.col("parent").alias("parent_conv_id"), F.expr("1L as n_convs"),
        F.expr("if(last, 0L, 1L) as n_children"), F.expr("1L as n_leaves"), F.expr("0L as saved_tokens"),
        F.when(F.col("last"), own_end).otherwise(_EMPTY_SHA256).alias("ends_sha256"))


def shared_prefixes(conversations: DataFrame, sketch_bits: int = bit_filter.BITS) -> DataFrame:
    """The prefix trie of ``conversations`` (conv_id, turn, role, text) with shared family openings.

    A null role or text is empty and rows without ``conv_id`` are ignored;
    other columns aren't read. See ``with_shared_openings`` and ``prefix_trie``.
    """
    turns = cut_lineage(ordered_turns(conversations), conversations.sparkSession)
    return prefix_trie(with_shared_openings(turns), turns.where("at = 1").select("conv_id"), sketch_bits)
