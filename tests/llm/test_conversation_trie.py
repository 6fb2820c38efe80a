import hashlib
import math
import re
import zlib
from collections import defaultdict

import pytest

from tillcast.llm import conversation_trie


def expected(rows):
    """Every prefix of every conversation as a set of members, and sums by walking the tree."""
    original = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            original[conv].append(((turn is not None, turn or 0), role or "", text or ""))
    original = {conv: [turn[1:] for turn in sorted(turns)] for conv, turns in original.items()}
    rebuilt = {}
    for conv, turns in original.items():
        head = zlib.crc32(str(conv).encode()) % 4
        rebuilt[conv] = original.get(conv - int(math.fmod(conv, 20)), [])[:head] + turns[head:]
    members = defaultdict(list)
    for conv, turns in rebuilt.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    out = {}
    for node in sorted(members, key=len, reverse=True):
        below = [out[child] for child in children[node]]
        words = len(re.findall("[^\x20\x09-\x0d]+", node[-1][1])) if node else 0
        ends = ",".join(map(str, sorted(c for c in members[node] if len(rebuilt[c]) == len(node))))
        out[node] = (min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(below),
                     sum(b[5] for b in below) or 1, sum(b[6] for b in below) + (len(members[node]) - 1) * words,
                     hashlib.sha256(ends.encode()).hexdigest())
    return sorted(out.values(), key=lambda row: row[:2])


# Made-up turns: equal conversations, shared openings, a null in each column, empty texts and one turn number given twice.
ODD = ([(c, t, "user", "same turn") for c in range(100, 140) for t in range(c % 5)]
       + [(c, t, "user", f"turn {t % 3} of  many") for c in range(200, 230) for t in range(9)]
       + [(300, None, None, None), (300, 1, "user", None), (300, 1, "user", None), (300, 1, None, "b"), (300, 1, "bot", "a"),
          (301, 5, "", ""), (-7, 0, "user", "below zero"), (None, 0, "user", "no conversation"), (320, 0, "user", "same turn")])


@pytest.mark.parametrize("sketch_bits", [1 << 26, 1 << 10])
def test_equals_sets_of_members(spark, data_dir, sketch_bits):
    table = spark.read.parquet(f"{data_dir}/sf0.001/conversations.parquet").select("conv_id", "turn", "role", "text")
    rows = [row for row in map(tuple, table.collect()) if row[0] < 60] + ODD
    given = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 as depth", "'x' as owner")
    found = conversation_trie.shared_prefixes(given, sketch_bits).collect()
    assert sorted(map(tuple, found), key=lambda row: row[:2]) == expected(rows)


def test_no_conversations_no_nodes(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_trie.shared_prefixes(empty).count() == 0
