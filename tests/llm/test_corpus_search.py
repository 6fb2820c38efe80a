"""Operators that compare documents, against brute force on rows made up for the tests."""

import random
from itertools import combinations

import numpy as np
import pytest

from tillcast.llm import decontamination, line_dedup, signature_join
from tillcast.llm.components import connected_components

rng = random.Random(4)
VOCABULARY = ["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(3000)]


def prose(n):
    return [rng.choice(VOCABULARY) for _ in range(n)]


def edited(words, times):
    words = list(words)
    for _ in range(times):
        words[rng.randrange(len(words))] = rng.choice(VOCABULARY)
    return words


@pytest.fixture(scope="module")
def copies():
    """Groups of near copies that lie around the threshold, exact copies, and odd rows."""
    rows, n = [], 0
    for size in (4, 12, 40, 150, 600):
        for _ in range(4):
            base = prose(size)
            for times in range(6):
                rows.append((n, " ".join(edited(base, times * size // 150 + times % 3))))
                n += 1
    return [*rows, (n, rows[7][1].upper()), (n + 1, None), (n + 2, ""), (n + 3, " \n"), (n + 4, rows[0][1]), (n + 4, rows[0][1])]


@pytest.mark.parametrize("length,similarity,block", [(3, 0.9, 4_000_000), (3, 0.9, 300), (5, 0.8, 4_000_000)])
def test_similar_documents_match_all_pairs(spark, copies, length, similarity, block):
    sets = {}
    for doc_id, text in copies:
        w = (text or "").lower().split()
        sets[doc_id] = {tuple(w[i:i + length]) for i in range(max(len(w) - length + 1, min(len(w), 1)))}
    group = {k: k for k in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= round(100 * similarity) * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {k: new if v == old else v for k, v in group.items()}
    docs = spark.createDataFrame([(*r, 1) for r in copies], "doc_id bigint, text string, component int")
    found = signature_join.similar_documents(docs, length=length, similarity=similarity, block_shingles=block).collect()
    assert len(found) == len(copies)
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {(k, len(sets[k]), group[k]) for k in sets}
    assert signature_join.similar_documents(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    order = list(range(60))
    rng.shuffle(order)
    links = spark.createDataFrame([*zip(order, order[1:]), (100, 101), (102, 102), (None, 5)], "a bigint, b bigint")
    found = {r.node: r.component for r in connected_components(links, spark).collect()}
    assert found == {**dict.fromkeys(range(60), 0), 100: 100, 101: 100, 102: 102}


def test_leaks_are_found_whole_edited_and_in_part(spark):
    items = [prose(40), prose(200), prose(3), prose(8)]
    noise = lambda: prose(150)
    texts = {1: noise() + items[0] + noise(), 2: noise() + edited(items[0], 6), 3: noise(), 4: items[1][60:140] + noise(),
             5: [w.upper() + "," for w in items[3]], 6: items[2] + noise()}
    docs = spark.createDataFrame([*((k, " ".join(v), "x") for k, v in texts.items()), (7, None, "x"), (8, "", None)],
                                 "doc_id int, text string, item_id string")
    benchmark = spark.createDataFrame([*((k, " ".join(v)) for k, v in enumerate(items)), (9, None), (0, " ".join(items[0]))],
                                      "item_id bigint, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {(1, 0), (2, 0), (4, 1), (5, 3)}
    assert {r.doc_id for r in decontamination.drop_leaked(docs, benchmark).collect()} == {3, 6, 7, 8}
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_alignment_matches_the_textbook_recurrence():
    random_words = np.random.default_rng(1).integers(2, 6, (20, 9)).astype(np.uint64), np.random.default_rng(2).integers(2, 6, (20, 14)).astype(np.uint64)
    for a, b, score in zip(*random_words, decontamination.align(*random_words)):
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, j in np.ndindex(len(a), len(b)):
            table[i + 1, j + 1] = max(0, table[i, j] + (2 if a[i] == b[j] else -1), table[i, j + 1] - 1, table[i + 1, j] - 1)
        assert score == table.max()


def test_repeated_lines_stay_where_they_come_first(spark):
    line, other = " ".join(prose(60)) + ".", " ".join(prose(20))
    nearly = " ".join(edited(line.split(), 1))
    rows = [(1, f"{other}\n{line}"), (2, f"Own words.\n{line.upper()}!"), (3, line), (4, "Own words."), (5, None), (6, ""),
            (7, f"{' '.join(prose(30))}\n{line}\n{line}"), (8, f"x\n{nearly}")]
    docs = spark.createDataFrame([(*r, "kept") for r in rows], "doc_id int, text string, gone string")
    found = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert found == {1: rows[0][1], 2: "Own words.", 5: None, 6: "", 7: rows[6][1].split("\n")[0], 8: "x"}
    assert line_dedup.drop_repeated_lines(docs).columns == docs.columns
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_short_lines_are_compared_exactly(spark):
    rows = [(1, "All rights reserved.\nPage 1\n}"), (2, "Some text\n  ALL rights reserved.\nPage 2\n}"), (3, "All rights preserved.\n\n}")]
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert {r.doc_id: r.text for r in found} == {1: rows[0][1], 2: "Some text\nPage 2\n}", 3: rows[2][1]}


def test_all_near_copies_of_lines_go(spark):
    rows = []
    for n in [*range(8, 30), 60, 61]:
        base = prose(n)
        rows.append(base)
        for _ in range(4):
            copy = edited(base, n * 15 // 100 - 1)
            at = rng.randrange(len(copy))
            # The last edit replaces, drops or adds a word.
            rows.append(copy[:at] + rng.choice([["replaced"], [], ["added", copy[at]]]) + copy[at + 1:])

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    group = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if min(len(rows[a]), len(rows[b])) >= 8 and distance(rows[a], rows[b]) <= max(len(rows[a]), len(rows[b])) * 15 // 100:
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    docs = spark.createDataFrame([(k, " ".join(r)) for k, r in enumerate(rows)], "doc_id int, text string")
    assert {r.doc_id for r in line_dedup.drop_repeated_lines(docs).collect()} == set(group)


def test_lines_are_filed_once_under_each_short_hash(spark):
    again = prose(6) * 4
    lines = spark.createDataFrame([(k, " ".join(words)) for k, words in enumerate([again, [*again[:-1], "other"], prose(24)])], "line bigint, text string")
    distinct = lines.select("line", line_dedup._two_bytes_each(line_dedup._normal_words(lines.text)).alias("codes"))
    filed = [(r.line, r.run) for r in line_dedup.rare_runs(distinct, 4, 0.85).collect()]
    assert {line for line, _ in filed} == {0, 1}
    assert len(set(filed)) == len(filed)
    assert all(0 <= run < 1 << line_dedup.RUN_BITS for _, run in filed)
