import hashlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tillcast.llm import passage_dedup, suffix_merge


def expected(rows):
    """Every 50-byte string of every text, with the smallest document it starts in."""
    texts = {doc: (text or "").encode() for doc, text in rows if doc is not None}
    first = {}
    for doc in sorted(texts):
        for i in range(len(texts[doc]) - 49):
            first.setdefault(texts[doc][i:i + 50], doc)
    out = []
    for doc, text in sorted(texts.items()):
        gone = np.zeros(len(text) + 2, bool)
        for i in range(len(text) - 49):
            if first[text[i:i + 50]] < doc:
                gone[i + 1:i + 51] = True
        kept = bytes(np.frombuffer(text, np.uint8)[~gone[1:-1]])
        edges = np.flatnonzero(gone[1:] != gone[:-1]).tolist()
        out.append((doc, len(text), list(zip(edges[::2], edges[1::2])), hashlib.sha256(kept).hexdigest(), kept))
    return out


def found(docs, with_kept=True):
    rows = passage_dedup.drop_repeated_passages(docs, with_kept).collect()
    return sorted((r.doc_id, r.n_bytes, [tuple(span) for span in r.removed], r.kept_sha256, bytes(r.kept) if with_kept else None) for r in rows)


def test_equals_a_table_of_all_strings(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    rows = [(r.doc_id, r.text) for r in table.collect()]
    sentence = "Äpfel und Birnen, so steht es hier, fallen nicht weit vom Stamm. "
    # Made-up odd texts: periodic ones, strings of 49 to 51 bytes, characters cut by a span, null, empty and negative ids.
    rows += [(10**6 + i, text) for i, text in enumerate(
        ["-" * 500, "x" + "-" * 300, "-" * 49, "-" * 50, sentence, "A" + sentence[:40] + "é", sentence * 3, None, "", "ab" * 200, "ba" * 100,
         sentence[1:] + "!" + sentence[:-9], "-" * 51 + sentence[5:60]])] + [(-5, sentence + "?"), (None, sentence)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as place", "true as removed").repartition(5)
    assert found(docs) == expected(rows)


def test_empty_table(spark):
    assert found(spark.createDataFrame([], "doc_id long, text string")) == []


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text("ab", max_size=40), min_size=1, max_size=12), st.integers(1, 4), st.integers(8, 20))
def test_merged_transforms_hold_all_repeated_strings(strings, cuts, length):
    texts = [np.frombuffer(s.encode() + bytes([suffix_merge.END]), np.uint8) for s in strings]
    groups = [texts[i::cuts] for i in range(cuts) if texts[i::cuts]]
    shards = [suffix_merge.transform(np.concatenate(group)) for group in groups]
    places, intervals = suffix_merge.repeated(shards, length)
    joined = b"".join(shard.text.tobytes() for shard in shards)
    whole = {}
    for i in range(len(joined) - length + 1):
        if suffix_merge.END not in joined[i:i + length]:
            whole.setdefault(joined[i:i + length], []).append(i)
    got = {}
    for place, interval in zip(places.tolist(), intervals.tolist()):
        if place + length <= len(joined) and suffix_merge.END not in joined[place:place + length]:
            got.setdefault(interval, []).append(place)
    assert sorted(map(sorted, got.values())) == sorted(p for p in whole.values() if len(p) > 1)
