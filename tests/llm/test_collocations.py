import re
from collections import Counter

from pyspark.sql import functions as F

from tillcast.llm import bit_filter, collocations


def expected(rows, min_count, top):
    """The definition spelled out: every phrase of every piece is counted on its own."""
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, 6):
                for i in range(len(words) - size + 1):
                    counts[lang, tuple(words[i:i + size])] += 1
    found = {}
    for (lang, phrase), a in counts.items():
        if len(phrase) == 1 or a < min_count:
            continue
        cuts = [(1000 * a * totals[lang] // (counts[lang, phrase[:k]] * counts[lang, phrase[k:]]), k) for k in range(1, len(phrase))]
        score, k = min(cuts)
        found[lang, phrase] = (score, a, counts[lang, phrase[:k]], counts[lang, phrase[k:]])
    inside = {}
    for (lang, phrase), (_, a, _, _) in found.items():
        for size in range(2, len(phrase)):
            for i in range(len(phrase) - size + 1):
                key = lang, phrase[i:i + size]
                inside[key] = max(inside.get(key, 0), a)
    out = []
    for lang in totals:
        kept = sorted((-score, -a, " ".join(phrase).encode(), l, r) for (at, phrase), (score, a, l, r) in found.items()
                      if at == lang and inside.get((at, phrase), 0) < a)
        out += [(lang, rank, phrase.decode(), -a, l, r, totals[lang], -score)
                for rank, (score, a, phrase, l, r) in enumerate(kept[:top], 1)]
    return sorted(out)


def test_equals_separate_counts_of_all_phrases(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("lang", "text")
    # Made-up odd texts: repeated words, pieces without words, letters outside ASCII and a null in each column.
    odd = [("en", "so so so so so so"), (None, "A b! A b\tc;a B\x0bc\x0dd ,, ."), ("en", None), ("en", ""), ("de", "ÄB äb ÄB äb " * 40),
           (None, "one two three four five six " * 30), ("xx", " \n ")]
    docs = docs.unionByName(spark.createDataFrame(odd, "lang string, text string")).withColumn("n", F.lit(1)).withColumn("w1", F.lit("x"))
    found = collocations.find_collocations(docs, min_count=5, top=300).collect()
    assert sorted(map(tuple, found)) == expected([(r.lang, r.text) for r in docs.collect()], 5, 300)
    assert found


def test_empty_table_has_no_phrases(spark):
    assert collocations.find_collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_bit_filter_finds_every_key(spark):
    keys = spark.range(0, 10**6, 997).select(F.xxhash64("id").alias("key"))
    array = bit_filter.collect_bits(keys.select(bit_filter.place(F.col("key"), 1 << 16)), 1 << 16)
    places = keys.select(bit_filter.place(F.col("key"), 1 << 16).alias("p")).toPandas()["p"].to_numpy()
    assert bit_filter.is_set(array, places).all()
    assert int.from_bytes(array.tobytes(), "little").bit_count() == len(set(places))
