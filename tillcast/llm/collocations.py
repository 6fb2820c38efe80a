"""Phrases whose words stand together more often than their parts would by chance.

Phrases of up to five words are counted through the longest ones alone: each
word starts one window of five columns, padded where its piece of text ends,
and ``rollup`` sums the counts of windows into those of all shorter phrases
that start them. To keep the windows few, a first pass counts words and pairs
by their hashes. A phrase can't be frequent where a pair in it is rare, so
windows end there too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillcast.llm import bit_filter, tokens
from tillcast.session import cut_lineage

LONGEST = 5
MIN_COUNT = 100
TOP = 2000
_WORDS = [f"w{i}" for i in range(1, LONGEST + 1)]

#: These end a piece of text; a phrase never reaches across them.
_BREAKS = np.zeros(256, bool)
_BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_SEPARATORS = _BREAKS.copy()
_SEPARATORS[[0x20, 0x09]] = True


def _language_keys(languages: pa.Array) -> np.ndarray:
    """Hash of each row's language, to keep equal words of two languages apart."""
    encoded = languages.dictionary_encode()
    names = encoded.dictionary.cast(pa.large_string())
    keys = np.zeros(len(names), np.uint64)
    for chunk in tokens.text_chunks(names):
        keys[chunk.first:chunk.first + chunk.rows] = tokens.span_hashes(chunk.data, chunk.bounds[:-1], chunk.bounds[1:])
    return keys[encoded.indices.to_numpy(zero_copy_only=False)]


def _keys(chunk: tokens.Chunk, languages: np.ndarray) -> tuple[tokens.Words, np.ndarray, np.ndarray, np.ndarray]:
    """Words of a chunk, their keys, whether the next word follows in the same piece, and the keys of such pairs."""
    found = tokens.words(chunk, _SEPARATORS)
    row = np.repeat(np.arange(chunk.rows), np.diff(found.bounds))
    keys = tokens.mix(found.hashes + languages[chunk.first + row])
    breaks = np.zeros(len(chunk.data) + 1, np.int32)
    np.cumsum(_BREAKS[chunk.data], out=breaks[1:])
    followed = np.zeros(len(keys), bool)
    followed[:-1] = (row[1:] == row[:-1]) & (breaks[found.starts[1:]] == breaks[found.ends[:-1]])
    first = np.flatnonzero(followed)
    return found, keys, followed, tokens.mix(keys[first] * np.uint64(31) + keys[first + 1])


def _count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = _language_keys(batch["lang"])
        names = np.array(batch["lang"].to_pylist(), object)
        for chunk in tokens.text_chunks(batch["text"]):
            found, keys, _, pairs = _keys(chunk, languages)
            unique, counts = np.unique(np.concatenate([keys, pairs]), return_counts=True)
            yield pa.record_batch({"lang": pa.nulls(len(unique), pa.string()), "key": unique.view(np.int64), "n": counts})
            totals: dict[str, int] = {}
            for name, n in zip(names[chunk.first:chunk.first + chunk.rows], np.diff(found.bounds)):
                totals[name] = totals.get(name, 0) + int(n)
            yield pa.record_batch({"lang": pa.array(list(totals), pa.string()), "key": pa.nulls(len(totals), pa.int64()),
                                   "n": pa.array(list(totals.values()), pa.int64())})


def _frequent_runs(array: np.ndarray, bits: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's frequent words in lower case: a space joins those of a frequent pair, a line feed parts the others."""
    def frequent(keys: np.ndarray) -> np.ndarray:
        return bit_filter.is_set(array, keys & np.uint64(bits - 1))

    for batch in batches:
        languages = _language_keys(batch["lang"])
        for chunk in tokens.text_chunks(batch["text"]):
            found, keys, followed, pairs = _keys(chunk, languages)
            kept = frequent(keys)
            joined = followed.copy()
            joined[followed] = frequent(pairs)
            joined[:-1] &= kept[1:]
            lengths = np.where(kept, found.ends - found.starts + 1, 0)
            ends = np.cumsum(lengths)
            at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(found.starts - ends + lengths, lengths)
            data = np.append(chunk.data, np.uint8(0))[at]
            data[(data >= 65) & (data <= 90)] += 32
            data[ends[kept] - 1] = np.where(joined[kept], ord(" "), ord("\n"))
            bounds = np.concatenate([[0], ends])[found.bounds].astype(np.int64)
            runs = pa.LargeStringArray.from_buffers(chunk.rows, pa.py_buffer(bounds), pa.py_buffer(data))
            yield pa.record_batch({"lang": batch["lang"].slice(chunk.first, chunk.rows), "runs": runs.cast(pa.string())})


def count_phrases(docs: DataFrame, min_count: int = MIN_COUNT, bits: int = bit_filter.BITS) -> tuple[DataFrame, DataFrame]:
    """Frequent phrases (lang, words, f) of one to five words, and the number of words (lang, n).

    Columns ``text`` and ``lang`` are read; a null text is empty and a null
    language is ``und``. A-Z count as a-z. Both counts are over all texts.
    """
    spark: SparkSession = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counts = (texts.mapInArrow(_count_keys, "lang string, key long, n long").groupBy("lang", "key").agg(F.sum("n").alias("n"))
              .where(F.col("lang").isNotNull() | (F.col("n") >= min_count)))
    counts = cut_lineage(counts, spark)
    array = spark.sparkContext.broadcast(
        bit_filter.collect_bits(counts.where("lang is null").select(bit_filter.place(F.col("key"), bits)), bits))
    runs = (texts.mapInArrow(lambda batches: _frequent_runs(array.value, bits, batches), "lang string, runs string")
            .select("lang", F.explode(F.split("runs", "\n")).alias("run")).where("run <> ''")
            .groupBy("lang", "run").agg(F.count("*").alias("n")))
    windows = (runs.select("lang", "n", F.split("run", " ").alias("run")).select("lang", "n", "run", F.posexplode("run").alias("at", "w1"))
               .select("lang", "n", "w1", *[F.coalesce(F.get("run", F.col("at") + i), F.lit("")).alias(f"w{i + 1}")
                                            for i in range(1, LONGEST)]))
    # A level of the rollup leaves later words null; a padded window counts at the levels of its own words.
    phrases = (windows.rollup("lang", *_WORDS).agg(F.sum("n").alias("f"))
               .where((F.col("f") >= min_count) & F.col("w1").isNotNull())
               .select("lang", F.array(*_WORDS).alias("words"), "f")
               .where("not array_contains(filter(words, w -> w is not null), '')")
               .select("lang", F.expr("filter(words, w -> w is not null)").alias("words"), "f"))
    return phrases, counts.where("lang is not null").select("lang", "n")


def find_collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than by chance.

    A phrase of two to five words that occurs ``a`` times (``min_count`` or
    more) is cut after each of its words; ``l`` and ``r`` are the counts of the
    two parts, and 1000 * a * n / (l * r) of the cut with the lowest such value
    is its score, in exact whole numbers (``n``: words of the language). A
    phrase that never occurs outside one longer phrase is left out. An empty
    table, or one without frequent phrases, gives no rows.
    """
    phrases, totals = count_phrases(docs, min_count)
    phrases = cut_lineage(phrases, docs.sparkSession)
    candidates = phrases.where(F.size("words") > 1).withColumnRenamed("f", "a")

    inside = (candidates.where(F.size("words") > 2)
              .select("lang", "a", F.explode(F.expr(
                  "flatten(transform(sequence(2, size(words) - 1), k -> "
                  "transform(sequence(1, size(words) - k + 1), i -> slice(words, i, k))))")).alias("words"))
              .groupBy("lang", "words").agg(F.max("a").alias("longer")))

    def part(name: str) -> DataFrame:
        return phrases.select("lang", F.col("words").alias(f"{name}_words"), F.col("f").alias(name))

    exact = "cast({} as decimal(18, 0))"
    scored = (candidates.withColumn("k", F.explode(F.expr("sequence(1, size(words) - 1)")))
              .withColumn("l_words", F.expr("slice(words, 1, k)"))
              .withColumn("r_words", F.expr("slice(words, k + 1, size(words) - k)"))
              .join(part("l"), ["lang", "l_words"]).join(part("r"), ["lang", "r_words"])
              .join(totals, "lang")
              .withColumn("score", F.expr(f"(1000 * {exact.format('a')} * {exact.format('n')}) div "
                                          f"({exact.format('l')} * {exact.format('r')})"))
              .groupBy("lang", "words", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    ranked = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.join(inside, ["lang", "words"], "left").where("longer is null or longer < a")
            .select("lang", F.array_join("words", " ").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score")
            .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
