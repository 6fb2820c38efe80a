"""Language identification that allows several languages in one document.

Byte n-gram counts of labelled documents give the likelihood of every short
stretch of text under each language. Expectation-maximisation then finds the
proportions of the languages in a document, and a penalty on each further
language decides how many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.llm.tokens import Chunk, text_chunks

BUCKETS = 1 << 16
STRETCH = 48
ROUNDS = 12
_COUNTS = "lang string, counts binary"


def _grams(chunk: Chunk) -> np.ndarray:
    """Bucket of the four bytes from each place on; the last three of a row look into the next one."""
    b = np.concatenate([chunk.data, np.full(3, 32, np.uint8)]).astype(np.uint32)
    four = b[:-3] | b[1:-2] << np.uint32(8) | b[2:-1] << np.uint32(16) | b[3:] << np.uint32(24)
    return (four * np.uint32(2654435761)) >> np.uint32(16)


@dataclass
class LanguageModel:
    """``log_likelihood`` has a row for each n-gram bucket and a column for each language."""

    languages: list[str]
    log_likelihood: np.ndarray

    def proportions(self, chunk: Chunk, max_languages: int = 4) -> np.ndarray:
        """Share of each language in each row; rows without text have equal shares."""
        sizes = np.diff(chunk.bounds)
        n_rows, n_langs = len(sizes), len(self.languages)
        shares = np.full((n_rows, n_langs), 1 / n_langs)
        rows = np.flatnonzero(sizes)
        if not len(rows):
            return shares
        pieces = -(-sizes[rows] // STRETCH)
        first = np.concatenate([[0], np.cumsum(pieces)])
        at = (np.arange(first[-1]) - np.repeat(first[:-1], pieces)) * STRETCH + np.repeat(chunk.bounds[rows], pieces)
        # Overlapping n-grams repeat each byte's evidence four times.
        log_p = np.add.reduceat(self.log_likelihood[_grams(chunk)], at, axis=0).astype(np.float64) / 4
        best = log_p.max(axis=1, keepdims=True)
        likelihood = np.exp(log_p - best)
        owner = np.repeat(np.arange(len(rows)), pieces)

        def fit(allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            mix = allowed / allowed.sum(axis=1, keepdims=True)
            for _ in range(ROUNDS):
                joint = likelihood * mix[owner]
                total = np.maximum(joint.sum(axis=1, keepdims=True), 1e-300)
                mix = np.add.reduceat(joint / total, first[:-1], axis=0) / pieces[:, None]
            total = np.maximum((likelihood * mix[owner]).sum(axis=1), 1e-300)
            return mix, np.add.reduceat(np.log(total), first[:-1])

        everything, _ = fit(np.ones((len(rows), n_langs)))
        rank = np.argsort(np.argsort(-everything, axis=1, kind="stable"), axis=1)
        chosen, score = None, None
        for size in range(1, min(max_languages, n_langs) + 1):
            mix, fitted = fit((rank < size).astype(float))
            penalised = fitted - size * (np.log(pieces) / 2 + 2)
            better = np.ones(len(rows), bool) if score is None else penalised > score
            chosen = mix if chosen is None else np.where(better[:, None], mix, chosen)
            score = np.where(better, penalised, penalised if score is None else score)
        shares[rows] = chosen
        return shares


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                  max_rows: int = 20_000) -> LanguageModel:
    """Learn the n-grams of each language from rows with a text and a language.

    About ``max_rows`` rows are used, as many of each language as there are,
    up to an equal share. They are picked by a hash of the text, so that the
    same rows are used however the table is split. Without any such row the
    only language is ``und``.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).dropna()
    # One row per language.
    sizes = rows.groupBy("lang").agg(F.count("*").alias("n"))
    shares = sizes.crossJoin(F.broadcast(sizes.agg(F.count("*").alias("languages")))).select(
        "lang", (F.lit(max_rows) / F.col("languages") / F.col("n") * 1_000_000).alias("share"))
    picked = rows.join(F.broadcast(shares), "lang").where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.col("share")).select("text", "lang")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang in pc.unique(batch["lang"]).to_pylist():
                texts = pc.utf8_lower(batch["text"].filter(pc.equal(batch["lang"], lang)))
                total = counts.setdefault(lang, np.zeros(BUCKETS, np.int64))
                for chunk in text_chunks(texts):
                    total += np.bincount(_grams(chunk), minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()),
                                          pa.array([c.tobytes() for c in counts.values()], pa.binary())],
                                         ["lang", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, counts in zip(batch["lang"].to_pylist(), batch["counts"].to_pylist()):
                totals[lang] = totals.get(lang, 0) + np.frombuffer(counts, np.int64)
        yield pa.record_batch({"lang": pa.array(list(totals), pa.string()),
                               "counts": pa.array([c.tobytes() for c in totals.values()], pa.binary())})

    # Added up on the executors: the driver gets one row per language.
    added = picked.mapInArrow(count, _COUNTS).repartition("lang").mapInArrow(add, _COUNTS).collect()
    totals = {row.lang: np.frombuffer(row.counts, np.int64) for row in added} or {"und": np.zeros(BUCKETS, np.int64)}
    languages = sorted(totals)
    counts = np.stack([totals[lang] for lang in languages], axis=1) + 0.5
    return LanguageModel(languages, np.log(counts / counts.sum(axis=0)).astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Languages of every whole text: doc_id, lang_pred, score, languages, shares.

    ``lang_pred`` is the language with the largest share and ``score`` that
    share; ``languages`` and ``shares`` list all that the document was found to
    hold. Texts that are null or have no letter get ``und``, 0 and empty lists.
    One row per row of ``docs``; columns not named are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    id_type = docs.schema[id_col].dataType.simpleString()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(shared.value.languages, object)
        for batch in batches:
            texts = pc.utf8_lower(pc.fill_null(batch["text"], ""))
            lettered = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False).astype(bool)
            for chunk in text_chunks(texts):
                shares = shared.value.proportions(chunk)
                ok = lettered[chunk.first:chunk.first + chunk.rows]
                best = shares.argmax(axis=1)
                found = [np.flatnonzero(s > 0.01) if good else [] for s, good in zip(shares, ok)]
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].slice(chunk.first, chunk.rows),
                    pa.array(np.where(ok, names[best], "und"), pa.string()),
                    pa.array(np.where(ok, np.clip(shares.max(axis=1), 0, 1), 0.0)),
                    pa.array([[names[k] for k in f] for f in found], pa.list_(pa.string())),
                    pa.array([[float(s[k]) for k in f] for s, f in zip(shares, found)], pa.list_(pa.float64()))],
                    ["doc_id", "lang_pred", "score", "languages", "shares"])

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        predict, f"doc_id {id_type}, lang_pred string, score double, languages array<string>, shares array<double>")
