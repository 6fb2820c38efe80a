"""Toxicity by a small convolutional network over hashed words, trained in numpy where the texts are.

Each word is the sum of two learned vectors, one for the whole word and one for
its first letters, so that new endings of a known stem are recognised. Filters
of one to three words slide over the text, and the strongest response of each
filter decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillcast.llm.tokens import SPACES_AND_MARKS, Chunk, span_hashes, text_chunks, words
from tillcast.session import cut_lineage

BUCKETS = 1 << 16
STEM_BYTES = 5
SIZE, FILTERS, WIDTHS = 8, 8, (1, 2, 3)
#: About how many texts a task learns from: with few, the copies of the model differ too much to be averaged.
TEXTS_A_TASK = 16_000
#: A language's threshold is calibrated on at least this many toxic texts.
TOXIC_TO_CALIBRATE = 5


def word_buckets(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """For each word its own bucket and its stem's (n x 2), and the words' bounds by row."""
    found = words(chunk, SPACES_AND_MARKS)
    stems = span_hashes(chunk.data, found.starts, np.minimum(found.ends, found.starts + STEM_BYTES))
    return np.stack([found.hashes >> np.uint64(48), stems >> np.uint64(48)], axis=1).astype(np.uint16), found.bounds


@dataclass
class ToxicityModel:
    """``embed`` holds word vectors, then stem vectors; ``thresholds`` has the best cut by language."""

    embed: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    weights: np.ndarray
    offset: float
    thresholds: dict[str, float] = field(default_factory=dict)
    default_threshold: float = 0.3

    def responses(self, buckets: np.ndarray, bounds: np.ndarray, places: bool = False) -> tuple[np.ndarray, np.ndarray | None]:
        """Strongest response of each filter in each row (0 without words) and where it was."""
        n_rows = len(bounds) - 1
        top = np.zeros((n_rows, FILTERS * len(WIDTHS)), np.float32)
        where = np.full(top.shape, -1, np.int64) if places else None
        rows = np.flatnonzero(np.diff(bounds))
        if not len(rows):
            return top, where
        vectors = self.embed[buckets[:, 0]] + self.embed[BUCKETS + buckets[:, 1].astype(np.int64)]
        left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(buckets))
        for k, kernel in enumerate(self.filters):
            act = vectors @ kernel[0]
            for step in range(1, len(kernel)):
                shifted = vectors[step:] @ kernel[step]
                act[:-step] += shifted * (left[:-step] > step)[:, None]
            cols = slice(k * FILTERS, (k + 1) * FILTERS)
            act += self.bias[cols]
            best = np.maximum.reduceat(act, bounds[rows], axis=0)
            top[rows, cols] = np.maximum(best, 0)
            if places:
                for i, row in enumerate(rows):
                    where[row, cols] = bounds[row] + act[bounds[row]:bounds[row + 1]].argmax(axis=0)
                where[:, cols][top[:, cols] <= 0] = -1
        return top, where

    def scores(self, buckets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        top, _ = self.responses(buckets, bounds)
        return 1 / (1 + np.exp(-np.clip(top @ self.weights + self.offset, -30, 30)))


def _seen_in(samples: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """The number of clean and of toxic texts that hold each bucket."""
    seen = np.zeros((2, 2 * BUCKETS))
    for buckets, label in zip(samples, labels):
        seen[int(label), np.unique(np.concatenate([buckets[:, 0], buckets[:, 1].astype(np.int64) + BUCKETS]))] += 1
    return seen


def _log_odds(seen: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Log odds of each bucket's presence in toxic against clean ``texts`` (how many there are of both)."""
    share = (seen + 0.5) / (texts[:, None] + 1)
    return np.log(share[1]) - np.log(share[0])


def train(samples: list[np.ndarray], labels: np.ndarray, odds: np.ndarray, toxic_share: float, epochs: int = 6, rate: float = 0.05,
          batch: int = 64, seed: int = 7) -> ToxicityModel:
    """Fit by stochastic gradient descent (Adagrad) on the log loss.

    The first vector component starts at the log ``odds`` of a word's presence in
    toxic texts, the others at random. Without samples the model is as it starts.
    """
    rng = np.random.default_rng(seed)
    embed = rng.normal(0, 0.05, (2 * BUCKETS, SIZE)).astype(np.float32)
    embed[:, 0] = odds / 4
    filters = [rng.normal(0, 0.2, (w, SIZE, FILTERS)).astype(np.float32) for w in WIDTHS]
    for kernel in filters:
        kernel[0, 0] = np.abs(kernel[0, 0]) + 0.5
    n_out = FILTERS * len(WIDTHS)
    rate_of = min(max(toxic_share, 0.01), 0.99)
    model = ToxicityModel(embed, filters, np.full(n_out, -0.3, np.float32), np.full(n_out, 0.1, np.float32),
                          float(np.log(rate_of / (1 - rate_of))))
    squares = {k: 1e-6 for k in ("weights", "offset", "bias")} | {k: np.full(f.shape, 1e-6) for k, f in enumerate(filters)}
    embed_squares = np.full(embed.shape[0], 1e-4, np.float32)

    def step(name, gradient):
        squares[name] = squares[name] + gradient * gradient
        return rate * gradient / np.sqrt(squares[name])

    for _ in range(epochs):
        order = rng.permutation(len(samples))
        for at in range(0, len(order), batch):
            picked = order[at:at + batch]
            buckets = np.concatenate([samples[i] for i in picked])
            bounds = np.concatenate([[0], np.cumsum([len(samples[i]) for i in picked])])
            top, where = model.responses(buckets, bounds, places=True)
            p = 1 / (1 + np.exp(-np.clip(top @ model.weights + model.offset, -30, 30)))
            error = ((p - labels[picked]) / len(picked)).astype(np.float32)
            back = error[:, None] * model.weights * (where >= 0)
            model.weights -= step("weights", top.T @ error).astype(np.float32)
            model.offset -= float(step("offset", error.sum()))
            model.bias -= step("bias", back.sum(axis=0)).astype(np.float32)
            for k, kernel in enumerate(model.filters):
                cols = slice(k * FILTERS, (k + 1) * FILTERS)
                row, out = np.nonzero(back[:, cols])
                if not len(row):
                    continue
                place, signal = where[row, k * FILTERS + out], back[row, k * FILTERS + out]
                change = np.zeros_like(kernel)
                for offset in range(len(kernel)):
                    inside = place + offset < bounds[row + 1]
                    ids = buckets[place[inside] + offset].astype(np.int64) + [0, BUCKETS]
                    vectors = model.embed[ids[:, 0]] + model.embed[ids[:, 1]]
                    np.add.at(change[offset].T, out[inside], signal[inside, None] * vectors)
                    pull = signal[inside, None] * kernel[offset].T[out[inside]]
                    for side in (0, 1):
                        np.add.at(embed_squares, ids[:, side], (pull * pull).mean(axis=1))
                        np.add.at(model.embed, ids[:, side], -rate * pull / np.sqrt(embed_squares[ids[:, side], None]))
                kernel -= step(k, change).astype(np.float32)
    return model


def best_threshold(scores: np.ndarray, toxic: np.ndarray, texts: np.ndarray, default: float) -> float:
    """The cut with the highest F1, halfway to the next lower score; ``default`` with too few toxic texts.

    ``toxic`` and ``texts`` are the numbers of toxic and of all texts with each score.
    """
    if toxic.sum() < TOXIC_TO_CALIBRATE:
        return default
    order = np.argsort(-scores, kind="stable")
    f1 = 2 * np.cumsum(toxic[order]) / (np.cumsum(texts[order]) + toxic.sum())
    k = int(f1.argmax())
    return float((scores[order[k]] + (scores[order[k + 1]] if k + 1 < len(order) else 0)) / 2)


def _nothing_toxic() -> ToxicityModel:
    n_out = FILTERS * len(WIDTHS)
    return ToxicityModel(np.zeros((2 * BUCKETS, SIZE), np.float32), [np.zeros((w, SIZE, FILTERS), np.float32) for w in WIDTHS],
                         np.zeros(n_out, np.float32), np.zeros(n_out, np.float32), -30.0)


def labelled_words(docs: DataFrame, labels: DataFrame, text_col: str = "text", label_col: str = "toxic", lang_col: str | None = "lang",
                   id_col: str = "doc_id") -> DataFrame:
    """(label, lang, words, aside) of all ``docs`` that ``labels`` marks; ``aside`` is true for a fifth of them.

    Rows that agree in text, label and language count as one. Texts are hashed
    where they lie; only their word buckets are shuffled.
    """
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit("")) if lang_col else F.lit("")
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"), lang.alias("lang"))
    marks = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).distinct()
    rows = (texts.select("id", F.xxhash64("text", "lang").alias("row")).join(marks, "id").groupBy("row", "label").agg(F.min("id").alias("id"))
            .select("id", "label", (F.pmod(F.xxhash64("row", "label"), F.lit(5)) == 0).alias("aside")))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(pc.utf8_lower(batch["text"])):
                buckets, bounds = word_buckets(chunk)
                part = batch.slice(chunk.first, chunk.rows)
                yield pa.RecordBatch.from_arrays(
                    [part["id"], part["lang"], pa.array([buckets[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())],
                    ["id", "lang", "words"])

    id_type = texts.schema["id"].dataType.simpleString()
    words_of = texts.mapInArrow(hashed, f"id {id_type}, lang string, words binary")
    return words_of.join(rows, "id").select("label", "lang", "words", "aside")


def _samples(batches: Iterator[pa.RecordBatch]) -> tuple[list[np.ndarray], np.ndarray]:
    held = [(np.frombuffer(w, np.uint16).reshape(-1, 2), label) for batch in batches
            for w, label in zip(batch["words"].to_pylist(), batch["label"].to_pylist())]
    return [w for w, _ in held], np.array([label for _, label in held], int)


def _packed(model: ToxicityModel) -> np.ndarray:
    """All weights but the word vectors in one row."""
    return np.concatenate([*[f.ravel() for f in model.filters], model.bias, model.weights, [model.offset]])


def _totals(parts: DataFrame) -> dict[str, np.ndarray]:
    """Sums of the arrays of each name, (name string, total binary), added up on the executors."""
    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for name, total in zip(batch["name"].to_pylist(), batch["total"]):
                sums[name] = sums.get(name, 0) + np.frombuffer(total.as_py(), np.float32).astype(np.float64)
        yield pa.record_batch({"name": pa.array(list(sums), pa.string()), "total": pa.array([v.tobytes() for v in sums.values()], pa.binary())})

    return {row.name: np.frombuffer(row.total) for row in parts.repartition("name").mapInArrow(added, parts.schema).collect()}


def _named(**arrays: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"name": list(arrays), "total": pa.array([v.astype(np.float32).tobytes() for v in arrays.values()], pa.binary())})


def fit_toxicity(docs: DataFrame, labels: DataFrame, text_col: str = "text", label_col: str = "toxic", lang_col: str | None = "lang",
                 id_col: str = "doc_id") -> ToxicityModel:
    """Train on all ``docs`` that ``labels`` marks.

    Each task trains a copy on its share of the texts, from a start that counts
    the words of all of them; the copies are averaged, each word's vector over
    those that met the word. A fifth of the texts is kept out of training and
    calibrates the threshold of each language, if that suffices for any. Without any labelled row the
    model finds nothing toxic.
    """
    spark, kind = docs.sparkSession, "name string, total binary"
    rows = cut_lineage(labelled_words(docs, labels, text_col, label_col, lang_col, id_col), spark)
    sizes = rows.groupBy("lang", "label", "aside").agg(F.count("*").alias("n")).toPandas()
    if sizes.empty:
        return _nothing_toxic()
    # Texts kept aside that are too few to calibrate any language serve better in training.
    enough = ((sizes["label"] == 1) & sizes["aside"] & (sizes["n"] >= TOXIC_TO_CALIBRATE)).any()
    learned = rows.where("not aside") if enough else rows
    used = sizes[~sizes["aside"]] if enough else sizes
    texts = np.array([used.loc[used["label"] == label, "n"].sum() for label in (0, 1)])
    shares = learned.select("label", "words").coalesce(int(-(-texts.sum() // TEXTS_A_TASK)) or 1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _named(seen=sum((_seen_in(*_samples([batch])) for batch in batches), np.zeros((2, 2 * BUCKETS))))

    odds = _log_odds(_totals(shares.mapInArrow(count, kind))["seen"].reshape(2, -1), texts).astype(np.float32)
    start = spark.sparkContext.broadcast((odds, float(texts[1] / max(texts.sum(), 1))))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        samples, marks = _samples(batches)
        if samples:
            begun, model, n = train([], marks[:0], *start.value), train(samples, marks, *start.value), len(samples)
            change = model.embed - begun.embed
            yield _named(change=change * n, met=change.any(axis=1) * n, others=_packed(model) * n, n=np.array([n]))

    model = train([], np.zeros(0), *start.value)
    sums = _totals(shares.mapInArrow(learn, kind))
    if sums:
        model.embed += (sums["change"].reshape(model.embed.shape) / np.maximum(sums["met"], 1)[:, None]).astype(np.float32)
        *filters, model.bias, model.weights, offset = np.split(
            (sums["others"] / sums["n"]).astype(np.float32), np.cumsum([*[f.size for f in model.filters], model.bias.size, model.weights.size]))
        model.filters, model.offset = [new.reshape(old.shape) for new, old in zip(filters, model.filters)], float(offset[0])
    calibrated = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [calibrated.value.scores(s, np.array([0, len(s)]))[0] for s in _samples([batch])[0]]
            yield pa.RecordBatch.from_arrays([batch["lang"], batch["label"], pa.array(np.round(found, 4), pa.float64())], ["lang", "label", "score"])

    # Rounded scores have few values, so all texts count and the driver gets a short table.
    table = (rows.where("aside").select("lang", "label", "words").mapInArrow(score, "lang string, label int, score double")
             .groupBy("lang", "score").agg(F.sum("label").alias("toxic"), F.count("*").alias("texts")).toPandas())
    model.thresholds = {str(lang): best_threshold(*(part[c].to_numpy() for c in ("score", "toxic", "texts")), model.default_threshold)
                        for lang, part in table.groupby("lang")}
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "toxicity") -> DataFrame:
    """``docs`` with the column ``score_col`` (0 to 1) in place of any of that name. A null or empty text is scored too."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = [c for c in docs.columns if c != score_col]
    kept = docs.select(*[F.col(f"`{c}`") for c in names])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = names.index(text_col)
        for batch in batches:
            for chunk in text_chunks(pc.utf8_lower(pc.fill_null(batch[at], ""))):
                scores = pa.array(shared.value.scores(*word_buckets(chunk)).astype(np.float64))
                part = batch.slice(chunk.first, chunk.rows)
                yield pa.RecordBatch.from_arrays([*part.columns, scores], [*names, score_col])

    return kept.mapInArrow(score, T.StructType([*kept.schema.fields, T.StructField(score_col, T.DoubleType())]))


def drop_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``docs`` without the rows that reach their language's threshold; columns are unchanged."""
    cuts = [F.when(F.col(lang_col) == lang, F.lit(cut)) for lang, cut in model.thresholds.items()]
    cut = F.coalesce(*cuts, F.lit(model.default_threshold))
    score = "toxicity"
    while score in map(str.lower, docs.columns):
        score += "_"
    return score_toxicity(docs, model, text_col, score).where(F.col(score) < cut).select(*[F.col(f"`{c}`") for c in docs.columns])
