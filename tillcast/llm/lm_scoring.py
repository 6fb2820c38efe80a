"""Log probabilities of texts under a unigram model of words and a small causal attention model of subwords.

The attention model predicts the next subword from those before it, as a path of
yes-no choices down a tree whose leaves are the subwords; frequent ones have short
paths. Untrained choices follow the counts of all training texts. The weights are
trained where the texts are: each task trains a copy on its share, and the copies
are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.byte_bpe import ByteBpe, sentencepiece_model
from tillcast.llm.tokens import text_chunks, words
from tillcast.session import cut_lineage

SIZE = 8
#: Inputs of a window; all but the first ``CONTEXT`` places are scored, so each subword is scored once.
WINDOW, CONTEXT = 24, 8
#: Words with more than this share of all tokens are sent to the executors: there can be no more than its inverse.
FREQUENT = 1 / 2_000_000
#: Each training round uses another part of the training texts; together they use all.
ROUNDS = 3
_MASK = np.where(np.arange(WINDOW) <= np.arange(CONTEXT, WINDOW)[:, None], 0, -1e9).astype(np.float32)

Weights = dict[str, np.ndarray]


class Tree:
    """Choices that lead to each subword: ``node[start[i]:start[i + 1]]`` and whether each one is a yes (1) or no (0)."""

    def __init__(self, share: np.ndarray) -> None:
        # Huffman's tree: leaves by weight and joined nodes in the order they are made are two sorted queues.
        n = len(share)
        order = np.argsort(share, kind="stable").tolist()
        weight = [*share.tolist(), *[0.0] * (n - 1)]
        parent, yes = np.zeros(2 * n - 1, np.int64), np.zeros(2 * n - 1, np.int8)
        odds = np.zeros(n - 1)
        leaf, joined = 0, n
        for new in range(n, 2 * n - 1):
            pair = []
            for _ in range(2):
                if joined == new or (leaf < n and weight[order[leaf]] <= weight[joined]):
                    pair.append(order[leaf])
                    leaf += 1
                else:
                    pair.append(joined)
                    joined += 1
            no, one = pair
            parent[no] = parent[one] = new
            yes[one] = 1
            weight[new] = weight[no] + weight[one]
            odds[new - n] = np.log(weight[one] / weight[no])
        self.odds = odds.astype(np.float32)
        at, subword, nodes, choices, owners = np.arange(n), np.arange(n), [], [], []
        while len(at):
            owners.append(subword)
            nodes.append(parent[at] - n)
            choices.append(yes[at])
            below = parent[at] != 2 * n - 2
            at, subword = parent[at][below], subword[below]
        owner = np.concatenate(owners)
        by_owner = np.argsort(owner, kind="stable")
        self.node, self.yes = np.concatenate(nodes)[by_owner], np.concatenate(choices)[by_owner].astype(np.float32)
        self.start = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=n))])

    def paths(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All choices on the way to the targets: the target's place in the list, the node, and the choice."""
        lengths = self.start[targets + 1] - self.start[targets]
        owner = np.repeat(np.arange(len(targets)), lengths)
        at = np.arange(len(owner)) + np.repeat(self.start[targets] - (np.cumsum(lengths) - lengths), lengths)
        return owner, self.node[at], self.yes[at]


def new_weights(tree: Tree, seed: int = 3) -> Weights:
    """``embed`` has a row for each subword, ``out`` and ``bias`` for each choice."""
    rng = np.random.default_rng(seed)
    n = len(tree.odds)
    shapes = {"embed": (n + 1, SIZE), "place": (WINDOW, SIZE), "query": (SIZE, SIZE), "key": (SIZE, SIZE), "value": (SIZE, SIZE)}
    weights = {k: rng.normal(0, 0.3, s).astype(np.float32) for k, s in shapes.items()}
    return weights | {"place": weights["place"] / 10, "out": np.zeros((n, SIZE), np.float32), "bias": tree.odds}


def windows(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of each window's inputs in the joined sequences, which of them exist, and each window's sequence."""
    fresh = WINDOW - CONTEXT
    counts = -(-np.diff(bounds) // fresh)
    row = np.repeat(np.arange(len(counts)), counts)
    start = (np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)) * fresh + bounds[row]
    place = start[:, None] + np.arange(-CONTEXT, fresh)
    return place, (place >= bounds[row][:, None]) & (place < bounds[row + 1][:, None]), row


def forward(w: Weights, tree: Tree, inputs: np.ndarray, valid: np.ndarray, targets: np.ndarray) -> tuple[np.ndarray, tuple]:
    """Log probability of the target at each scored place that exists, for a batch of windows."""
    x = w["embed"][inputs] + w["place"]
    q, k, v = x[:, CONTEXT:] @ w["query"], x @ w["key"], x @ w["value"]
    scores = q @ k.transpose(0, 2, 1) * np.float32(SIZE**-0.5) + _MASK + np.where(valid, np.float32(0), np.float32(-1e9))[:, None]
    scores -= scores.max(axis=2, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=2, keepdims=True)
    h = x[:, CONTEXT:] + scores @ v
    used = valid[:, CONTEXT:]
    owner, node, yes = tree.paths(targets[used])
    logits = np.einsum("ij,ij->i", h[used][owner], w["out"][node]) + w["bias"][node]
    found = np.bincount(owner, -np.logaddexp(0, np.where(yes > 0, -logits, logits)), int(used.sum()))
    return found, (x, q, k, v, scores, h, owner, node, yes, logits)


def _summed(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``rows`` and the sum of the values of each."""
    order = np.argsort(rows, kind="stable")
    ordered = rows[order]
    first = np.flatnonzero(np.diff(ordered, prepend=-1))
    return ordered[first], np.add.reduceat(values[order], first, axis=0) if len(first) else values[:0]


def gradients(w: Weights, tree: Tree, inputs: np.ndarray, valid: np.ndarray,
              targets: np.ndarray) -> dict[str, tuple[np.ndarray | slice, np.ndarray]]:
    """Gradients of the mean negative log probability of the targets: the rows that have one, and its values."""
    _, (x, q, k, v, a, h, owner, node, yes, logits) = forward(w, tree, inputs, valid, targets)
    used = valid[:, CONTEXT:]
    d = (1 / (1 + np.exp(-np.clip(logits, -60, 60))) - yes) / max(used.sum(), 1)
    d = d.astype(h.dtype)
    dh = np.zeros_like(h)
    back = d[:, None] * w["out"][node]
    dh[used] = np.stack([np.bincount(owner, back[:, i], int(used.sum())) for i in range(SIZE)], axis=1)
    da = dh @ v.transpose(0, 2, 1)
    ds = a * (da - (da * a).sum(axis=2, keepdims=True)) * np.float32(SIZE**-0.5)
    dq, dk, dv = ds @ k, ds.transpose(0, 2, 1) @ q, a.transpose(0, 2, 1) @ dh
    dx = dk @ w["key"].T + dv @ w["value"].T
    dx[:, CONTEXT:] += dh + dq @ w["query"].T

    def product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.reshape(-1, left.shape[2]).T @ right.reshape(-1, right.shape[2])

    every = slice(None)
    return {"embed": _summed(inputs.ravel(), (dx * valid[..., None]).reshape(-1, SIZE)), "place": (every, dx.sum(axis=0)),
            "query": (every, product(x[:, CONTEXT:], dq)), "key": (every, product(x, dk)), "value": (every, product(x, dv)),
            "out": _summed(node, d[:, None] * h[used][owner]), "bias": _summed(node, d)}


class Encoder:
    """Turns texts into subword ids of 32 bits. The id after the last one ends each text."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._bpe = ByteBpe(ranks, sentencepiece_model(ranks))
        self.end = max(ranks.values()) + 1

    def encode(self, text: str) -> bytes:
        return np.append(np.frombuffer(self._bpe.encode(text), "<u4"), np.uint32(self.end)).tobytes()


class SubwordModel:
    """Scores texts given as ids. The end of a text also stands before its first subword."""

    def __init__(self, counts: np.ndarray, weights: Weights | None = None) -> None:
        self.end = len(counts) - 1
        self.tree = Tree((counts + 0.5) / (counts + 0.5).sum())
        self.weights = weights or new_weights(self.tree)


    def batches(self, ids: np.ndarray, bounds: np.ndarray, size: int) -> Iterator[tuple]:
        before = np.empty_like(ids)
        before[1:] = ids[:-1]
        before[bounds[:-1]] = self.end
        place, valid, row = windows(bounds)
        place = np.clip(place, 0, len(ids) - 1)
        for k in range(0, len(row), size):
            p = place[k:k + size]
            yield before[p], valid[k:k + size], ids[p[:, CONTEXT:]], row[k:k + size]

    def log_probabilities(self, ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Natural log probability of each text."""
        out = np.zeros(len(bounds) - 1)
        for inputs, valid, targets, row in self.batches(ids, bounds, 512):
            found, _ = forward(self.weights, self.tree, inputs, valid, targets)
            out += np.bincount(np.repeat(row, valid[:, CONTEXT:].sum(axis=1)), found, len(out))
        return out

    def train(self, ids: np.ndarray, bounds: np.ndarray, squares: Weights, rate: float = 0.1) -> int:
        """One pass of Adagrad over the texts; returns the number of windows."""
        n = 0
        for inputs, valid, targets, _ in self.batches(ids, bounds, 256):
            for name, (at, g) in gradients(self.weights, self.tree, inputs, valid, targets).items():
                squares[name][at] += g * g
                self.weights[name][at] -= rate * g / np.sqrt(squares[name][at])
            n += len(inputs)
        return n


def _slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)


def sequences(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts of a binary column, one after the other, and their bounds."""
    coded = [np.frombuffer(ids, "<u4") for ids in column.to_pylist()]
    bounds = np.concatenate([[0], np.cumsum([len(ids) for ids in coded])])
    return np.concatenate([*coded, np.zeros(0, np.uint32)]).astype(np.int64), bounds.astype(np.int64)


def encoded(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``docs`` with the ids of each ``text`` in the column ``ids``, written once for counts, training and scores."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for part in _slices(batches):
            yield part.append_column("ids", pa.array([encoder.encode(text or "") for text in part["text"].to_pylist()], pa.binary()))

    schema = ", ".join(f"{name} {kind}" for name, kind in docs.dtypes)
    return cut_lineage(docs.mapInArrow(encode, f"{schema}, ids binary"), docs.sparkSession)


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sums of the rows of each name, one weight matrix at a time in memory."""
    sums: dict[str, np.ndarray] = {}
    seen: dict[str, int] = {}
    for batch in batches:
        for name, total, n in zip(*(batch[c].to_pylist() for c in ("name", "total", "n"))):
            sums[name] = sums.get(name, 0) + np.frombuffer(total)
            seen[name] = seen.get(name, 0) + n
    yield pa.record_batch({"name": pa.array(list(sums), pa.string()), "total": pa.array([v.tobytes() for v in sums.values()], pa.binary()),
                           "n": pa.array(list(seen.values()), pa.int64())})


def fit_subwords(train: DataFrame, n_ids: int) -> tuple[np.ndarray, Weights]:
    """Subword counts of all texts in ``train`` (ids) and the averaged attention weights."""
    spark = train.sparkSession

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_ids, np.int64)
        for part in _slices(batches):
            counts += np.bincount(sequences(part["ids"])[0], minlength=n_ids)
        yield pa.record_batch({"id": np.arange(n_ids), "n": counts})

    table = train.select("ids").mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(n_ids, np.int64)
    counts[table["id"].to_numpy()] = table["n"].to_numpy()
    weights = SubwordModel(counts).weights
    for number in range(ROUNDS):
        start = spark.sparkContext.broadcast((counts, weights))

        def learn(batches: Iterator[pa.RecordBatch], start=start) -> Iterator[pa.RecordBatch]:
            counts, weights = start.value
            model, n = SubwordModel(counts, {k: w.copy() for k, w in weights.items()}), 0
            squares = {k: np.full_like(w, 1e-4) for k, w in weights.items()}
            for part in _slices(batches):
                n += model.train(*sequences(part["ids"]), squares)
            if n:
                yield pa.record_batch({"name": list(weights), "total": pa.array(
                    [(model.weights[k].astype(np.float64) * n).tobytes() for k in weights], pa.binary()), "n": [n] * len(weights)})

        kind = "name string, total binary, n bigint"
        part = train.where(F.pmod(F.xxhash64("ids"), F.lit(ROUNDS)) == number).select("ids")
        # Added up on the executors: the driver gets one row per matrix.
        sums = part.mapInArrow(learn, kind).repartition("name").mapInArrow(_added, kind).collect()
        weights = weights | {row.name: (np.frombuffer(row.total) / row.n).reshape(weights[row.name].shape).astype(np.float32) for row in sums}
    return counts, weights


def count_words(train: DataFrame) -> DataFrame:
    """(word, n): hashes and counts of all words in ``train`` (text), added up in each task before they are shuffled."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for chunk in text_chunks(batch["text"]):
                held.append(words(chunk).hashes)
                if sum(map(len, held)) > 4_000_000:
                    yield _counted(held)
                    held = []
        if held:
            yield _counted(held)

    return train.mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _counted(held: list[np.ndarray]) -> pa.RecordBatch:
    found, n = np.unique(np.concatenate(held), return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["word", "n"])


def score_texts(docs: DataFrame, in_training: Column, ranks: dict[bytes, int], id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Score every whole text by models of the rows for which ``in_training`` holds.

    Returns doc_id, n_tokens (words and one end), n_known (those seen in
    training), train_tokens, base_score (sum of the log10 frequencies of the
    tokens, smoothed by a half) and score (log10 probability under the
    attention model), one row per row of ``docs``. A null text is an empty
    one: only its end is scored. Without training rows every token is unknown.
    """
    spark = docs.sparkSession
    texts = encoded(docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                                F.coalesce(in_training, F.lit(False)).alias("training")), ranks)
    train = texts.where("training")
    counted = cut_lineage(count_words(train.select("text")), spark)
    ends = train.count()
    sums = counted.agg(F.sum("n"), F.count("*")).first()
    total, distinct = (sums[0] or 0) + ends, sums[1] + (ends > 0)
    divisor = total + 0.5 * (distinct + 1)
    frequent = counted.where(F.col("n") > total * FREQUENT).toArrow().sort_by("word")
    known = frequent["word"].to_numpy(), frequent["n"].to_numpy()
    shared = spark.sparkContext.broadcast((*fit_subwords(train, max(ranks.values()) + 2), *known))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, weights, hashes, times = shared.value
        model = SubwordModel(counts, weights)
        logs = np.log10((times + 0.5) / divisor)
        for part in _slices(batches):
            n_tokens, n_known, base, rare = [], [], [], []
            for chunk in text_chunks(part["text"]):
                found = words(chunk)
                signed = found.hashes.view(np.int64)
                at = np.minimum(np.searchsorted(hashes, signed), max(len(hashes) - 1, 0))
                hit = hashes[at] == signed if len(hashes) else np.zeros(len(signed), bool)
                value = np.where(hit, logs[at], 0.0) if len(hashes) else np.zeros(len(signed))
                for a, b in zip(found.bounds, found.bounds[1:]):
                    n_tokens.append(b - a + 1)
                    n_known.append(int(hit[a:b].sum()) + (ends > 0))
                    base.append(value[a:b].sum() + np.log10((ends + 0.5) / divisor))
                    rare.append(signed[a:b][~hit[a:b]])
            bounds = np.concatenate([[0], np.cumsum([len(r) for r in rare])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(n_tokens, pa.int64()), pa.array(n_known, pa.int64()), pa.array(base, pa.float64()),
                 pa.array(model.log_probabilities(*sequences(part["ids"])) / np.log(10)),
                 pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate([*rare, np.zeros(0, np.int64)])))],
                ["doc_id", "n_tokens", "n_known", "base_score", "score", "rare"])

    id_type = docs.schema[id_col].dataType.simpleString()
    scored = texts.select("doc_id", "text", "ids").mapInArrow(
        score, f"doc_id {id_type}, n_tokens bigint, n_known bigint, base_score double, score double, rare array<bigint>")
    scored = cut_lineage(scored.withColumn("row", F.monotonically_increasing_id()), spark)
    seen = F.coalesce("n", F.lit(0))
    others = (scored.select("row", F.explode("rare").alias("word")).join(counted, "word", "left").groupBy("row")
              .agg(F.sum(F.log10((seen + 0.5) / divisor)).alias("more_score"), F.count("n").alias("more_known")))
    return scored.join(others, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("more_score", F.lit(0.0))).alias("base_score"), "score")
