"""Trained models: held-out accuracy, gradients and exact base scores on rows made up for the tests."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillcast.llm import language_mixture, lm_scoring, toxicity

rng = random.Random(9)
SYLLABLES = {"aa": "ka ro mi tu ne".split(), "bb": "sch ung ver lich ein".split()}


def prose(lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(n))


def test_languages_of_plain_and_mixed_texts(spark):
    known = spark.createDataFrame([(prose(lang, 80), lang) for lang in SYLLABLES for _ in range(20)] + [(None, "aa"), ("x", None)],
                                  "text string, lang string")
    model = language_mixture.fit_languages(known)
    rows = [(1, prose("aa", 60)), (2, prose("bb", 60)), (3, prose("aa", 150) + " " + prose("bb", 60)), (4, None), (5, "12 - 3"), (6, "")]
    found = {r.doc_id: r for r in language_mixture.identify_languages(spark.createDataFrame(rows, "doc_id int, text string"), model).collect()}
    assert [found[k].lang_pred for k in range(1, 7)] == ["aa", "bb", "aa", "und", "und", "und"]
    assert [len(found[k].languages) for k in range(1, 7)] == [1, 1, 2, 0, 0, 0]
    assert found[3].score == pytest.approx(0.6, abs=0.08)
    nothing = language_mixture.fit_languages(known.where("lang is null"))
    assert {r.lang_pred for r in language_mixture.identify_languages(known.select(F.lit(1).alias("doc_id"), "text"), nothing).collect()} == {"und"}
    assert language_mixture.identify_languages(known.select(F.lit(1).alias("doc_id"), "text").limit(0), nothing).count() == 0


def test_toxicity_learns_stems_and_keeps_clean_texts(spark):
    def row(k):
        toxic, words = k % 4 == 0, prose("aa", 40).split()
        if toxic:
            words[rng.randrange(40)] = "zorgak" + rng.choice(SYLLABLES["bb"])
        return k, " ".join(words), int(toxic), "aa"

    rows = spark.createDataFrame([row(k) for k in range(800)], "doc_id int, text string, toxic int, lang string")
    model = toxicity.fit_toxicity(rows.where("doc_id < 600").drop("toxic"), rows)
    # "toxicity" is also the name of a given column here.
    scored = toxicity.score_toxicity(rows.withColumn("toxicity", F.lit("old")), model).where("doc_id >= 600").collect()
    assert sum((r.toxicity >= 0.3) == bool(r.toxic) for r in scored) >= 195
    odd = spark.createDataFrame([(1, None, None), (2, "", "aa")], "doc_id int, text string, lang string")
    assert toxicity.drop_toxic(odd, model).count() == 2
    # A given column of the score's name stays as it is.
    named = toxicity.drop_toxic(odd.withColumn("toxicity", F.lit("mine")), model)
    assert [r.toxicity for r in named.collect()] == ["mine", "mine"]


@pytest.mark.parametrize("labels", ["doc_id < 0", "doc_id > 900", "toxic is null"])
def test_nothing_is_toxic_without_labels(spark, labels):
    docs = spark.createDataFrame([(1, "any text", "aa"), (2, None, None)], "doc_id int, text string, lang string")
    marks = spark.createDataFrame([(1, None), (2, None), (999, 1)], "doc_id int, toxic int")
    model = toxicity.fit_toxicity(docs, marks.where(labels))
    assert all(r.toxicity < 1e-9 for r in toxicity.score_toxicity(docs, model).collect())
    assert toxicity.score_toxicity(docs.limit(0), model).count() == 0


def test_toxicity_collects_equal_texts_once(spark):
    rows = [(k, "the same", 0, "aa") for k in range(100, 600)] + [(k, prose("aa", 5), k % 2, "aa") for k in range(40)]
    table = spark.createDataFrame(rows, "doc_id int, text string, toxic int, lang string")
    assert toxicity.labelled_words(table.drop("toxic"), table.drop("text")).count() == 41


def test_toxicity_learns_from_more_texts_than_one_task_takes(spark):
    # Made-up words: each toxic text holds one that few others have, so a sample would miss most of them.
    rows = [(k, f"{prose('aa', 12)} {'bad' if k % 2 else 'good'}{k // 2 % 4000}x", k % 2, "aa") for k in range(24_000)]
    table = spark.createDataFrame(rows, "doc_id int, text string, toxic int, lang string")
    model = toxicity.fit_toxicity(table.drop("toxic"), table.select("doc_id", "toxic"))
    right = toxicity.score_toxicity(table, model).where("(toxicity >= 0.3) = (toxic = 1)").count()
    assert right >= 23_500


def test_attention_gradients():
    numbers = np.random.default_rng(0)
    tree = lm_scoring.Tree(numbers.random(90))
    weights = {k: v + numbers.normal(0, 0.1, v.shape) for k, v in lm_scoring.new_weights(tree).items()}
    inputs, targets = numbers.integers(0, 90, (3, lm_scoring.WINDOW)), numbers.integers(0, 90, (3, lm_scoring.WINDOW - lm_scoring.CONTEXT))
    valid = np.ones((3, lm_scoring.WINDOW), bool)
    valid[0, :lm_scoring.CONTEXT + 2] = False

    def loss(w):
        return -lm_scoring.forward(w, tree, inputs, valid, targets)[0].mean()

    for name, (rows, values) in lm_scoring.gradients(weights, tree, inputs, valid, targets).items():
        gradient = np.zeros_like(weights[name])
        gradient[rows] = values
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        up, down = ({**weights, name: weights[name].copy()} for _ in range(2))
        up[name][at] += 1e-4
        down[name][at] -= 1e-4
        assert (loss(up) - loss(down)) / 2e-4 == pytest.approx(gradient[at], rel=1e-3)


def test_each_subword_has_a_probability_of_its_own():
    share = np.random.default_rng(1).random(200)
    tree = lm_scoring.Tree(share / share.sum())
    weights, every = lm_scoring.new_weights(tree), np.arange(200)
    valid = np.arange(lm_scoring.WINDOW) == np.full((200, 1), lm_scoring.CONTEXT)
    inputs = np.zeros((200, lm_scoring.WINDOW), int)
    targets = np.repeat(every[:, None], lm_scoring.WINDOW - lm_scoring.CONTEXT, axis=1)
    assert np.exp(lm_scoring.forward(weights, tree, inputs, valid, targets)[0]) == pytest.approx(share / share.sum(), rel=1e-3)
    weights["out"] = np.random.default_rng(2).normal(0, 1, weights["out"].shape)
    first, second = (np.exp(lm_scoring.forward(weights, tree, inputs + k, valid, targets)[0]) for k in (150, 151))
    assert first.sum() == pytest.approx(1) and second.sum() == pytest.approx(1)
    assert np.abs(first - second).max() > 1e-3


def test_training_reads_every_text(spark, tmp_path):
    seen = str(tmp_path)
    ranks = {bytes([b]): b for b in range(256)}

    def train(self, ids, bounds, squares, rate=0.1):
        for a, b in zip(bounds, bounds[1:]):
            open(f"{seen}/{bytes(ids[a:b - 1].tolist()).decode()}", "x").close()
        return len(bounds) - 1

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(lm_scoring, "SubwordModel", type("Watched", (lm_scoring.SubwordModel,), {"train": train}))
        lm_scoring.fit_subwords(lm_scoring.encoded(spark.createDataFrame([(f"t{k}",) for k in range(60)], "text string"), ranks), 257)
    assert len(list(tmp_path.iterdir())) == 60


def test_text_probabilities(spark):
    texts = {k: prose("aa", 30) for k in range(40)} | {40: None, 41: "", 42: "Never seen"}
    ranks = {bytes([b]): b for b in range(256)}
    docs = spark.createDataFrame([(k, t, 1) for k, t in texts.items()], "doc_id int, text string, n int")
    counts = Counter(w for k, t in texts.items() if k < 30 for w in [*t.split(), None])
    total, distinct = sum(counts.values()), len(counts)
    for r in lm_scoring.score_texts(docs, F.col("doc_id") < 30, ranks).collect():
        tokens = [*(texts[r.doc_id] or "").lower().split(), None]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in tokens)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[w] > 0 for w in tokens), total)
        assert r.base_score == pytest.approx(base)
        assert r.score < 0


def test_training_makes_unseen_texts_likelier(spark, monkeypatch):
    ranks = {bytes([b]): b for b in range(256)}
    docs = spark.createDataFrame([(k, prose("aa", 60)) for k in range(400)], "doc_id int, text string")

    def held_out():
        return lm_scoring.score_texts(docs, F.col("doc_id") < 350, ranks).where("doc_id >= 350").agg(F.sum("score")).first()[0]

    trained = held_out()
    monkeypatch.setattr(lm_scoring, "ROUNDS", 0)
    assert trained > 0.9 * held_out()
