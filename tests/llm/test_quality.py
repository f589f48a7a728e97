"""The quality model: held-out accuracy, its solver against the primal problem, and odd tables."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from reelhouse.llm import quality
from tests.llm.test_corpus import table


def made_up(good: bool, rng: random.Random) -> str:
    """A text invented for this test: varied sentences, or a few words over and over or in capitals."""
    words = [rng.choice("bdfgl") + rng.choice("aeou") + rng.choice("ndrtmps") + rng.choice("aeiou") for _ in range(60)]
    if good:
        return " ".join(words).capitalize() + "."
    kind = rng.randrange(3)
    return " ".join([words[0]] * 60 if kind == 0 else [w.upper() + "!!" for w in words] if kind == 1 else [w + " |" for w in words])


def test_held_out_texts_are_told_apart(spark, tmp_path):
    rng = random.Random(5)
    rows = [(k, made_up(k % 4 > 0, rng), k % 4 > 0) for k in range(800)]
    labels = table(spark, tmp_path, [(k, int(g)) for k, _, g in rows[:500]] + [(None, 1), (3, None)], "doc_id int, quality int")
    docs = table(spark, tmp_path, rows, "doc_id int, text string, good boolean")
    model = quality.learn_quality(docs, labels)
    held_out = docs.where("doc_id >= 500").select("good", quality.quality(F.col("text"), model).alias("score")).collect()
    assert all(x.good == (x.score >= quality.CUT) for x in held_out)
    assert quality.without_poor(docs, model).columns == docs.columns


def test_dual_steps_reach_the_smallest_loss():
    rng = np.random.default_rng(1)
    features = [np.unique(rng.integers(0, 30, 8)).astype(np.int32) for _ in range(60)]
    good, ratios = rng.random(60) < 0.5, rng.normal(size=30)
    rows = np.zeros((60, 31))
    for row, f in zip(rows, features):
        row[f] = ratios[f] / np.linalg.norm(ratios[f])
        row[-1] = 1
    sign, cost = np.where(good, 1, -1), np.where(good, 30 / good.sum(), 30 / (~good).sum())

    def loss(w: np.ndarray) -> float:
        return w @ w / 2 + cost @ np.maximum(0, 1 - sign * (rows @ w))

    found = quality.fit_hinge(features, ratios, good, rounds=20_000, tolerance=1e-7)
    near = [loss(found + rng.normal(size=31) * size) for size in (1e-3, 1e-2, 1e-1, 1) for _ in range(200)]
    assert loss(found) <= min(near) + 1e-3


def test_odd_labels_and_texts(spark, tmp_path):
    docs = table(spark, tmp_path, [(1, None, 0), (1, "", 1), (None, "word " * 100_000, 2), (4, "Ünï çödé 日本", 3)], "doc_id int, text string, quality int")
    for labels, expected in ([], 1), ([(1, 1)], 1), ([(1, 0), (4, 0)], 0):
        model = quality.learn_quality(docs, table(spark, tmp_path, labels, "doc_id int, quality int"))
        scores = [x[0] for x in docs.select(quality.quality(F.col("text"), model)).collect()]
        assert len(scores) == 4 and all(round(s) == expected for s in scores)
    assert quality.indicators("").size == 0
    assert quality.without_poor(docs.where("false"), model).count() == 0
