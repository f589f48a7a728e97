"""Whitened vectors against a plain computation over all rows."""

from __future__ import annotations

import math

import numpy as np

from reelhouse.llm import whitening
from tests.llm.test_corpus import table

SCHEMA = "vec_id long, embedding array<float>, n int, x string"


def test_equals_the_plain_computation(spark, tmp_path):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(300, 6)) * [1, 2, 3, 4, 5, 0.5]).astype(np.float32)
    vectors[100:250] = vectors[0]  # one vector on half of all rows
    odd = [(900, None), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (902, [math.nan] * 6), (903, [math.inf] * 6), (904, []), (905, [1.0])]
    rows = [(k, v.tolist(), 1, "a") for k, v in enumerate(vectors)] + [(i, v, None, None) for i, v in odd]
    found = whitening.whitened_vectors(table(spark, tmp_path, rows, SCHEMA), "embedding", "vec_id", components=4).collect()
    assert sorted(r.vec_id for r in found) == list(range(300))
    x = np.floor(vectors.astype(float) * 1024).astype(int) + 100_000
    away = x - x.mean(axis=0)
    covariance = away.T @ away / 300
    variances, directions = np.linalg.eigh(covariance)
    largest = np.argsort(-variances)[:4]
    expected = away @ directions[:, largest] / np.sqrt(variances[largest])
    white = np.array([r.whitened for r in sorted(found, key=lambda r: r.vec_id)])
    assert np.allclose(white * np.sign((white * expected).sum(axis=0)), expected, atol=1e-9)
    assert np.allclose(found[0].explained, variances[largest] / np.trace(covariance))
    assert found[0].identity_error < 1e-9
    assert {r.vec_id: r.deviation for r in found} == {k: sum(int(d) ** 2 for d in 300 * v - x.sum(axis=0)) for k, v in enumerate(x)}


def test_tables_without_variance(spark, tmp_path):
    empty = table(spark, tmp_path, [], SCHEMA)
    assert whitening.whitened_vectors(empty, "embedding", "vec_id").count() == 0
    same = table(spark, tmp_path, [(None, [1.0, 2.0], 1, ""), (7, [1.0, 2.0], 1, ""), (7, [1.0, 2.0], 1, "")], SCHEMA)
    found = whitening.whitened_vectors(same, "embedding", "vec_id").collect()
    assert [(r.n, r.deviation, r.whitened, r.explained) for r in found] == [(3, 0, [None, None], [0, 0])] * 3
