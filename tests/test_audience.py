"""Fair ratings and related titles against plain versions on small made-up rows."""

import collections
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelhouse.operators import reception


def made_up_ratings(spark, seed, odd=()):
    """Users with their own strictness; user 0 rates nearly everything, movie 1 is rated by nearly everybody."""
    rng = np.random.default_rng(seed)
    rows = [
        (u, m, float(np.clip(round(6 + rng.normal() + u % 3 - m % 2) / 2, 0.5, 5)), 0)
        for u in range(60)
        for m in range(1, 40)
        if rng.random() < (0.9 if u == 0 or m == 1 else 0.08)
    ]
    rows += rows[:7] + [(1, 2, 0.5, 0), (1, 2, 5.0, 0), (77, 90, 4.5, 0), *odd]
    return rows, spark.createDataFrame(rows, "userId long, movieId long, rating double, timestamp long")


def test_fair_ratings_solve_the_least_squares_problem(spark):
    odd = [(3, 1, None, 0), (3, 1, float("nan"), 0), (3, 1, 10.0, 0), (3, 99, -1.0, 0)]
    rows, ratings = made_up_ratings(spark, 1, odd)
    used = [r for r in rows if r[2] is not None and 0.5 <= r[2] <= 5]
    movies, users = sorted({r[1] for r in used}), sorted({r[0] for r in used})
    design = np.zeros((len(used), len(movies) + len(users)))
    for k, (u, m, _, _) in enumerate(used):
        design[k, movies.index(m)] = design[k, len(movies) + users.index(u)] = 1
    stars = np.array([r[2] for r in used])
    effects = np.linalg.solve(design.T @ design + 5 * np.eye(design.shape[1]), design.T @ (stars - stars.mean()))
    found = {x.movie_key: x for x in reception.fair_ratings(ratings).collect()}
    assert sorted(found) == movies
    for m, effect in zip(movies, effects):
        own = [r[2] for r in used if r[1] == m]
        assert found[m].fair_rating == pytest.approx(stars.mean() + effect, abs=reception.TOLERANCE)
        assert (found[m].ratings, found[m].mean_rating) == (len(own), pytest.approx(np.mean(own)))


def test_fair_ratings_of_nothing(spark):
    assert reception.fair_ratings(made_up_ratings(spark, 1)[1].where("false")).count() == 0


def test_fair_ratings_shuffle_the_ratings_once(spark):
    _, ratings = made_up_ratings(spark, 3)
    whole = {x.movie_key: x.fair_rating for x in reception.fair_ratings(ratings).collect()}
    in_groups = {x.movie_key: x.fair_rating for x in reception.fair_ratings(ratings, group_ratings=20).collect()}
    assert in_groups == pytest.approx(whole, abs=2 * reception.TOLERANCE)
    cells = reception._by_user_group(ratings, 5)
    movies = reception._first_sums(cells, 3.0, 5.0).withColumn("step", F.col("back"))
    plan = reception._through_users(cells, movies, 5.0)._jdf.queryExecution().executedPlan().toString()
    above_ratings = plan[plan.index("FlatMapCoGroupsInPandas") : plan.index("InMemoryTableScan")]
    assert "Exchange" not in above_ratings
    cells.unpersist()
