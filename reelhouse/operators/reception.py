"""Movie ratings freed from how strict or lenient the users are who gave them."""

from __future__ import annotations

from math import sqrt

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.sources.warehouse import stored

#: Every effect is pulled towards zero as by so many ratings that equal the mean.
SHRINKAGE = 5.0
#: No fair rating is further than this from the exact solution, in stars.
TOLERANCE = 1e-4
#: So many ratings of whole users are summed by a task at once.
GROUP_RATINGS = 2_000_000


def _by_user_group(ratings: DataFrame, groups: int) -> DataFrame:
    """(group, userId, movieId, n, stars): ratings summed per user and movie, each user in one group.

    The rows are kept where they are, one group beside the other, so that they are
    shuffled once and not for each pass over them.
    """
    group = F.pmod(F.xxhash64("userId"), F.lit(groups)).cast("int")
    dealt = ratings.select(group.alias("group"), "userId", "movieId", "rating").repartition(2 * groups, "group")
    sums = dealt.groupBy("group", "userId", "movieId").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("stars"))
    cells = sums.persist(StorageLevel.DISK_ONLY)
    cells.count()  # only rows that are there already are known to lie by group
    return cells


def _first_sums(cells: DataFrame, mean: float, shrinkage: float) -> DataFrame:
    """Per movie its ratings ``n``, their ``stars`` and the ``groups`` with its users.

    ``back`` is each user's shrunk mean distance from ``mean``, summed over the movie's ratings.
    """

    def sums(rows: pd.DataFrame) -> pd.DataFrame:
        user = np.unique(rows["userId"], return_inverse=True)[1]
        ids, movie = np.unique(rows["movieId"], return_inverse=True)
        n, stars = rows["n"].to_numpy(float), rows["stars"].to_numpy()
        above = np.bincount(user, stars - n * mean) / (np.bincount(user, n) + shrinkage)
        per_movie = {"n": n, "stars": stars, "back": n * above[user]}
        return pd.DataFrame({"movieId": ids, "group": rows["group"].iloc[0]} | {c: np.bincount(movie, v) for c, v in per_movie.items()})

    found = cells.groupBy("group").applyInPandas(sums, "movieId long, group int, n double, stars double, back double")
    return found.groupBy("movieId").agg(
        F.sum("n").cast("long").alias("n"), *[F.sum(c).alias(c) for c in ("stars", "back")], F.collect_list("group").alias("groups")
    )


def _through_users(cells: DataFrame, movies: DataFrame, shrinkage: float) -> DataFrame:
    """(movieId, back): each user's shrunk mean of the movies' ``step``, summed over the movie's ratings.

    Only the steps travel, once to each group of users that rated the movie, and the sums back.
    """

    def sums(rows: pd.DataFrame, steps: pd.DataFrame) -> pd.DataFrame:
        steps = steps.sort_values("movieId")
        user = np.unique(rows["userId"], return_inverse=True)[1]
        movie = np.searchsorted(steps["movieId"], rows["movieId"])
        n = rows["n"].to_numpy(float)
        taken = np.bincount(user, n * steps["step"].to_numpy()[movie]) / (np.bincount(user, n) + shrinkage)
        return pd.DataFrame({"movieId": steps["movieId"], "back": np.bincount(movie, n * taken[user])})

    sent = movies.select(F.explode("groups").alias("group"), "movieId", "step")
    found = cells.groupBy("group").cogroup(sent.groupBy("group")).applyInPandas(sums, "movieId long, back double")
    return found.groupBy("movieId").agg(F.sum("back").alias("back"))


def fair_ratings(
    ratings: DataFrame, shrinkage: float = SHRINKAGE, tolerance: float = TOLERANCE, group_ratings: int = GROUP_RATINGS
) -> DataFrame:
    """(movie_key, ratings, mean_rating, fair_rating) of every movie with a rating from 0.5 to 5.0.

    Each rating is explained as mean + movie effect + user effect. The effects
    minimise the squared errors plus ``shrinkage`` times the squared effects, and
    a movie's fair rating is the mean plus its effect.

    User effects follow from movie effects, which leaves linear equations with one
    unknown per movie. They are solved by conjugate gradients: a step sends each
    movie's value to the groups of users that rated it and sums what comes back,
    and only three sums reach the driver. The equations' smallest eigenvalue is at
    least ``shrinkage``, so the length of what is left unexplained, divided by it,
    bounds every effect's error.
    """
    usable = ratings.where(F.col("rating").between(0.5, 5.0))
    count, mean = usable.agg(F.count(F.lit(1)), F.avg("rating")).first()
    mean = mean or 0.0
    groups = max(count // group_ratings + 1, ratings.sparkSession.sparkContext.defaultParallelism)
    cells = _by_user_group(usable, groups)

    weight = F.col("n") + shrinkage
    state = stored(
        _first_sums(cells, mean, shrinkage)
        .withColumn("effect", F.lit(0.0))
        .withColumn("rest", F.col("stars") - F.col("n") * F.lit(mean) - F.col("back"))
        .withColumn("step", F.col("rest") / weight)
        .drop("back"),
        "effects",
    )
    lengths = F.sum(F.col("rest") * F.col("rest")), F.sum(F.col("rest") * F.col("rest") / weight)
    length, scaled = state.agg(*lengths).first()
    while sqrt(length or 0.0) > shrinkage * tolerance:
        moved = stored(
            state.join(_through_users(cells, state, shrinkage), "movieId")
            .withColumn("change", weight * F.col("step") - F.col("back"))
            .drop("back"),
            "effects",
        )
        far = scaled / moved.agg(F.sum(F.col("step") * F.col("change"))).first()[0]
        state = moved.withColumn("effect", F.col("effect") + F.lit(far) * F.col("step")).withColumn(
            "rest", F.col("rest") - F.lit(far) * F.col("change")
        )
        before = scaled
        length, scaled = state.agg(*lengths).first()
        state = state.withColumn("step", F.col("rest") / weight + F.lit(scaled / before) * F.col("step")).drop("change")
    cells.unpersist()
    return state.select(
        F.col("movieId").alias("movie_key"),
        F.col("n").alias("ratings"),
        (F.col("stars") / F.col("n")).alias("mean_rating"),
        (F.lit(mean) + F.col("effect")).alias("fair_rating"),
    )
