"""Pruning: keep titles with enough activity and cascade to fact and months."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse import schemas

MIN_TOTAL_RATINGS = 20
MIN_ACTIVE_MONTHS = 2


def movies_with_activity(dim_movie: DataFrame, stats: DataFrame) -> DataFrame:
    """Dimension rows with their movie's statistics; no activity counts 0.

    The mean stays null for movies without ratings. Statistics of movies
    missing from the dimension do not appear.
    """
    s = stats.select("movie_key", *schemas.ACTIVITY_COLUMNS)
    joined = dim_movie.join(s, "movie_key", "left")
    return joined.select(
        *dim_movie.columns,
        F.coalesce("total_ratings", F.lit(0)).cast("long").alias("total_ratings"),
        F.coalesce("total_tags", F.lit(0)).cast("long").alias("total_tags"),
        F.coalesce("active_months", F.lit(0)).cast("long").alias("active_months"),
        "avg_monthly_rating",
    )


def activity_predicate(
    df: DataFrame,
    min_total_ratings: int = MIN_TOTAL_RATINGS,
    min_active_months: int = MIN_ACTIVE_MONTHS,
    min_release_year: int | None = None,
):
    """The keep condition, built from the columns the table actually has.

    Titles typed as something other than ``movie`` go when a ``title_type``
    column exists; the release-year test applies only when a year is given,
    counting an unknown year as 0.
    """
    cond = (F.col("total_ratings") >= F.lit(min_total_ratings)) & (
        F.col("active_months") >= F.lit(min_active_months)
    )
    if "title_type" in df.columns:
        cond = cond & (F.col("title_type").isNull() | (F.col("title_type") == F.lit("movie")))
    if min_release_year is not None and "release_year" in df.columns:
        cond = cond & (F.coalesce("release_year", F.lit(0)) >= F.lit(min_release_year))
    return cond


def filter_active_movies(
    with_activity: DataFrame,
    min_total_ratings: int = MIN_TOTAL_RATINGS,
    min_active_months: int = MIN_ACTIVE_MONTHS,
    min_release_year: int | None = None,
) -> DataFrame:
    """Rows of ``movies_with_activity`` that pass the keep condition."""
    return with_activity.where(
        activity_predicate(with_activity, min_total_ratings, min_active_months, min_release_year)
    )


def filter_release_year(dim_movie: DataFrame, min_release_year: int) -> DataFrame:
    """Rows released in or after a year; an unknown year counts as 0."""
    return dim_movie.where(F.coalesce("release_year", F.lit(0)) >= F.lit(min_release_year))


def finalize_dim_movie(kept: DataFrame) -> DataFrame:
    """Kept rows without the four activity columns (not de-duplicated)."""
    return kept.drop(*[c for c in schemas.ACTIVITY_COLUMNS if c in kept.columns])


def prune_fact(fact: DataFrame, kept_dim_movie: DataFrame) -> DataFrame:
    """Fact rows whose movie is a kept dimension key (semi-join).

    Semi-join semantics return each fact row once however many dimension
    rows its movie has, and drop facts of movies absent from the dimension.
    """
    keys = kept_dim_movie.select("movie_key").where(F.col("movie_key").isNotNull())
    return fact.join(keys, "movie_key", "left_semi")


def prune_dim_date(dim_date: DataFrame, pruned_fact: DataFrame) -> DataFrame:
    """Months some pruned fact row still uses (semi-join on month_key)."""
    used = pruned_fact.select("month_key").where(F.col("month_key").isNotNull()).distinct()
    return dim_date.join(used, "month_key", "left_semi")
