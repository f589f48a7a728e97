"""Monthly activity: from rating and tag events to the movie-by-month fact.

The logs are the big inputs. Both are reduced by (movie, month) before they
meet anything else, and the fused form aggregates their union once, so the
whole fact costs one hash exchange with map-side partial aggregation. That
partial step also absorbs hot movies: a movie with a third of all events
still sends at most one partial row per month from each map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.functions import calendar_columns, month_key, month_start, round_rating, scaled_rating


def _clean_rating(c: str = "rating"):
    """Null for NaN so averages skip it like a missing rating."""
    return F.nanvl(F.col(c), F.lit(None).cast("double"))


def ratings_monthly(ratings: DataFrame) -> DataFrame:
    """Per movie and UTC month: rows counted (null ratings too), rounded mean."""
    return (
        ratings.select(
            "movieId",
            month_start("timestamp").alias("month_start"),
            _clean_rating().alias("rating"),
        )
        .groupBy("movieId", "month_start")
        .agg(
            F.count(F.lit(1)).alias("rating_count"),
            round_rating(F.avg("rating")).alias("avg_rating"),
        )
    )


def tags_monthly(tags: DataFrame) -> DataFrame:
    """Per movie and UTC month: tag rows counted, whatever the tag text."""
    return (
        tags.select("movieId", month_start("timestamp").alias("month_start"))
        .groupBy("movieId", "month_start")
        .agg(F.count(F.lit(1)).alias("tag_count"))
    )


def combine_monthly(ratings_by_month: DataFrame, tags_by_month: DataFrame) -> DataFrame:
    """Full outer combination of already aggregated monthly ratings and tags.

    Missing counts become 0; the mean stays null in tag-only months. Use
    :func:`monthly_activity` when starting from the raw logs: it needs no join.
    """
    joined = ratings_by_month.join(tags_by_month, ["movieId", "month_start"], "full")
    return joined.select(
        "movieId",
        "month_start",
        F.coalesce("rating_count", F.lit(0)).cast("long").alias("rating_count"),
        F.col("avg_rating").cast("double").alias("avg_rating"),
        F.coalesce("tag_count", F.lit(0)).cast("long").alias("tag_count"),
    )


def monthly_activity(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Every (movie, month) with a rating or a tag, in one aggregation.

    Equivalent to combining :func:`ratings_monthly` and :func:`tags_monthly`
    with a full outer join, but the two logs are unioned with 0/1 markers and
    grouped once.
    """
    events = ratings.select(
        "movieId",
        month_start("timestamp").alias("month_start"),
        _clean_rating().alias("rating"),
        F.lit(1).alias("is_rating"),
        F.lit(0).alias("is_tag"),
    ).unionByName(
        tags.select(
            "movieId",
            month_start("timestamp").alias("month_start"),
            F.lit(None).cast("double").alias("rating"),
            F.lit(0).alias("is_rating"),
            F.lit(1).alias("is_tag"),
        )
    )
    return events.groupBy("movieId", "month_start").agg(
        F.sum("is_rating").cast("long").alias("rating_count"),
        round_rating(F.avg("rating")).alias("avg_rating"),
        F.sum("is_tag").cast("long").alias("tag_count"),
    )


def fact_from_activity(activity: DataFrame) -> DataFrame:
    """The fact table's five columns from monthly activity.

    ``month_key`` is computed from ``month_start`` directly; it is exactly the
    key the month dimension assigns, so no lookup join is needed.
    """
    return activity.select(
        F.col("movieId").alias("movie_key"),
        month_key("month_start").alias("month_key"),
        "rating_count",
        "avg_rating",
        "tag_count",
    )


def fact_movie_month(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Movie-by-month fact from the raw logs; the grain is unique."""
    return fact_from_activity(monthly_activity(ratings, tags))


def monthly_staging(activity: DataFrame, dim_movie: DataFrame) -> DataFrame:
    """Activity with six catalogue attributes attached.

    Activity of movies the catalogue lacks is kept with null attributes; a
    movie with several dimension rows repeats its months once per row.
    """
    attrs = dim_movie.select(
        F.col("movie_key"),
        "title",
        "genres",
        "primary_genre",
        "release_year",
        "imdbId",
        "tmdbId",
    )
    staged = activity.withColumnRenamed("movieId", "movie_key").join(attrs, "movie_key", "left")
    return staged.select(*schemas.STAGING_COLUMNS)


def dim_date_from_months(months: DataFrame) -> DataFrame:
    """Month dimension over the distinct ``month_start`` values given.

    Only observed months appear; gaps in activity are not filled in.
    """
    distinct_months = months.select("month_start").where(F.col("month_start").isNotNull()).distinct()
    cal = calendar_columns("month_start")
    return distinct_months.select(cal[0], F.col("month_start"), *cal[1:])


def dim_date(activity: DataFrame) -> DataFrame:
    """Month dimension from monthly activity (or anything with month_start)."""
    return dim_date_from_months(activity)


def dim_date_from_fact(fact: DataFrame) -> DataFrame:
    """Month dimension over the month keys a fact table uses.

    Built from the fact itself, so when both come from the same logs in one
    query, Spark computes the monthly aggregation once and reuses it.
    """
    keys = fact.select("month_key").where(F.col("month_key").isNotNull()).distinct()
    months = keys.select(
        F.make_date(
            (F.col("month_key") / 100).cast("int"), F.pmod(F.col("month_key"), F.lit(100)).cast("int"), F.lit(1)
        ).alias("month_start")
    )
    return dim_date_from_months(months)


def add_months(dim_date: DataFrame, new_ratings: DataFrame, new_tags: DataFrame) -> DataFrame:
    """The month dimension with the new events' unseen months inserted."""
    months = [log.select(month_start("timestamp").alias("month_start")) for log in (new_ratings, new_tags)]
    added = dim_date_from_months(months[0].unionByName(months[1])).join(dim_date.select("month_key"), "month_key", "left_anti")
    return dim_date.unionByName(added.select(*dim_date.columns))


def movie_activity_stats(fact: DataFrame, unique: bool = False) -> DataFrame:
    """Whole-history totals per movie from a fact table.

    ``active_months`` counts distinct month keys, tag-only months included.
    ``avg_monthly_rating`` is the unweighted mean of the monthly means, taken
    over their exact ten-thousandths so the sum is order independent.

    A fact from elsewhere may repeat (movie, month) rows. They are collapsed
    first, with map-side partial aggregation. Facts made here are ``unique`` and
    need no such step.
    """
    known = fact.where(F.col("movie_key").isNotNull())
    means, rated = F.sum(scaled_rating("avg_rating")).alias("k"), F.count("avg_rating").alias("n")
    if not unique:
        sums = [F.sum(c).alias(c) for c in ("rating_count", "tag_count")]
        known = known.groupBy("movie_key", "month_key").agg(*sums, means, rated)
        means, rated = F.sum("k").alias("k"), F.sum("n").alias("n")
    per_movie = known.groupBy("movie_key").agg(
        F.sum("rating_count").alias("r"), F.sum("tag_count").alias("t"), F.count("month_key").alias("months"), means, rated
    )
    return per_movie.select(
        "movie_key",
        F.coalesce("r", F.lit(0)).cast("long").alias("total_ratings"),
        F.coalesce("t", F.lit(0)).cast("long").alias("total_tags"),
        F.col("months").cast("long").alias("active_months"),
        (F.try_divide("k", "n") / F.lit(10000.0)).alias("avg_monthly_rating"),
    )


def monthly_rating_trend(fact: DataFrame) -> DataFrame:
    """Month-over-month change of each movie's ratings between rated months.

    For every month with ratings, the previous month with ratings of the same
    movie, the gap in calendar months, and the change of rating_count and
    avg_rating; the first rated month has nulls. The window is partitioned by
    movie and a movie has at most one fact row per calendar month, so no
    window partition grows with the data.
    """
    rated = fact.where((F.col("rating_count") > 0) & F.col("movie_key").isNotNull() & F.col("month_key").isNotNull())
    w = Window.partitionBy("movie_key").orderBy("month_key")
    prev_key = F.lag("month_key").over(w)
    months = (F.floor(F.col("month_key") / 100) * 12 + F.pmod(F.col("month_key"), F.lit(100))).cast("long")
    prev_months = (F.floor(prev_key / 100) * 12 + F.pmod(prev_key, F.lit(100))).cast("long")
    return rated.select(
        "movie_key",
        "month_key",
        prev_key.alias("prev_month_key"),
        (months - prev_months).alias("months_gap"),
        "rating_count",
        (F.col("rating_count") - F.lag("rating_count").over(w)).alias("rating_count_change"),
        "avg_rating",
        (F.col("avg_rating") - F.lag("avg_rating").over(w)).alias("avg_rating_change"),
    )
