"""Analytics over the published warehouse.

Facts are first reduced per movie (or per movie and group), then joined to
the one-row-per-movie dimension, then grouped; every grouping has map-side
partial aggregation, so a dominant genre, director or language is summed
in every map task rather than collected into one. Means of 4-place monthly
ratings are taken over exact ten-thousandths, and means of other doubles
over exact decimals, so results do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions import month_start, scaled_rating


def _exact_mean(c: str):
    """Mean of a double column summed as an exact decimal; null when none."""
    return F.avg(F.col(c).cast("decimal(30,10)")).cast("double")


def _sum_long(c: str):
    return F.coalesce(F.sum(c), F.lit(0)).cast("long")


def popularity_by_genre_month(dim_movie: DataFrame, fact: DataFrame, unique: bool = False) -> DataFrame:
    """Per primary genre and month: movies, ratings, tags, mean monthly mean.

    A fact from elsewhere may repeat (movie, month) rows. They are collapsed
    first, so that each movie counts once. Facts made here are ``unique`` and need
    no such step, which holds every row of the fact in memory.
    """
    genres = dim_movie.select("movie_key", "primary_genre")
    sums = {"r": F.col("rating_count"), "t": F.col("tag_count"), "k": scaled_rating("avg_rating"), "n": F.col("avg_rating").isNotNull().cast("long")}
    rows = fact.join(genres, "movie_key", "inner").select("primary_genre", "month_key", "movie_key", *[v.alias(c) for c, v in sums.items()])
    if not unique:
        rows = rows.groupBy("primary_genre", "month_key", "movie_key").agg(*[F.sum(c).alias(c) for c in sums])
    return rows.groupBy("primary_genre", "month_key").agg(
        F.count("movie_key").cast("long").alias("movies"),
        _sum_long("r").alias("ratings"),
        _sum_long("t").alias("tags"),
        (F.try_divide(F.sum("k"), F.sum("n")) / F.lit(10000.0)).alias("mean_monthly_rating"),
    )


def _movie_totals(fact: DataFrame) -> DataFrame:
    return fact.groupBy("movie_key").agg(
        F.sum("rating_count").alias("r"), F.sum("tag_count").alias("t")
    )


def engagement_by_director(dim_movie: DataFrame, fact: DataFrame) -> DataFrame:
    """Per director name: kept movies, their ratings and tags, mean rating."""
    movies = dim_movie.select("movie_key", "director_name", "imdb_avg_rating")
    joined = movies.join(_movie_totals(fact), "movie_key", "left")
    return joined.groupBy("director_name").agg(
        F.count(F.lit(1)).cast("long").alias("movies"),
        _sum_long("r").alias("ratings"),
        _sum_long("t").alias("tags"),
        _exact_mean("imdb_avg_rating").alias("mean_imdb_rating"),
    )


def director_months(dim_movie: DataFrame, fact: DataFrame) -> DataFrame:
    """Per director name and active month: ratings and tags of the director's movies.

    The fact is unique per movie and month, so a director of many movies gathers
    sums of partial sums. Movies without a director form one group.
    """
    directors = dim_movie.select("movie_key", "director_name")
    joined = fact.join(directors, "movie_key")
    return joined.groupBy("director_name", "month_key").agg(
        _sum_long("rating_count").alias("ratings"), _sum_long("tag_count").alias("tags")
    )


def reception_by_language(dim_movie: DataFrame, fact: DataFrame) -> DataFrame:
    """Per original language: movies, ratings and mean detail and title-database scores."""
    movies = dim_movie.select("movie_key", "tmdb_original_language", "tmdb_vote_average", "imdb_avg_rating")
    joined = movies.join(_movie_totals(fact), "movie_key", "left")
    return joined.groupBy("tmdb_original_language").agg(
        F.count(F.lit(1)).cast("long").alias("movies"),
        _sum_long("r").alias("ratings"),
        _exact_mean("tmdb_vote_average").alias("mean_vote_average"),
        _exact_mean("imdb_avg_rating").alias("mean_imdb_rating"),
    )


def activity_by_release_year(dim_movie: DataFrame, fact: DataFrame) -> DataFrame:
    """Per release year: movies, ratings, tags and distinct active months.

    Movies are counted from the dimension (with or without facts); months
    come from the (year, month) pairs of their fact rows.
    """
    years = dim_movie.select("movie_key", "release_year")
    per_movie = years.join(_movie_totals(fact), "movie_key", "left").groupBy("release_year").agg(
        F.count(F.lit(1)).cast("long").alias("movies"),
        _sum_long("r").alias("ratings"),
        _sum_long("t").alias("tags"),
    )
    months = (
        fact.select("movie_key", "month_key")
        .join(years, "movie_key", "inner")
        .groupBy("release_year", "month_key")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("release_year")
        .agg(F.count("month_key").cast("long").alias("active_months"))
    )
    joined = per_movie.join(months, per_movie["release_year"].eqNullSafe(months["release_year"]), "left")
    return joined.select(
        per_movie["release_year"],
        "movies",
        "ratings",
        "tags",
        F.coalesce(months["active_months"], F.lit(0)).cast("long").alias("active_months"),
    )


#: Places that the monthly list of most rated movies holds.
TOP_PLACES = 10


def top_movies_by_month(dim_movie: DataFrame, fact: DataFrame, places: int = TOP_PLACES) -> DataFrame:
    """Each month's most rated movies with their place in the calendar month before.

    Movies with equal counts share a place. Places are taken from the number of
    movies per month and rating count, which has few rows however many movies a
    month has. The place before is null for a movie without ratings then.
    """
    rated = fact.where("rating_count > 0")
    above = Window.partitionBy("month_key").orderBy(F.desc("rating_count")).rowsBetween(Window.unboundedPreceding, -1)
    counts = rated.groupBy("month_key", "rating_count").agg(F.count(F.lit(1)).alias("n"))
    place_of = counts.select("month_key", "rating_count", (F.coalesce(F.sum("n").over(above), F.lit(0)) + 1).alias("place"))
    placed = rated.join(place_of, ["month_key", "rating_count"])
    following = F.when(F.col("month_key") % 100 == 12, F.col("month_key") + 89).otherwise(F.col("month_key") + 1)
    before = placed.select("movie_key", following.alias("month_key"), F.col("place").alias("previous_place"))
    top = placed.where(F.col("place") <= places).join(before, ["movie_key", "month_key"], "left")
    return top.join(dim_movie.select("movie_key", "title"), "movie_key").select(
        "month_key", "place", "movie_key", "title", "rating_count", "avg_rating", "previous_place"
    )


def audience_retention(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Of the users whose first active month is the same, how many are active in each later month.

    Events are reduced to distinct users and months before the shuffle, and a
    user has at most one row per month after it.
    """
    active = (
        ratings.select("userId", month_start("timestamp").alias("month"))
        .unionByName(tags.select("userId", month_start("timestamp").alias("month")))
        .distinct()
    )
    began = active.withColumn("first", F.min("month").over(Window.partitionBy("userId")))
    since = (F.year("month") - F.year("first")) * 12 + F.month("month") - F.month("first")
    per_month = began.groupBy(
        (F.year("first") * 100 + F.month("first")).cast("long").alias("cohort_month"), since.cast("long").alias("months_since")
    ).agg(F.count(F.lit(1)).alias("active_users"))
    cohort = F.max(F.when(F.col("months_since") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_month"))
    return per_month.select("cohort_month", "months_since", cohort.alias("cohort_users"), "active_users")
