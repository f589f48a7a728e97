"""Exact sums of events per movie and month, which add up over any number of batches.

Counts and the sum of usable ratings can be added and taken away again; the mean
is rounded only when a fact is made of them. Ratings are half stars, so their sums
are exact whatever the order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions import month_key, month_start, round_rating

SUMS = ["rating_rows", "rating_sum", "rated", "tag_rows"]


def marked_events(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Rating and tag events as one table with 0/1 kind markers."""
    return ratings.select(
        "movieId",
        "timestamp",
        F.nanvl(F.col("rating").cast("double"), F.lit(None).cast("double")).alias("rating"),
        F.lit(1).alias("is_rating"),
    ).unionByName(
        tags.select(
            "movieId",
            "timestamp",
            F.lit(None).cast("double").alias("rating"),
            F.lit(0).alias("is_rating"),
        )
    )


def sums_of_events(events: DataFrame) -> DataFrame:
    """One row of sums per movie and month of marked events."""
    keyed = events.select(
        F.col("movieId").alias("movie_key"),
        month_key(month_start("timestamp")).alias("month_key"),
        "is_rating",
        "rating",
    )
    return keyed.groupBy("movie_key", "month_key").agg(
        F.sum("is_rating").cast("long").alias("rating_rows"),
        F.sum("rating").alias("rating_sum"),
        F.count("rating").cast("long").alias("rated"),
        F.sum(1 - F.col("is_rating")).cast("long").alias("tag_rows"),
    )


def event_sums(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """One row of sums per movie and month of a set of rating and tag events."""
    return sums_of_events(marked_events(ratings, tags))


def taken_away(sums: DataFrame) -> DataFrame:
    """Sums that cancel the given ones when they are added up."""
    return sums.select("movie_key", "month_key", *[(-F.col(c)).alias(c) for c in SUMS])


def add_up(sums: DataFrame) -> DataFrame:
    """One row of sums per movie and month from any number of them; months that cancel out are gone."""
    return with_events(sums.groupBy("movie_key", "month_key").agg(*[F.sum(c).alias(c) for c in SUMS]))


def with_events(sums: DataFrame) -> DataFrame:
    """The sums of months that have any event."""
    return sums.where("rating_rows <> 0 or tag_rows <> 0")


def fact_of_sums(sums: DataFrame) -> DataFrame:
    """The fact's columns from one row of sums per movie and month."""
    return sums.select(
        "movie_key",
        "month_key",
        F.col("rating_rows").alias("rating_count"),
        round_rating(F.try_divide(F.col("rating_sum"), F.col("rated"))).alias("avg_rating"),
        F.col("tag_rows").alias("tag_count"),
    )


def activity_of_sums(sums: DataFrame) -> DataFrame:
    """Monthly activity, with the month's first day, from one row of sums per movie and month."""
    year, month = (F.col("month_key") / 100).cast("int"), F.pmod(F.col("month_key"), F.lit(100)).cast("int")
    return fact_of_sums(sums).select(
        F.col("movie_key").alias("movieId"),
        F.make_date(year, month, F.lit(1)).alias("month_start"),
        "rating_count",
        "avg_rating",
        "tag_count",
    )
