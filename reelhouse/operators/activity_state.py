"""Movie statistics that add up: what a batch of events changes is merged in, without a look at the whole fact.

A state has one row per movie and span of 64 months: ratings, tags, the sum and
number of its rounded monthly means, and one bit per month with activity. Counts
of two states are added, bits are merged, and a month that both have counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions import scaled_rating

COUNTS = ["ratings", "tags", "mean_sum", "means"]


def state_of(fact: DataFrame) -> DataFrame:
    """The state of fact rows that are unique by movie and month."""
    month = (F.floor(F.col("month_key") / 100) * 12 + F.pmod(F.col("month_key"), F.lit(100))).cast("long")
    dated = fact.where("movie_key is not null and month_key is not null").withColumn("month", month)
    return dated.groupBy("movie_key", F.floor(F.col("month") / 64).alias("span")).agg(
        F.sum("rating_count").alias("ratings"),
        F.sum("tag_count").alias("tags"),
        F.sum(scaled_rating("avg_rating")).alias("mean_sum"),
        F.count("avg_rating").alias("means"),
        F.bit_or(F.expr("shiftleft(1L, cast(pmod(month, 64) as int))")).alias("months"),
    )


def change(before: DataFrame, after: DataFrame) -> DataFrame:
    """The state that turns one of ``before`` into one of ``after``: the same movie-months with their old and new fact rows.

    Months are only ever added this way; where some may have lost all activity,
    take the state of the whole fact.
    """
    old = state_of(before).select("movie_key", "span", *[(-F.coalesce(c, F.lit(0))).alias(c) for c in COUNTS], F.lit(0).cast("long").alias("months"))
    return merged(old, state_of(after))


def merged(one: DataFrame, two: DataFrame) -> DataFrame:
    """Two states as one."""
    return one.unionByName(two).groupBy("movie_key", "span").agg(*[F.sum(c).alias(c) for c in COUNTS], F.bit_or("months").alias("months"))


def statistics(state: DataFrame) -> DataFrame:
    """Per movie, the columns of ``activity.movie_activity_stats``."""
    return state.groupBy("movie_key").agg(
        F.coalesce(F.sum("ratings"), F.lit(0)).cast("long").alias("total_ratings"),
        F.coalesce(F.sum("tags"), F.lit(0)).cast("long").alias("total_tags"),
        F.sum(F.bit_count("months")).cast("long").alias("active_months"),
        (F.try_divide(F.sum("mean_sum"), F.sum("means")) / F.lit(10000.0)).alias("avg_monthly_rating"),
    )
