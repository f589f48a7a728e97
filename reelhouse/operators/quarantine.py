"""Events that could break the warehouse's integrity checks, set aside with their reasons."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOWEST_RATING, HIGHEST_RATING = 0.5, 5.0


def out_of_range(rating: str = "rating") -> Column:
    """True for a rating outside the scale; null and NaN are missing values, not wrong ones."""
    value = F.nanvl(F.col(rating).cast("double"), F.lit(None).cast("double"))
    return F.coalesce((value < LOWEST_RATING) | (value > HIGHEST_RATING), F.lit(False))


def unknown_movies(logs: Sequence[DataFrame], movies: DataFrame) -> DataFrame:
    """``movieId`` of every movie with events that the catalogue lacks, once.

    Both sides have one row per movie and meet in a shuffle, so a catalogue of
    any length stays off the driver.
    """
    used = reduce(DataFrame.unionByName, [log.select("movieId").distinct() for log in logs]).distinct()
    return used.join(movies.select("movieId").distinct().hint("merge"), "movieId", "left_anti")


def with_reasons(events: DataFrame, unknown: DataFrame) -> DataFrame:
    """Every event with an array ``reasons``: ``rating_out_of_range``, ``unknown_movie``, or none.

    ``unknown`` has the ids of :func:`unknown_movies`. Stored as a table of their
    own they are mostly few enough to be sent to the events.
    """
    checked = events.join(unknown.withColumn("_unknown", F.lit(True)), "movieId", "left").select(*events.columns, "_unknown")
    wrong = out_of_range() if "rating" in events.columns else F.lit(False)
    reasons = F.array_compact(
        F.array(F.when(wrong, F.lit("rating_out_of_range")), F.when(F.col("_unknown"), F.lit("unknown_movie")))
    )
    return checked.withColumn("reasons", reasons).drop("_unknown")


def reason_counts(events: DataFrame, log: str) -> DataFrame:
    """(log, reasons, rows) of events with reasons; accepted rows have the reasons ``accepted``."""
    label = F.when(F.size("reasons") == 0, F.lit("accepted")).otherwise(F.concat_ws(",", "reasons"))
    return events.groupBy(F.lit(log).alias("log"), label.alias("reasons")).agg(F.count(F.lit(1)).alias("rows"))
