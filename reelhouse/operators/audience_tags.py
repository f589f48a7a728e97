"""What the audience writes: uses of each tag per movie and month, whatever its spelling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions import month_key, month_start
from reelhouse.functions.texts import folded
from reelhouse.operators.joins import left_join_spreading_keys


def spellings(tags: DataFrame) -> DataFrame:
    """(text, tag) of every distinct text that is not blank: the tag is the text without its accidents of typing."""
    texts = tags.select(F.col("tag").alias("text")).where("tag is not null").distinct()
    return texts.withColumn("tag", folded("text")).where("tag is not null")


def dim_tag(spelled: DataFrame) -> DataFrame:
    """Each tag once, with all its spellings."""
    return spelled.groupBy("tag").agg(F.sort_array(F.collect_list("text")).alias("spellings"))


def fact_tag_month(tags: DataFrame, spelled: DataFrame) -> DataFrame:
    """(movie_key, month_key, tag, tag_count, users); texts that are null or blank have a null tag.

    Events are counted per user and text first, so a much tagged movie and a
    much used text join with few rows, and these by several tasks.
    """
    used = tags.groupBy(
        F.col("movieId").alias("movie_key"), month_key(month_start("timestamp")).alias("month_key"), F.col("tag").alias("text"), "userId"
    ).agg(F.count(F.lit(1)).alias("n"))
    tagged = left_join_spreading_keys(used, spelled, "text")
    per_user = tagged.groupBy("movie_key", "month_key", "tag", "userId").agg(F.sum("n").alias("n"))
    return per_user.groupBy("movie_key", "month_key", "tag").agg(F.sum("n").alias("tag_count"), F.count("userId").alias("users"))
