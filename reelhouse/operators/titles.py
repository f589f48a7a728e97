"""Catalogue entries that are the same title, and activity per title."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.catalog import typed_links
from reelhouse.operators.groups import linked_groups
from reelhouse.operators.monthly_sums import add_up, fact_of_sums


def title_links(links: DataFrame) -> DataFrame:
    """Movies ``a`` tied to the smallest movie ``b`` that has the same external id of the same kind."""
    ids = typed_links(links).select(
        "movieId",
        F.explode(F.array(*[F.struct(F.lit(c).alias("kind"), F.col(c).alias("id")) for c in ("imdbId", "tmdbId")])).alias("x"),
    )
    known = ids.where("x.id is not null").select("movieId", "x.kind", "x.id").distinct()
    first = known.groupBy("kind", "id").agg(F.min("movieId").alias("b"))
    return known.join(first, ["kind", "id"]).select(F.col("movieId").alias("a"), "b")


def title_keys(links: DataFrame, *others: DataFrame) -> DataFrame:
    """(movieId, title_key) of every movie in ``links`` and the other tables.

    Entries that share an external id are one title, over chains of any length;
    its key is the smallest of their ids. An entry without a match is its own title.
    """
    movies = links.select("movieId")
    for other in others:
        movies = movies.unionByName(other.select("movieId"))
    groups = linked_groups(title_links(links)).withColumnRenamed("node", "movieId")
    return movies.where("movieId is not null").distinct().join(groups, "movieId", "left").select(
        "movieId", F.coalesce("root", "movieId").alias("title_key")
    )


def fact_title_month(sums: DataFrame, keys: DataFrame) -> DataFrame:
    """The monthly fact per title from exact sums per movie and month.

    Events are summed before they meet the keys, so a much rated movie joins
    with one row per month, and a title's mean is that of all its ratings.
    """
    titled = sums.join(keys.withColumnRenamed("movieId", "movie_key"), "movie_key").drop("movie_key")
    per_title = add_up(titled.withColumnRenamed("title_key", "movie_key"))
    return fact_of_sums(per_title).withColumnRenamed("movie_key", "title_key")
