"""Title-database entries of catalogue movies whose external link is missing or dead, found by name and year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions import imdb_tconst, null_sentinel, safe_int, title_year
from reelhouse.functions.texts import folded


def catalogue_name(title: str) -> Column:
    """A catalogue title as the title database writes it, folded: no year at the end, the article in front."""
    name = folded(F.regexp_replace(title, r"\([0-9]{4}\)\z", ""))
    return F.regexp_replace(name, r"^(.*), (the|a|an)$", "$2 $1")


def linked_titles(links: DataFrame, title_basics: DataFrame) -> DataFrame:
    """(movieId, tconst) of every link that leads to an entry."""
    linked = links.select("movieId", imdb_tconst(safe_int("imdbId")).alias("tconst")).where("tconst is not null").distinct()
    return linked.join(title_basics.select("tconst"), "tconst", "left_semi")


def recovered_links(movies: DataFrame, links: DataFrame, title_basics: DataFrame) -> DataFrame:
    """(movie_key, candidates, imdb_tconst) of every movie that no link leads to an entry.

    Candidates are films that no link leads to, with the year in the movie's
    title and its name as primary or original title. The entry is given if there
    is exactly one. All catalogue rows of a movie count.
    """
    linked = linked_titles(links, title_basics)
    unmatched = movies.join(linked.select("movieId").distinct(), "movieId", "left_anti").select("movieId", "title").distinct()
    free = title_basics.where("titleType = 'movie'").join(linked.select("tconst").distinct(), "tconst", "left_anti")
    named = free.select(
        "tconst",
        safe_int(null_sentinel("startYear")).alias("year"),
        F.explode(F.array_distinct(F.array(folded(null_sentinel("primaryTitle")), folded(null_sentinel("originalTitle"))))).alias("name"),
    ).where("name is not null and year is not null")
    wanted = unmatched.select("movieId", title_year("title").alias("year"), catalogue_name("title").alias("name"))
    found = wanted.join(named, ["year", "name"]).select("movieId", "tconst").distinct()
    per_movie = found.groupBy("movieId").agg(F.count(F.lit(1)).alias("candidates"), F.min("tconst").alias("tconst"))
    return unmatched.select("movieId").distinct().join(per_movie, "movieId", "left").select(
        F.col("movieId").alias("movie_key"),
        F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("tconst")).alias("imdb_tconst"),
    )


def as_links(recovered: DataFrame) -> DataFrame:
    """The recovered entries in the form of the links table, for later builds."""
    return recovered.where("imdb_tconst is not null").select(
        F.col("movie_key").alias("movieId"), F.substring("imdb_tconst", 3, 20).alias("imdbId"), F.lit(None).cast("string").alias("tmdbId")
    )
