"""What changed between two deliveries of the title database, and the movies that it touches.

Deliveries are compared by a hash of what the warehouse takes from each row, so
only keys and hashes are moved, and a change that no column shows touches nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators import catalog

TITLES, PERSONS = "titles", "persons"


def title_digests(title_basics: DataFrame, title_ratings: DataFrame, title_crew: DataFrame, name_basics: DataFrame) -> DataFrame:
    """(kind, key, digest) of every used row of the four extracts."""
    used = [
        (TITLES, catalog.imdb_basics(title_basics)),
        (TITLES, catalog.imdb_ratings(title_ratings)),
        (TITLES, catalog.crew_first_directors(title_crew)),
        (PERSONS, catalog.person_names(name_basics)),
    ]
    digests = [
        rows.select(
            F.lit(kind).alias("kind"),
            F.col(rows.columns[0] if kind == TITLES else "director_ids").alias("key"),
            # The place tells the extracts apart, the mark a null from an absent value.
            F.xxhash64(F.lit(place), *[x for c in rows.columns for x in (F.col(c).isNull(), F.col(c))]).alias("digest"),
        )
        for place, (kind, rows) in enumerate(used)
    ]
    every = digests[0]
    for more in digests[1:]:
        every = every.unionByName(more)
    return every


def changed_keys(before: DataFrame, after: DataFrame) -> DataFrame:
    """(kind, key) of rows that are new, gone, changed or there another number of times."""
    signed = before.withColumn("n", F.lit(-1)).unionByName(after.withColumn("n", F.lit(1)))
    return signed.groupBy("kind", "key", "digest").agg(F.sum("n").alias("n")).where("n <> 0").select("kind", "key").distinct()


def touched_movies(enriched: DataFrame, changed: DataFrame) -> DataFrame:
    """Keys of the movies whose title or shown director changed."""

    def having(column: str, kind: str) -> DataFrame:
        keys = changed.where(F.col("kind") == kind).select(F.col("key").alias(column))
        return enriched.where(F.col(column).isNotNull()).join(keys, column, "left_semi").select("movie_key")

    return having("imdb_tconst", TITLES).unionByName(having("director_ids", PERSONS)).distinct()


def enrich_again(base: DataFrame, enriched: DataFrame, touched: DataFrame, *extracts: DataFrame) -> DataFrame:
    """The enriched dimension with the touched movies' rows made anew from ``base`` and the extracts."""
    again = catalog.enrich_imdb(base.join(touched, "movie_key", "left_semi"), *extracts)
    return enriched.join(touched, "movie_key", "left_anti").unionByName(again.select(*enriched.columns))
