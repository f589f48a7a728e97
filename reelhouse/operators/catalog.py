"""The movie dimension: catalogue, links and title-database enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.functions import (
    first_value,
    imdb_tconst,
    null_sentinel,
    primary_genre,
    safe_double,
    safe_int,
    title_year,
)
from reelhouse.operators.joins import left_join_skipping_null_keys, left_join_spreading_keys


def distinct_movies(movies: DataFrame) -> DataFrame:
    """Whole-row duplicates removed; rows sharing an id but differing stay."""
    return movies.select("movieId", "title", "genres").distinct()


def typed_links(links: DataFrame) -> DataFrame:
    """Links with both external ids converted to nullable integers."""
    return links.select(
        "movieId",
        safe_int("imdbId").alias("imdbId"),
        safe_int("tmdbId").alias("tmdbId"),
    )


def dim_movie_base(movies: DataFrame, links: DataFrame) -> DataFrame:
    """Base movie dimension: catalogue left-joined to its typed links.

    Every pairing is kept, so a movie with two different links gives two rows;
    rows equal in all eight columns appear once. Links of movies absent from
    the catalogue are not used.

    Copies are removed from both sides *before* the join (an aggregate with
    map-side partial aggregation), so repeated rows never multiply each other
    in the join. All eight output columns are functions of a distinct
    catalogue row and a distinct typed link row, so the joined rows are
    already distinct.
    """
    catalogue = movies.select("movieId", "title", "genres").distinct()
    typed = typed_links(links).distinct()
    joined = catalogue.join(typed, "movieId", "left")
    return joined.select(
        F.col("movieId").alias("movie_key"),
        F.col("movieId").alias("movie_id"),
        "title",
        "genres",
        primary_genre("genres").alias("primary_genre"),
        title_year("title").alias("release_year"),
        "imdbId",
        "tmdbId",
    )


def imdb_basics(title_basics: DataFrame) -> DataFrame:
    """Movie titles of the basics extract with year, runtime and adult typed.

    Only ``titleType == 'movie'`` is kept (case-sensitive), so series and shorts
    linked from the catalogue later join no basics row.
    """
    tb = title_basics
    return tb.where(null_sentinel("titleType") == F.lit("movie")).select(
        null_sentinel("tconst").alias("imdb_tconst"),
        null_sentinel("titleType").alias("title_type"),
        safe_int(null_sentinel("isAdult")).alias("is_adult"),
        safe_int(null_sentinel("startYear")).alias("imdb_start_year"),
        safe_int(null_sentinel("runtimeMinutes")).alias("runtime_minutes"),
        null_sentinel("genres").alias("imdb_genres"),
    )


def imdb_ratings(title_ratings: DataFrame) -> DataFrame:
    """Ratings extract typed: mean rating as double, votes as integer."""
    return title_ratings.select(
        null_sentinel("tconst").alias("imdb_tconst"),
        safe_double(null_sentinel("averageRating")).alias("imdb_avg_rating"),
        safe_int(null_sentinel("numVotes")).alias("imdb_num_votes"),
    )


def crew_first_directors(title_crew: DataFrame) -> DataFrame:
    """Each title's first listed director id (null when none is listed)."""
    return title_crew.select(
        null_sentinel("tconst").alias("imdb_tconst"),
        first_value("directors").alias("director_ids"),
    )


def person_names(name_basics: DataFrame) -> DataFrame:
    """Person id → name, with the missing marker as null."""
    return name_basics.select(
        null_sentinel("nconst").alias("director_ids"),
        null_sentinel("primaryName").alias("director_name"),
    ).where(F.col("director_ids").isNotNull())


def imdb_directors(title_crew: DataFrame, name_basics: DataFrame) -> DataFrame:
    """Per title: first director id and that person's name.

    Titles without a director are spread over all partitions by the null-key
    salt, and the titles of a director of very many titles over several
    tasks by the hot-key salt.
    """
    crew = crew_first_directors(title_crew)
    named = left_join_spreading_keys(crew, person_names(name_basics), "director_ids")
    return named.select("imdb_tconst", "director_ids", "director_name")


def drop_existing(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drop the columns an enrichment adds, so running it again is idempotent."""
    present = [c for c in columns if c in df.columns]
    return df.drop(*present) if present else df


def enrich_imdb(
    dim_movie: DataFrame,
    title_basics: DataFrame,
    title_ratings: DataFrame,
    title_crew: DataFrame,
    name_basics: DataFrame,
) -> DataFrame:
    """Movie dimension with the title database's columns and fallbacks.

    One row per input row. Basics, ratings and the first director are left
    joined on ``imdb_tconst``; the three joins share one partitioning of the
    dimension when they shuffle. Names are joined last, for the directors of
    the dimension's own titles rather than of every title in the crew extract.
    Each extract is read once. Release year falls back to the start year and
    genres to the title database's genres; neither overwrites a known value.
    """
    base = drop_existing(dim_movie, schemas.IMDB_COLUMNS)
    original_year = "release_year" in base.columns
    base = base.withColumn("imdb_tconst", imdb_tconst("imdbId"))
    base_cols = base.columns

    extracts = [imdb_basics(title_basics), imdb_ratings(title_ratings), crew_first_directors(title_crew)]
    joined = left_join_skipping_null_keys(base, extracts, "imdb_tconst")
    joined = left_join_spreading_keys(joined, person_names(name_basics), "director_ids")

    if original_year:
        joined = joined.withColumn("release_year", F.coalesce("release_year", "imdb_start_year"))
    joined = joined.withColumn("effective_genres", F.coalesce("genres", "imdb_genres"))
    return joined.select(*base_cols, *schemas.IMDB_COLUMNS[1:])


def release_year_fallback(dim_movie: DataFrame, title_basics: DataFrame) -> DataFrame:
    """Release year from the title, else the title database's start year."""
    base = dim_movie.select(
        "movie_key",
        "title",
        "imdbId",
        title_year("title").alias("title_year"),
        imdb_tconst("imdbId").alias("imdb_tconst"),
    )
    starts = imdb_basics(title_basics).select("imdb_tconst", "imdb_start_year")
    joined = left_join_skipping_null_keys(base, starts, "imdb_tconst")
    return joined.select(
        "movie_key",
        "title",
        "imdbId",
        "title_year",
        "imdb_start_year",
        F.coalesce("title_year", "imdb_start_year").alias("release_year"),
        F.when(F.col("title_year").isNotNull(), F.lit("title"))
        .when(F.col("imdb_start_year").isNotNull(), F.lit("imdb"))
        .alias("year_source"),
    )


def effective_genres(dim_movie: DataFrame, title_basics: DataFrame) -> DataFrame:
    """The catalogue's genres, or the title database's only when those are null."""
    base = dim_movie.select(
        "movie_key",
        "genres",
        "primary_genre",
        imdb_tconst("imdbId").alias("imdb_tconst"),
    )
    genres = imdb_basics(title_basics).select("imdb_tconst", "imdb_genres")
    joined = left_join_skipping_null_keys(base, genres, "imdb_tconst")
    return joined.select(
        "movie_key",
        "genres",
        "imdb_genres",
        F.coalesce("genres", "imdb_genres").alias("effective_genres"),
        "primary_genre",
    )
