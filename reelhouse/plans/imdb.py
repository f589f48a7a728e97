"""Title-database enrichment views over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.operators import catalog, quality
from reelhouse.plans import base, sql_rules
from reelhouse.sources.tables import Inputs


def imdb_basics(spark: SparkSession, root: str) -> DataFrame:
    """Typed movie titles of the basics extract."""
    return catalog.imdb_basics(Inputs(spark, root).title_basics)


def imdb_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Typed ratings extract."""
    return catalog.imdb_ratings(Inputs(spark, root).title_ratings)


def imdb_directors(spark: SparkSession, root: str) -> DataFrame:
    """First director id and name of every title."""
    i = Inputs(spark, root)
    return catalog.imdb_directors(i.title_crew, i.name_basics)


def enrich_imdb(spark: SparkSession, root: str) -> DataFrame:
    """The base movie dimension enriched from the title database."""
    i = Inputs(spark, root)
    return catalog.enrich_imdb(
        base.dim_movie_base(spark, root), i.title_basics, i.title_ratings, i.title_crew, i.name_basics
    )


def release_year_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Each movie's release year and where it came from."""
    return catalog.release_year_fallback(base.dim_movie_base(spark, root), Inputs(spark, root).title_basics)


def effective_genres(spark: SparkSession, root: str) -> DataFrame:
    """Each movie's genre list after the title-database fallback."""
    return catalog.effective_genres(base.dim_movie_base(spark, root), Inputs(spark, root).title_basics)


def imdb_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How much of the movie dimension the title database matched."""
    return quality.imdb_coverage(enrich_imdb(spark, root))


# -- reference SQL (DuckDB, over views named after the input tables) --------

_R = sql_rules

IMDB_BASICS_SQL = f"""
WITH {_R.IMDB_CTE.split('iratings AS')[0].rstrip().rstrip(',')}
SELECT * FROM basics
"""

IMDB_RATINGS_SQL = f"""
SELECT {_R.null_sentinel('tconst')} AS imdb_tconst,
       {_R.safe_double(_R.null_sentinel('averageRating'))} AS imdb_avg_rating,
       {_R.safe_int(_R.null_sentinel('numVotes'))} AS imdb_num_votes
FROM title_ratings
"""

IMDB_DIRECTORS_SQL = f"""
WITH crew AS (
  SELECT {_R.null_sentinel('tconst')} AS imdb_tconst, {_R.first_value('directors')} AS director_ids FROM title_crew
),
names AS (
  SELECT {_R.null_sentinel('nconst')} AS director_ids, {_R.null_sentinel('primaryName')} AS director_name
  FROM name_basics WHERE {_R.null_sentinel('nconst')} IS NOT NULL
)
SELECT c.imdb_tconst, c.director_ids, n.director_name FROM crew c LEFT JOIN names n ON c.director_ids = n.director_ids
"""

ENRICH_IMDB_SQL = f"""
WITH {_R.DIM_MOVIE_BASE_CTE}, {_R.IMDB_CTE}
SELECT * FROM enriched
"""

IMDB_COVERAGE_SQL = f"""
WITH {_R.DIM_MOVIE_BASE_CTE}, {_R.IMDB_CTE}
SELECT CAST(count(*) AS BIGINT) AS movie_rows,
       CAST(count(title_type) AS BIGINT) AS basics_matched,
       count(title_type) / NULLIF(count(*), 0)::DOUBLE AS basics_share,
       CAST(count(imdb_avg_rating) AS BIGINT) AS ratings_matched,
       count(imdb_avg_rating) / NULLIF(count(*), 0)::DOUBLE AS ratings_share,
       CAST(count(director_name) AS BIGINT) AS directors_matched,
       count(director_name) / NULLIF(count(*), 0)::DOUBLE AS directors_share,
       CAST(count_if(title_type IS NOT NULL AND title_type <> 'movie') AS BIGINT) AS non_movie_matches
FROM enriched
"""

RELEASE_YEAR_FALLBACK_SQL = f"""
WITH {_R.DIM_MOVIE_BASE_CTE}, {_R.IMDB_CTE}
SELECT e.movie_key, e.title, e.imdbId, {_R.title_year('e.title')} AS title_year, e.imdb_start_year,
       coalesce({_R.title_year('e.title')}, e.imdb_start_year) AS release_year,
       CASE WHEN {_R.title_year('e.title')} IS NOT NULL THEN 'title'
            WHEN e.imdb_start_year IS NOT NULL THEN 'imdb' END AS year_source
FROM enriched e
"""

EFFECTIVE_GENRES_SQL = f"""
WITH {_R.DIM_MOVIE_BASE_CTE}, {_R.IMDB_CTE}
SELECT movie_key, genres, imdb_genres, effective_genres, primary_genre FROM enriched
"""
