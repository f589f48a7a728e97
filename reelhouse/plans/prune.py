"""Pruning views over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.operators import activity, pruning, publish, quality
from reelhouse.plans import base, imdb, sql_rules

# Release-year threshold of the optional year filter.
MIN_RELEASE_YEAR = 2000


def _with_stats(spark: SparkSession, root: str, dim_movie: DataFrame) -> DataFrame:
    return pruning.movies_with_activity(dim_movie, base.movie_activity_stats(spark, root))


def movies_with_activity(spark: SparkSession, root: str) -> DataFrame:
    """Base dimension rows with activity statistics; no activity counts 0."""
    return _with_stats(spark, root, base.dim_movie_base(spark, root))


def kept_enriched_movies(spark: SparkSession, root: str) -> DataFrame:
    """Title-database enriched rows that pass the default keep condition."""
    return pruning.filter_active_movies(_with_stats(spark, root, imdb.enrich_imdb(spark, root)))


def filter_active_movies(spark: SparkSession, root: str) -> DataFrame:
    """Key and deciding columns of every kept enriched dimension row."""
    return kept_enriched_movies(spark, root).select(
        "movie_key", "title_type", "total_ratings", "total_tags", "active_months", "avg_monthly_rating"
    )


def filter_release_year(spark: SparkSession, root: str) -> DataFrame:
    """Movies released in or after the threshold year."""
    kept = pruning.filter_release_year(imdb.release_year_fallback(spark, root), MIN_RELEASE_YEAR)
    return kept.select("movie_key", "release_year")


def finalize_dim_movie(spark: SparkSession, root: str) -> DataFrame:
    """The pruned, enriched movie dimension in key order."""
    return publish.ordered_export(
        pruning.finalize_dim_movie(kept_enriched_movies(spark, root)), ["movie_key"]
    )


def _pruned_star(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """All months, and the fact rows of base-dimension movies passing the activity thresholds."""
    movies, months, fact = base.star(spark, root)
    active = pruning.movies_with_activity(movies, activity.movie_activity_stats(fact, unique=True))
    return months, pruning.prune_fact(fact, pruning.filter_active_movies(active))


def prune_fact(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows of base-dimension movies passing the activity thresholds."""
    return _pruned_star(spark, root)[1]


def pruned_fact(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows of the kept enriched movies (the pruning job's fact)."""
    return pruning.prune_fact(base.fact_movie_month(spark, root), kept_enriched_movies(spark, root))


def filter_summary(spark: SparkSession, root: str) -> DataFrame:
    """Movie and fact rows before and after pruning."""
    movies = imdb.enrich_imdb(spark, root)
    stats = base.movie_activity_stats(spark, root)
    return quality.filter_summary_of_activity(movies, stats, pruning.activity_predicate(movies))


def prune_dim_date(spark: SparkSession, root: str) -> DataFrame:
    """Months that the pruned fact still uses."""
    return pruning.prune_dim_date(*_pruned_star(spark, root))


# -- reference SQL (DuckDB, over views named after the input tables) --------

_R = sql_rules

MOVIES_WITH_ACTIVITY_SQL = f"""
WITH {_R.MONTHLY_ACTIVITY_CTE}, {_R.DIM_MOVIE_BASE_CTE}, {_R.STATS_CTE}
SELECT d.*, CAST(coalesce(s.total_ratings, 0) AS BIGINT) AS total_ratings,
       CAST(coalesce(s.total_tags, 0) AS BIGINT) AS total_tags,
       CAST(coalesce(s.active_months, 0) AS BIGINT) AS active_months, s.avg_monthly_rating
FROM dim_movie d LEFT JOIN stats s ON d.movie_key = s.movie_key
"""

_KEPT_CTE = f"""
{_R.MONTHLY_ACTIVITY_CTE}, {_R.DIM_MOVIE_BASE_CTE}, {_R.STATS_CTE}, {_R.IMDB_CTE},
kept AS (
  SELECT e.*, CAST(coalesce(s.total_ratings, 0) AS BIGINT) AS total_ratings,
         CAST(coalesce(s.total_tags, 0) AS BIGINT) AS total_tags,
         CAST(coalesce(s.active_months, 0) AS BIGINT) AS active_months, s.avg_monthly_rating
  FROM enriched e LEFT JOIN stats s ON e.movie_key = s.movie_key
  WHERE coalesce(s.total_ratings, 0) >= 20 AND coalesce(s.active_months, 0) >= 2
    AND (e.title_type IS NULL OR e.title_type = 'movie')
)"""

FILTER_ACTIVE_MOVIES_SQL = f"""
WITH {_KEPT_CTE}
SELECT movie_key, title_type, total_ratings, total_tags, active_months, avg_monthly_rating FROM kept
"""

FILTER_RELEASE_YEAR_SQL = f"""
WITH {_R.DIM_MOVIE_BASE_CTE}, {_R.IMDB_CTE}
SELECT movie_key, release_year FROM enriched WHERE coalesce(release_year, 0) >= {MIN_RELEASE_YEAR}
"""

FINALIZE_DIM_MOVIE_SQL = f"""
WITH {_KEPT_CTE}
SELECT * EXCLUDE (total_ratings, total_tags, active_months, avg_monthly_rating) FROM kept
"""

_ACTIVE = """movie_key IN (
  SELECT d.movie_key FROM dim_movie d JOIN stats s ON d.movie_key = s.movie_key
  WHERE s.total_ratings >= 20 AND s.active_months >= 2
)"""

PRUNE_FACT_SQL = f"""
WITH {_R.MONTHLY_ACTIVITY_CTE}, {_R.DIM_MOVIE_BASE_CTE}, {_R.STATS_CTE}
SELECT * FROM fact WHERE {_ACTIVE}
"""

PRUNE_DIM_DATE_SQL = f"""
WITH {_R.MONTHLY_ACTIVITY_CTE}, {_R.DIM_MOVIE_BASE_CTE}, {_R.STATS_CTE}
SELECT {_R.month_key('month_start')} AS month_key, month_start, {_R.calendar('month_start').split(', ', 1)[1]}
FROM (SELECT DISTINCT month_start FROM activity)
WHERE {_R.month_key('month_start')} IN (SELECT month_key FROM fact WHERE {_ACTIVE})
"""

FILTER_SUMMARY_SQL = f"""
WITH {_KEPT_CTE}
SELECT (SELECT CAST(count(*) AS BIGINT) FROM enriched) AS movies_before,
       (SELECT CAST(count(*) AS BIGINT) FROM kept) AS movies_after,
       (SELECT CAST(count(*) AS BIGINT) FROM enriched) - (SELECT CAST(count(*) AS BIGINT) FROM kept) AS movies_removed,
       (SELECT CAST(count(*) AS BIGINT) FROM fact) AS facts_before,
       (SELECT CAST(count(*) AS BIGINT) FROM fact WHERE movie_key IN (SELECT movie_key FROM kept)) AS facts_after,
       (SELECT CAST(count(*) AS BIGINT) FROM fact)
         - (SELECT CAST(count(*) AS BIGINT) FROM fact WHERE movie_key IN (SELECT movie_key FROM kept)) AS facts_removed
"""
