"""Base warehouse views over a folder of input tables.

Each function takes a session and the folder holding the input tables and
returns a lazy DataFrame; nothing is computed until an action runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.functions.scalars import month_start
from reelhouse.operators import activity, catalog, publish, quality
from reelhouse.plans import sql_rules
from reelhouse.sources.tables import Inputs
from reelhouse.sources.warehouse import stored


def ratings_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Ratings counted and averaged per movie and UTC month."""
    return activity.ratings_monthly(Inputs(spark, root).ratings)


def tags_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Tag events counted per movie and UTC month."""
    return activity.tags_monthly(Inputs(spark, root).tags)


def monthly_activity(spark: SparkSession, root: str) -> DataFrame:
    """Every movie-month with a rating or a tag, with both counts and the mean."""
    i = Inputs(spark, root)
    return activity.monthly_activity(i.ratings, i.tags)


def fact_movie_month(spark: SparkSession, root: str) -> DataFrame:
    """The movie-by-month fact table."""
    i = Inputs(spark, root)
    return activity.fact_movie_month(i.ratings, i.tags)


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """The month dimension over months with any activity."""
    i = Inputs(spark, root)
    # Straight from the logs: each task passes on a few hundred months at most.
    months = [log.select(month_start("timestamp").alias("month_start")) for log in (i.ratings, i.tags)]
    return activity.dim_date_from_months(months[0].unionByName(months[1]))


def dim_movie_base(spark: SparkSession, root: str) -> DataFrame:
    """The base movie dimension from the catalogue and its links."""
    i = Inputs(spark, root)
    return catalog.dim_movie_base(i.movies, i.links)


def distinct_movies(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue without whole-row duplicates."""
    return catalog.distinct_movies(Inputs(spark, root).movies)


def monthly_staging(spark: SparkSession, root: str) -> DataFrame:
    """Monthly activity with catalogue attributes attached."""
    return activity.monthly_staging(monthly_activity(spark, root), dim_movie_base(spark, root))


def ordered_export(spark: SparkSession, root: str) -> DataFrame:
    """Monthly staging in its published order (month, then movie; nulls last)."""
    return publish.ordered_export(
        monthly_staging(spark, root), publish.PUBLISHED_ORDER["monthly_staging"]
    )


def star(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The base movie dimension, month dimension and fact; the fact is stored first, so the logs are read once."""
    fact = stored(fact_movie_month(spark, root), "fact")
    return dim_movie_base(spark, root), activity.dim_date_from_fact(fact), fact


def movie_activity_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per-movie totals, active months and mean of monthly means."""
    return activity.movie_activity_stats(fact_movie_month(spark, root), unique=True)


def warehouse_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the base movie dimension, month dimension and fact."""
    return quality.warehouse_row_counts(*star(spark, root))


def grain_check(spark: SparkSession, root: str) -> DataFrame:
    """Fact grain surplus and null keys over the base warehouse."""
    return quality.grain_check(*star(spark, root))


def orphan_facts(spark: SparkSession, root: str) -> DataFrame:
    """Base fact rows whose movie or month has no dimension row."""
    movies, months, fact = star(spark, root)
    return quality.orphan_facts(fact, movies, months)


def validate_model(spark: SparkSession, root: str) -> DataFrame:
    """The integrity and range checks over the base warehouse."""
    return quality.validate_model(*star(spark, root))


def monthly_rating_trend(spark: SparkSession, root: str) -> DataFrame:
    """Month-over-month rating changes of every movie in the base fact."""
    return activity.monthly_rating_trend(fact_movie_month(spark, root))


# -- reference SQL (DuckDB, over views named after the input tables) --------

_R = sql_rules

RATINGS_MONTHLY_SQL = f"""
SELECT CAST(movieId AS BIGINT) AS movieId, {_R.month_start('"timestamp"')} AS month_start,
       CAST(count(*) AS BIGINT) AS rating_count,
       {_R.round_rating(f"avg({_R.nan_null('rating')})")} AS avg_rating
FROM ratings GROUP BY 1, 2
"""

TAGS_MONTHLY_SQL = f"""
SELECT CAST(movieId AS BIGINT) AS movieId, {_R.month_start('"timestamp"')} AS month_start,
       CAST(count(*) AS BIGINT) AS tag_count
FROM tags GROUP BY 1, 2
"""

MONTHLY_ACTIVITY_SQL = f"""
WITH {_R.MONTHLY_ACTIVITY_CTE}
SELECT movieId, month_start, rating_count, avg_rating, tag_count FROM activity
"""

FACT_MOVIE_MONTH_SQL = f"""
WITH {_R.MONTHLY_ACTIVITY_CTE}
SELECT movie_key, month_key, rating_count, avg_rating, tag_count FROM fact
"""

DIM_DATE_SQL = f"""
WITH {_R.MONTHLY_ACTIVITY_CTE}
SELECT {_R.month_key('month_start')} AS month_key, month_start,
       CAST(year(month_start) AS BIGINT) AS year, CAST(month(month_start) AS BIGINT) AS month_number,
       strftime(month_start, '%B') AS month_name, 'Q' || CAST(quarter(month_start) AS VARCHAR) AS quarter,
       strftime(month_start, '%Y-%m') AS year_month,
       CAST(year(month_start) - year(month_start) % 10 AS BIGINT) AS decade
FROM (SELECT DISTINCT month_start FROM activity)
"""

DIM_MOVIE_BASE_SQL = f"""
WITH {_R.DIM_MOVIE_BASE_CTE}
SELECT * FROM dim_movie
"""

DISTINCT_MOVIES_SQL = """
SELECT DISTINCT CAST(movieId AS BIGINT) AS movieId, title, genres FROM movies
"""

MONTHLY_STAGING_SQL = f"""
WITH {_R.MONTHLY_ACTIVITY_CTE}, {_R.DIM_MOVIE_BASE_CTE}
SELECT a.movieId AS movie_key, a.month_start, a.rating_count, a.avg_rating, a.tag_count,
       d.title, d.genres, d.primary_genre, d.release_year, d.imdbId, d.tmdbId
FROM activity a LEFT JOIN dim_movie d ON a.movieId = d.movie_key
"""

MOVIE_ACTIVITY_STATS_SQL = f"""
WITH {_R.MONTHLY_ACTIVITY_CTE}, {_R.STATS_CTE}
SELECT * FROM stats
"""

WAREHOUSE_ROW_COUNTS_SQL = f"""
WITH {_R.MONTHLY_ACTIVITY_CTE}, {_R.DIM_MOVIE_BASE_CTE}
SELECT (SELECT CAST(count(*) AS BIGINT) FROM dim_movie) AS movie_rows,
       (SELECT CAST(count(DISTINCT month_start) AS BIGINT) FROM activity) AS date_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM fact) AS fact_rows
"""

GRAIN_CHECK_SQL = f"""
WITH {_R.MONTHLY_ACTIVITY_CTE}, {_R.DIM_MOVIE_BASE_CTE}
SELECT CAST((SELECT count(*) FROM fact) - (SELECT count(*) FROM (SELECT DISTINCT movie_key, month_key FROM fact)) AS BIGINT)
         AS duplicate_grain_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM fact WHERE movie_key IS NULL) AS null_movie_keys,
       (SELECT CAST(count(*) AS BIGINT) FROM fact WHERE month_key IS NULL) AS null_month_keys,
       (SELECT CAST(count(*) AS BIGINT) FROM dim_movie) AS movie_rows,
       (SELECT CAST(count(DISTINCT month_start) AS BIGINT) FROM activity) AS date_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM fact) AS fact_rows
"""

ORPHAN_FACTS_SQL = f"""
WITH {_R.MONTHLY_ACTIVITY_CTE}, {_R.DIM_MOVIE_BASE_CTE},
flags AS (
  SELECT f.*,
         f.movie_key IS NULL OR f.movie_key NOT IN (SELECT movie_key FROM dim_movie WHERE movie_key IS NOT NULL)
           AS orphan_movie,
         f.month_key IS NULL OR f.month_key NOT IN (SELECT {_R.month_key('month_start')} FROM activity)
           AS orphan_month
  FROM fact f
)
SELECT * FROM flags WHERE orphan_movie OR orphan_month
"""

VALIDATE_MODEL_SQL = f"""
WITH {_R.MONTHLY_ACTIVITY_CTE}, {_R.DIM_MOVIE_BASE_CTE},
months AS (SELECT DISTINCT {_R.month_key('month_start')} AS month_key FROM activity)
SELECT
  CAST((SELECT count(*) FROM fact) - (SELECT count(*) FROM (SELECT DISTINCT movie_key, month_key FROM fact)) AS BIGINT)
    AS duplicate_grain_rows,
  CAST(count_if(movie_key IS NULL) AS BIGINT) AS null_movie_keys,
  CAST(count_if(month_key IS NULL) AS BIGINT) AS null_month_keys,
  CAST(count_if(movie_key IS NULL OR movie_key NOT IN (SELECT movie_key FROM dim_movie WHERE movie_key IS NOT NULL)) AS BIGINT)
    AS orphan_movie_keys,
  CAST(count_if(month_key IS NULL OR month_key NOT IN (SELECT month_key FROM months)) AS BIGINT) AS orphan_month_keys,
  CAST(count_if(rating_count < 0) AS BIGINT) AS negative_rating_counts,
  CAST(count_if(tag_count < 0) AS BIGINT) AS negative_tag_counts,
  CAST(count_if(avg_rating < 0.5) AS BIGINT) AS ratings_below_min,
  CAST(count_if(avg_rating > 5.0) AS BIGINT) AS ratings_above_max,
  (SELECT CAST(count_if(title IS NULL OR title = '') AS BIGINT) FROM dim_movie) AS missing_titles,
  (SELECT CAST(count_if(primary_genre IS NULL OR primary_genre = '') AS BIGINT) FROM dim_movie)
    AS missing_primary_genres,
  (SELECT CAST(count(*) AS BIGINT) FROM dim_movie) AS movie_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM months) AS date_rows,
  CAST(count(*) AS BIGINT) AS fact_rows
FROM fact
"""

MONTHLY_RATING_TREND_SQL = f"""
WITH {_R.MONTHLY_ACTIVITY_CTE},
rated AS (
  SELECT *, CAST(floor(month_key / 100) * 12 + month_key % 100 AS BIGINT) AS months
  FROM fact WHERE rating_count > 0 AND movie_key IS NOT NULL AND month_key IS NOT NULL
)
SELECT movie_key, month_key,
       lag(month_key) OVER w AS prev_month_key,
       months - lag(months) OVER w AS months_gap,
       rating_count,
       rating_count - lag(rating_count) OVER w AS rating_count_change,
       avg_rating,
       avg_rating - lag(avg_rating) OVER w AS avg_rating_change
FROM rated
WINDOW w AS (PARTITION BY movie_key ORDER BY month_key)
"""
