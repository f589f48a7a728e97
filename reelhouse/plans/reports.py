"""Analytics views over a freshly published warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.operators import activity, audience_overlap, catalog, details, pruning, publish, reception, reports
from reelhouse.plans import details as detail_views
from reelhouse.plans import sql_rules
from reelhouse.sources.tables import Inputs
from reelhouse.sources.warehouse import stored


def _published(
    spark: SparkSession, root: str, with_imdb: bool = True, with_tmdb: bool = True
) -> tuple[DataFrame, DataFrame]:
    """The movie dimension and fact as a build publishes them, without its other tables and reports.

    The fact is stored once, since pruning needs its statistics before its rows.
    """
    i = Inputs(spark, root)
    fact = stored(activity.fact_movie_month(i.ratings, i.tags), "fact")
    movies = catalog.dim_movie_base(i.movies, i.links)
    if with_imdb:
        movies = catalog.enrich_imdb(movies, i.title_basics, i.title_ratings, i.title_crew, i.name_basics)
    active = pruning.filter_active_movies(pruning.movies_with_activity(movies, activity.movie_activity_stats(fact)))
    kept = stored(pruning.finalize_dim_movie(active), "movies")
    pruned = pruning.prune_fact(fact, kept)
    if with_tmdb:
        kept = details.enrich_tmdb(kept, details.flatten_cache(detail_views.merged_cache(spark, root)))
    return publish.final_dim_movie(kept), publish.final_fact(pruned)


def popularity_by_genre_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly popularity per primary genre over the minimal warehouse."""
    dim, fact = _published(spark, root, with_imdb=False, with_tmdb=False)
    return reports.popularity_by_genre_month(dim, fact, unique=True)


def engagement_by_director(spark: SparkSession, root: str) -> DataFrame:
    """Engagement per director over the title-database enriched warehouse."""
    dim, fact = _published(spark, root, with_tmdb=False)
    return reports.engagement_by_director(dim, fact)


def director_months(spark: SparkSession, root: str) -> DataFrame:
    """Engagement per director and month over the title-database enriched warehouse."""
    dim, fact = _published(spark, root, with_tmdb=False)
    return reports.director_months(dim, fact)


def reception_by_language(spark: SparkSession, root: str) -> DataFrame:
    """Reception per original language over the fully enriched warehouse."""
    dim, fact = _published(spark, root)
    return reports.reception_by_language(dim, fact)


def activity_by_release_year(spark: SparkSession, root: str) -> DataFrame:
    """Activity per release year over the minimal warehouse."""
    dim, fact = _published(spark, root, with_imdb=False, with_tmdb=False)
    return reports.activity_by_release_year(dim, fact)


def top_movies_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Each month's ten most rated movies of the minimal warehouse."""
    dim, fact = _published(spark, root, with_imdb=False, with_tmdb=False)
    return reports.top_movies_by_month(dim, fact)


def audience_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many of the users who began in a month are active in each later one."""
    i = Inputs(spark, root)
    return reports.audience_retention(i.ratings, i.tags)


def fair_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Every rated movie's mean rating, plain and freed from who happened to rate it."""
    return reception.fair_ratings(Inputs(spark, root).ratings)


def similar_titles(spark: SparkSession, root: str) -> DataFrame:
    """The ten titles whose audience overlaps most with each movie's own, over the minimal warehouse."""
    dim, _ = _published(spark, root, with_imdb=False, with_tmdb=False)
    return audience_overlap.similar_titles(dim, Inputs(spark, root).ratings)


# -- reference SQL (DuckDB, over views named after the input tables) --------

_R = sql_rules
_ALL = f"{_R.MONTHLY_ACTIVITY_CTE}, {_R.DIM_MOVIE_BASE_CTE}, {_R.STATS_CTE}"
_MIN_DIM = _R.final_movie_select("kept_base", _R.BASE_FINAL_COLUMNS, _R.STRING_COLUMNS)
_IMDB_DIM = _R.final_movie_select("kept", _R.IMDB_FINAL_COLUMNS, _R.STRING_COLUMNS)
_FULL_DIM = _R.final_movie_select("kept_tmdb", _R.IMDB_FINAL_COLUMNS + _R.DETAIL_FINAL_COLUMNS, _R.STRING_COLUMNS)

POPULARITY_BY_GENRE_MONTH_SQL = f"""
WITH {_ALL}, {_R.KEPT_BASE_CTE}, final_dim AS ({_MIN_DIM})
SELECT d.primary_genre, f.month_key, CAST(count(DISTINCT f.movie_key) AS BIGINT) AS movies,
       CAST(coalesce(sum(f.rating_count), 0) AS BIGINT) AS ratings,
       CAST(coalesce(sum(f.tag_count), 0) AS BIGINT) AS tags,
       CAST(sum({_R.scaled('f.avg_rating')}) AS DOUBLE) / NULLIF(count(f.avg_rating), 0) / 10000.0 AS mean_monthly_rating
FROM pruned_base_fact f JOIN final_dim d ON f.movie_key = d.movie_key
GROUP BY d.primary_genre, f.month_key
"""

ACTIVITY_BY_RELEASE_YEAR_SQL = f"""
WITH {_ALL}, {_R.KEPT_BASE_CTE}, final_dim AS ({_MIN_DIM}),
totals AS (SELECT movie_key, sum(rating_count) AS r, sum(tag_count) AS t FROM pruned_base_fact GROUP BY movie_key),
per_year AS (
  SELECT d.release_year, CAST(count(*) AS BIGINT) AS movies, CAST(coalesce(sum(t.r), 0) AS BIGINT) AS ratings,
         CAST(coalesce(sum(t.t), 0) AS BIGINT) AS tags
  FROM final_dim d LEFT JOIN totals t ON d.movie_key = t.movie_key GROUP BY d.release_year
),
months AS (
  SELECT d.release_year, CAST(count(DISTINCT f.month_key) AS BIGINT) AS active_months
  FROM pruned_base_fact f JOIN final_dim d ON f.movie_key = d.movie_key GROUP BY d.release_year
)
SELECT p.release_year, p.movies, p.ratings, p.tags, CAST(coalesce(m.active_months, 0) AS BIGINT) AS active_months
FROM per_year p LEFT JOIN months m ON p.release_year IS NOT DISTINCT FROM m.release_year
"""

ENGAGEMENT_BY_DIRECTOR_SQL = f"""
WITH {_ALL}, {_R.IMDB_CTE}, {_R.KEPT_ENRICHED_CTE}, final_dim AS ({_IMDB_DIM}),
totals AS (SELECT movie_key, sum(rating_count) AS r, sum(tag_count) AS t FROM pruned_fact GROUP BY movie_key)
SELECT d.director_name, CAST(count(*) AS BIGINT) AS movies, CAST(coalesce(sum(t.r), 0) AS BIGINT) AS ratings,
       CAST(coalesce(sum(t.t), 0) AS BIGINT) AS tags, avg(d.imdb_avg_rating) AS mean_imdb_rating
FROM final_dim d LEFT JOIN totals t ON d.movie_key = t.movie_key
GROUP BY d.director_name
"""

RECEPTION_BY_LANGUAGE_SQL = f"""
WITH {_ALL}, {_R.IMDB_CTE}, {_R.KEPT_ENRICHED_CTE}, {_R.CACHE_CTE}, {_R.FLAT_CTE}, {_R.FULL_TMDB_CTE},
final_dim AS ({_FULL_DIM}),
totals AS (SELECT movie_key, sum(rating_count) AS r FROM pruned_fact GROUP BY movie_key)
SELECT d.tmdb_original_language, CAST(count(*) AS BIGINT) AS movies, CAST(coalesce(sum(t.r), 0) AS BIGINT) AS ratings,
       avg(d.tmdb_vote_average) AS mean_vote_average, avg(d.imdb_avg_rating) AS mean_imdb_rating
FROM final_dim d LEFT JOIN totals t ON d.movie_key = t.movie_key
GROUP BY d.tmdb_original_language
"""

DIRECTOR_MONTHS_SQL = f"""
WITH {_ALL}, {_R.IMDB_CTE}, {_R.KEPT_ENRICHED_CTE}, final_dim AS ({_IMDB_DIM})
SELECT d.director_name, f.month_key, CAST(sum(f.rating_count) AS BIGINT) AS ratings, CAST(sum(f.tag_count) AS BIGINT) AS tags
FROM pruned_fact f JOIN final_dim d ON f.movie_key = d.movie_key GROUP BY d.director_name, f.month_key
"""

TOP_MOVIES_BY_MONTH_SQL = f"""
WITH {_ALL}, {_R.KEPT_BASE_CTE}, final_dim AS ({_MIN_DIM}),
placed AS (
  SELECT *, rank() OVER (PARTITION BY month_key ORDER BY rating_count DESC) AS place,
         month_key // 100 * 12 + month_key % 100 AS n
  FROM pruned_base_fact WHERE rating_count > 0
)
SELECT p.month_key, p.place, p.movie_key, d.title, p.rating_count, p.avg_rating, b.place AS previous_place
FROM placed p JOIN final_dim d ON p.movie_key = d.movie_key
LEFT JOIN placed b ON b.movie_key = p.movie_key AND b.n = p.n - 1
WHERE p.place <= 10
"""

AUDIENCE_RETENTION_SQL = f"""
WITH active AS (
  SELECT DISTINCT userId, {_R.month_start('"timestamp"')} AS month
  FROM (SELECT userId, "timestamp" FROM ratings UNION ALL SELECT userId, "timestamp" FROM tags)
),
began AS (SELECT userId, min(month) AS first FROM active GROUP BY userId),
sizes AS (SELECT first, count(*) AS users FROM began GROUP BY first)
SELECT {_R.month_key('b.first')} AS cohort_month, CAST(datediff('month', b.first, a.month) AS BIGINT) AS months_since,
       CAST(any_value(s.users) AS BIGINT) AS cohort_users, CAST(count(*) AS BIGINT) AS active_users
FROM active a JOIN began b ON a.userId = b.userId JOIN sizes s ON s.first = b.first GROUP BY 1, 2
"""

SIMILAR_TITLES_SQL = f"""
WITH {_ALL}, {_R.KEPT_BASE_CTE}, final_dim AS ({_MIN_DIM}),
audience AS (SELECT DISTINCT movieId, userId FROM ratings WHERE movieId IN (SELECT movie_key FROM final_dim)),
sizes AS (SELECT movieId, count(*) AS users FROM audience GROUP BY movieId),
shared AS (
  SELECT a.movieId AS movie_key, b.movieId AS similar_key, count(*) AS n
  FROM audience a JOIN audience b ON a.userId = b.userId AND a.movieId <> b.movieId GROUP BY 1, 2
),
placed AS (
  SELECT s.*, n / (x.users + y.users - n) AS similarity,
         rank() OVER (PARTITION BY movie_key ORDER BY n / (x.users + y.users - n) DESC) AS place
  FROM shared s JOIN sizes x ON x.movieId = movie_key JOIN sizes y ON y.movieId = similar_key
)
SELECT movie_key, similar_key, place, CAST(n AS BIGINT) AS shared_users, similarity FROM placed WHERE place <= 10
"""
