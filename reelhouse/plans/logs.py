"""Jobs that take the activity and lookup logs another way than the main build.

Each writes its tables into a fresh folder under the session's shared
directory and returns its main table read back from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators import activity, audience_tags, history, link_recovery, quarantine, titles
from reelhouse.operators.monthly_sums import event_sums
from reelhouse.plans import sql_rules
from reelhouse.plans.jobs import WarehouseBuild
from reelhouse.session import fresh_dir
from reelhouse.sources import warehouse as store
from reelhouse.sources.tables import Inputs


def quarantine_activity(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The fact of all events that pass the checks; the others are written aside with their reasons.

    Writes ``fact_movie_month``, ``rejected_ratings``, ``rejected_tags`` and
    ``report`` (accepted and rejected rows per log and reason) under ``out``.
    """
    out = out or fresh_dir(spark, "quarantine")
    i = Inputs(spark, root)
    fact = activity.fact_movie_month(i.ratings.where(~quarantine.out_of_range()), i.tags)
    unknown = store.stored(quarantine.unknown_movies([i.ratings, i.tags], i.movies), "unknown-movies")
    # Unknown movies go after the aggregation, when few rows are left.
    store.write_parquet(fact.join(unknown.withColumnRenamed("movieId", "movie_key"), "movie_key", "left_anti"), f"{out}/fact_movie_month")
    checked = {name: quarantine.with_reasons(log, unknown) for name, log in (("ratings", i.ratings), ("tags", i.tags))}
    for name, events in checked.items():
        store.write_parquet(events.where("size(reasons) > 0"), f"{out}/rejected_{name}")
    counts = [quarantine.reason_counts(events, name) for name, events in checked.items()]
    store.write_parquet(counts[0].unionByName(counts[1]), f"{out}/report")
    return spark.read.parquet(f"{out}/fact_movie_month")


def merge_duplicate_titles(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The monthly fact per title, where entries with a shared external id are one title.

    Writes ``title_keys`` (every movie's title) and ``fact_title_month`` under ``out``.
    """
    out = out or fresh_dir(spark, "titles")
    i = Inputs(spark, root)
    store.write_parquet(titles.title_keys(i.links, i.ratings, i.tags), f"{out}/title_keys")
    keys = spark.read.parquet(f"{out}/title_keys")
    store.write_parquet(titles.fact_title_month(event_sums(i.ratings, i.tags), keys), f"{out}/fact_title_month")
    return spark.read.parquet(f"{out}/fact_title_month")


def tag_facts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Uses of each tag per movie and month, beside the published fact of a warehouse built from logs and catalogue alone.

    Writes the warehouse, and with it ``publish/fact_tag_month`` and ``publish/dim_tag``
    (each tag with all its spellings), under ``out``.
    """
    build = WarehouseBuild(spark, out or fresh_dir(spark, "tags"), resume=False)
    i = Inputs(spark, root)
    movies = build.run(i, with_imdb=False, with_tmdb=False)["publish"].tables["dim_movie"]
    tags = i.tags.join(movies.select(F.col("movie_key").alias("movieId")), "movieId", "left_semi")
    spelled = store.stored(audience_tags.spellings(tags), "spellings")
    build.write("publish", "dim_tag", audience_tags.dim_tag(spelled))
    return build.write("publish", "fact_tag_month", audience_tags.fact_tag_month(tags, spelled))


def recover_links(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Movies that no link leads to a title-database entry, with the entry found by name and year.

    Writes the result and ``links``, the found entries in the form of that table, under ``out``.
    """
    out = out or fresh_dir(spark, "recovered-links")
    i = Inputs(spark, root)
    basics = i.table("title_basics", ["tconst", "titleType", "primaryTitle", "originalTitle", "startYear"])
    store.write_parquet(link_recovery.recovered_links(i.movies, i.links, basics), f"{out}/recovered")
    recovered = spark.read.parquet(f"{out}/recovered")
    store.write_parquet(link_recovery.as_links(recovered), f"{out}/links")
    return recovered


def detail_history(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every id's popularity and votes over time, from all stored documents and lookups; written to ``out``."""
    out = out or fresh_dir(spark, "detail-history")
    i = Inputs(spark, root)
    store.write_parquet(history.detail_history(history.detail_versions(i.detail_cache, i.detail_fetches)), out)
    return spark.read.parquet(out)


# -- reference SQL (DuckDB, over views named after the input tables) --------

_R = sql_rules
_KEY = _R.month_key(_R.month_start('"timestamp"'))

QUARANTINE_ACTIVITY_SQL = f"""
WITH good AS (
  SELECT movieId, {_KEY} AS month_key, {_R.nan_null('rating')} AS rating, 1 AS r FROM ratings
  WHERE rating IS NULL OR isnan(rating) OR rating BETWEEN 0.5 AND 5.0
  UNION ALL SELECT movieId, {_KEY}, NULL, 0 FROM tags
)
SELECT CAST(movieId AS BIGINT) AS movie_key, month_key, CAST(sum(r) AS BIGINT) AS rating_count,
       {_R.round_rating('avg(rating)')} AS avg_rating, CAST(sum(1 - r) AS BIGINT) AS tag_count
FROM good WHERE movieId IN (SELECT movieId FROM movies) GROUP BY movieId, month_key
"""

MERGE_DUPLICATE_TITLES_SQL = f"""
WITH RECURSIVE ids AS (
  SELECT DISTINCT movieId, 'i' || {_R.safe_int('imdbId')} AS id FROM links WHERE {_R.safe_int('imdbId')} IS NOT NULL
  UNION SELECT DISTINCT movieId, 't' || {_R.safe_int('tmdbId')} FROM links WHERE {_R.safe_int('tmdbId')} IS NOT NULL
),
same AS (SELECT DISTINCT a.movieId AS a, b.movieId AS b FROM ids a JOIN ids b ON a.id = b.id AND a.movieId <> b.movieId),
reach(a, b) AS (SELECT a, b FROM same UNION SELECT r.a, s.b FROM reach r JOIN same s ON r.b = s.a),
titles AS (SELECT a AS movieId, least(a, min(b)) AS title_key FROM reach GROUP BY a),
events AS (
  SELECT movieId, {_KEY} AS month_key, {_R.nan_null('rating')} AS rating, 1 AS r FROM ratings
  UNION ALL SELECT movieId, {_KEY}, NULL, 0 FROM tags
)
SELECT CAST(coalesce(t.title_key, e.movieId) AS BIGINT) AS title_key, month_key, CAST(sum(r) AS BIGINT) AS rating_count,
       {_R.round_rating('avg(rating)')} AS avg_rating, CAST(sum(1 - r) AS BIGINT) AS tag_count
FROM events e LEFT JOIN titles t ON e.movieId = t.movieId GROUP BY 1, 2
"""

_VALUES = f"""{_R.safe_double("json_extract_string(doc, '$.popularity')")} AS popularity,
  {_R.safe_double("json_extract_string(doc, '$.vote_average')")} AS vote_average,
  {_R.safe_int("json_extract_string(doc, '$.vote_count')")} AS vote_count"""

DETAIL_HISTORY_SQL = f"""
WITH docs AS (
  SELECT CAST(replace(file_name, '.json', '') AS BIGINT) AS tmdb_id, modified_at AS seen_at, payload AS doc,
         CASE WHEN json_exists(payload, '$.fetch_status') THEN json_extract_string(payload, '$.fetch_status') ELSE 'ok' END
           AS fetch_status
  FROM detail_cache WHERE regexp_matches(file_name, '^[0-9]+\\.json$') AND {_R.is_object('payload')}
  UNION ALL
  SELECT tmdb_id, fetched_at, CASE http_status WHEN 200 THEN body ELSE '{{}}' END, CASE http_status WHEN 200 THEN 'ok' ELSE 'not_found' END
  FROM detail_fetches WHERE http_status = 404 OR http_status = 200 AND {_R.is_object('body')}
),
flat AS (SELECT tmdb_id, seen_at, fetch_status, {_VALUES} FROM docs),
one AS (
  SELECT * FROM flat QUALIFY row_number() OVER (PARTITION BY tmdb_id, seen_at ORDER BY vote_count DESC NULLS LAST,
    popularity DESC NULLS LAST, vote_average DESC NULLS LAST, fetch_status DESC NULLS LAST) = 1
),
steps AS (
  SELECT *, row(fetch_status, popularity, vote_average, vote_count) AS v,
         lag(row(fetch_status, popularity, vote_average, vote_count)) OVER (PARTITION BY tmdb_id ORDER BY seen_at) AS before,
         row_number() OVER (PARTITION BY tmdb_id ORDER BY seen_at) AS n
  FROM one
)
SELECT tmdb_id, seen_at AS valid_from, lead(seen_at) OVER (PARTITION BY tmdb_id ORDER BY seen_at) AS valid_to,
       fetch_status, popularity, vote_average, vote_count
FROM (SELECT * FROM steps WHERE n = 1 OR v IS DISTINCT FROM before)
"""


def _folded(text: str) -> str:
    return f"NULLIF(nfc_normalize(lower(trim(regexp_replace({text}, '{_R._WS}+', ' ', 'g')))), '')"


TAG_FACTS_SQL = f"""
WITH {_R.MONTHLY_ACTIVITY_CTE}, {_R.DIM_MOVIE_BASE_CTE}, {_R.STATS_CTE}, {_R.KEPT_BASE_CTE}
SELECT movieId AS movie_key, {_KEY} AS month_key, {_folded('tag')} AS tag, count(*) AS tag_count, count(DISTINCT userId) AS users
FROM tags WHERE movieId IN (SELECT movie_key FROM kept_base) GROUP BY 1, 2, 3
"""

RECOVER_LINKS_SQL = f"""
WITH linked AS (
  SELECT movieId, tconst FROM title_basics
  JOIN (SELECT movieId, printf('tt%07d', {_R.safe_int('imdbId')}) AS tconst FROM links WHERE {_R.safe_int('imdbId')} IS NOT NULL) USING (tconst)
),
wanted AS (
  SELECT movieId, {_R.title_year('title')} AS year,
         regexp_replace({_folded("regexp_replace(title, '[(][0-9]{4}[)]$', '')")}, '^(.*), (the|a|an)$', '\\2 \\1') AS name
  FROM movies WHERE movieId NOT IN (SELECT movieId FROM linked)
),
found AS (
  SELECT DISTINCT movieId, tconst FROM wanted w JOIN title_basics t
  ON t.titleType = 'movie' AND t.startYear = CAST(w.year AS VARCHAR)
     AND w.name IN ({_folded('t.primaryTitle')}, {_folded('t.originalTitle')})
  WHERE tconst NOT IN (SELECT tconst FROM linked)
)
SELECT movieId AS movie_key, count(tconst) AS candidates, CASE WHEN count(tconst) = 1 THEN min(tconst) END AS imdb_tconst
FROM (SELECT DISTINCT movieId FROM wanted) LEFT JOIN found USING (movieId) GROUP BY 1
"""
