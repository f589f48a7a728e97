"""Detail-document views over a folder of input tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelhouse.operators import details, quality
from reelhouse.plans import base, sql_rules
from reelhouse.sources import warehouse as store
from reelhouse.sources.tables import Inputs


def _current(spark: SparkSession, root: str) -> DataFrame:
    return details.current_cache(Inputs(spark, root).detail_cache)


def clean_tmdb_ids(spark: SparkSession, root: str) -> DataFrame:
    """Base dimension rows whose detail id reads as an integer."""
    return details.clean_tmdb_ids(base.dim_movie_base(spark, root))


def distinct_tmdb_ids(spark: SparkSession, root: str) -> DataFrame:
    """Each detail id the base dimension needs, once."""
    return details.distinct_tmdb_ids(base.dim_movie_base(spark, root))


def detail_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Id and fetch status of each current cached document."""
    return details.detail_defaults(_current(spark, root)).select("cache_id", "tmdb_id", "fetch_status")


def flatten_details(spark: SparkSession, root: str) -> DataFrame:
    """Thirteen typed columns of each current cached document."""
    return details.flatten_details(_current(spark, root))


def details_to_fetch(spark: SparkSession, root: str) -> DataFrame:
    """Needed detail ids split into cache hits and misses."""
    return details.details_to_fetch(
        distinct_tmdb_ids(spark, root), details.detail_defaults(_current(spark, root))
    )


def logged_answers(spark: SparkSession, root: str) -> DataFrame:
    """Latest usable answer per id recorded in the lookup log."""
    return details.answers_from_log(Inputs(spark, root).detail_fetches)


def _look_up(ids: DataFrame, fetch: Callable[[int], tuple], out: str, **pace) -> DataFrame:
    """Answers for ``ids``, each looked up once.

    Every response is stored in ``out/responses`` before it is used, and the
    ids left without an answer are listed in ``out/unresolved_ids``.
    """
    spark = ids.sparkSession
    store.write_parquet(details.fetch_details(ids, fetch, **pace), f"{out}/responses")
    responses = spark.read.parquet(f"{out}/responses")
    answered, unresolved = details.lookup_misses(responses, details.answers_from_log(responses))
    store.write_parquet(unresolved, f"{out}/unresolved_ids")
    return answered


def lookup_details(spark: SparkSession, root: str, fetch: Callable[[int], tuple], out: str, **pace) -> DataFrame:
    """Answers of the service for needed ids without a stored document.

    ``fetch`` and ``pace`` (partitions, pause_seconds) are those of
    ``fetch_details``. Responses and unresolved ids are written under ``out``.
    An id whose response is torn stays unresolved.
    """
    return _look_up(details_to_fetch(spark, root).where("is_miss"), fetch, out, **pace)


#: Retries that outlast a service's busy minutes: the last wait is about four of them.
RETRIES = 8


def retry_lookups(spark: SparkSession, root: str, fetch: Callable[[int], tuple | None], out: str, retries: int = RETRIES, **pace) -> DataFrame:
    """Look needed ids without a stored document up, and those that fail again, in one run.

    Waits, the overall rate and the end of the run in an outage are those of
    ``fetch_details``. Writes under ``out`` every response (a folder per run),
    the detail ``cache`` with the new answers, ``unresolved_ids``, and the
    returned summary: calls, status and time of the answer per id. Another run
    with the same ``out`` calls only ids that still have no answer.
    """
    ids = store.stored(details_to_fetch(spark, root).where("is_miss").select("tmdb_id"), "missed-ids")
    earlier = store.complete_folders(spark, f"{out}/responses")
    pending = ids
    if earlier:
        pending = ids.join(details.answers_from_log(spark.read.parquet(*earlier)).select("tmdb_id"), "tmdb_id", "left_anti")
    run = f"{out}/responses/run-{len(earlier)}"
    store.write_parquet(details.fetch_details(pending, fetch, retries=retries, **pace), run)
    responses = spark.read.parquet(*earlier, run)
    answers = details.answers_from_log(responses)
    cache = f"{out}/cache-{len(earlier)}"
    store.write_parquet(details.upsert_detail_cache(details.detail_defaults(_current(spark, root)), answers), cache)
    store.write_parquet(details.lookup_summary(ids, responses), f"{out}/summary-{len(earlier)}")
    summary = spark.read.parquet(f"{out}/summary-{len(earlier)}")
    store.write_parquet(summary.where("fetch_status is null").select("tmdb_id"), f"{out}/unresolved_ids")
    return summary


def merged_cache(spark: SparkSession, root: str) -> DataFrame:
    """Stored documents merged with logged answers: latest per id wins."""
    return details.upsert_detail_cache(details.detail_defaults(_current(spark, root)), logged_answers(spark, root))


def upsert_detail_cache(spark: SparkSession, root: str) -> DataFrame:
    """:func:`merged_cache` written as a new version of the cache table, and read back."""
    return store.stored(merged_cache(spark, root), "detail-cache")


def refresh_details(spark: SparkSession, root: str, fetch: Callable[[int], tuple], out: str, **pace) -> DataFrame:
    """Every wanted id looked up again; newer answers replace stored documents.

    Parameters are those of :func:`lookup_details`. The refreshed documents of
    the wanted ids are written to ``out/cache`` and read back; an id without an
    answer keeps its stored document.
    """
    wanted = store.stored(distinct_tmdb_ids(spark, root), "wanted-ids")
    answered = _look_up(wanted, fetch, out, **pace)
    cached = details.detail_defaults(_current(spark, root)).join(
        wanted.withColumnRenamed("tmdb_id", "cache_id"), "cache_id", "left_semi"
    )
    store.write_parquet(details.upsert_detail_cache(cached, answered), f"{out}/cache")
    return spark.read.parquet(f"{out}/cache")


def enrich_tmdb(spark: SparkSession, root: str) -> DataFrame:
    """Base dimension rows with their document's detail columns."""
    docs = details.flatten_cache(merged_cache(spark, root))
    return details.enrich_tmdb(base.dim_movie_base(spark, root), docs)


def tmdb_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How much of the base dimension the detail documents matched."""
    return quality.tmdb_coverage(enrich_tmdb(spark, root))


def unresolved_detail_ids(spark: SparkSession, root: str) -> DataFrame:
    """Needed detail ids with neither a usable stored document nor an answer.

    These are the ids a later run must look up again; the detail columns of
    their movies stay null until then.
    """
    resolved = merged_cache(spark, root).select("tmdb_id")
    return distinct_tmdb_ids(spark, root).join(resolved, "tmdb_id", "left_anti")


def retry_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Ids whose lookups failed and that no later answer resolved."""
    return details.retry_candidates(Inputs(spark, root).detail_fetches)


def first_list_names(spark: SparkSession, root: str) -> DataFrame:
    """Stripped first production company of each current cached document."""
    return details.first_company(_current(spark, root))


# -- reference SQL (DuckDB, over views named after the input tables) --------

_R = sql_rules

CLEAN_TMDB_IDS_SQL = f"""
WITH {_R.DIM_MOVIE_BASE_CTE}
SELECT * FROM dim_movie WHERE tmdbId IS NOT NULL
"""

DISTINCT_TMDB_IDS_SQL = f"""
WITH {_R.DIM_MOVIE_BASE_CTE}
SELECT DISTINCT tmdbId AS tmdb_id FROM dim_movie WHERE tmdbId IS NOT NULL
"""

DETAIL_DEFAULTS_SQL = f"""
WITH {_R.CACHE_CTE}
SELECT cache_id, tmdb_id, fetch_status FROM defaults
"""

FLATTEN_DETAILS_SQL = f"""
WITH {_R.CACHE_CTE}
SELECT {_R.flatten('payload', 'cache_id', 'cache_id')} FROM docs
"""

DETAILS_TO_FETCH_SQL = f"""
WITH {_R.DIM_MOVIE_BASE_CTE}, {_R.CACHE_CTE},
needed AS (SELECT DISTINCT tmdbId AS tmdb_id FROM dim_movie WHERE tmdbId IS NOT NULL)
SELECT tmdb_id, tmdb_id NOT IN (SELECT cache_id FROM defaults) AS is_miss FROM needed
"""

UPSERT_DETAIL_CACHE_SQL = f"""
WITH {_R.CACHE_CTE}
SELECT * FROM upserted
"""

_ENRICHED_TMDB_CTE = f"""
{_R.DIM_MOVIE_BASE_CTE}, {_R.CACHE_CTE},
flat AS (SELECT {_R.flatten('document', 'tmdb_id AS detail_key', 'tmdb_id')} FROM upserted WHERE {_R.is_object('document')}),
enriched_tmdb AS (
  SELECT d.movie_key, d.movie_id, d.title, d.genres, d.primary_genre,
         coalesce(d.release_year, year(TRY_CAST(TRY_STRPTIME(f.tmdb_release_date, '%Y-%m-%d') AS DATE))) AS release_year,
         d.imdbId, d.tmdbId, f.* EXCLUDE (detail_key)
  FROM dim_movie d LEFT JOIN flat f ON d.tmdbId = f.detail_key
)"""

ENRICH_TMDB_SQL = f"""
WITH {_ENRICHED_TMDB_CTE}
SELECT * FROM enriched_tmdb
"""

TMDB_COVERAGE_SQL = f"""
WITH {_ENRICHED_TMDB_CTE}
SELECT CAST(count(*) AS BIGINT) AS movie_rows,
       CAST(count_if(tmdb_fetch_status = 'ok') AS BIGINT) AS details_matched,
       count_if(tmdb_fetch_status = 'ok') / NULLIF(count(*), 0)::DOUBLE AS details_share,
       CAST(count(tmdb_original_language) AS BIGINT) AS with_language,
       count(tmdb_original_language) / NULLIF(count(*), 0)::DOUBLE AS language_share,
       CAST(count(tmdb_primary_company) AS BIGINT) AS with_company,
       count(tmdb_primary_company) / NULLIF(count(*), 0)::DOUBLE AS company_share,
       CAST(count_if(tmdb_fetch_status = 'not_found') AS BIGINT) AS not_found,
       count_if(tmdb_fetch_status = 'not_found') / NULLIF(count(*), 0)::DOUBLE AS not_found_share
FROM enriched_tmdb
"""

UNRESOLVED_DETAIL_IDS_SQL = f"""
WITH {_R.DIM_MOVIE_BASE_CTE}, {_R.CACHE_CTE}
SELECT DISTINCT tmdbId AS tmdb_id FROM dim_movie
WHERE tmdbId IS NOT NULL AND tmdbId NOT IN (SELECT tmdb_id FROM upserted)
"""

RETRY_CANDIDATES_SQL = f"""
WITH marked AS (
  SELECT tmdb_id, fetched_at, coalesce(http_status, -1) AS status,
         coalesce((http_status = 200 AND {_R.is_object('body')}) OR http_status = 404, false) AS usable
  FROM detail_fetches WHERE tmdb_id IS NOT NULL
),
per_id AS (
  SELECT tmdb_id, count_if(NOT usable) AS failed_attempts,
         max(CASE WHEN NOT usable THEN fetched_at END) AS last_failure_at,
         max(CASE WHEN usable THEN fetched_at END) AS last_answer_at
  FROM marked GROUP BY tmdb_id
)
SELECT p.tmdb_id, CAST(p.failed_attempts AS BIGINT) AS failed_attempts, p.last_failure_at,
       (SELECT NULLIF(max(m.status), -1) FROM marked m
        WHERE m.tmdb_id = p.tmdb_id AND NOT m.usable AND m.fetched_at = p.last_failure_at) AS last_failure_status
FROM per_id p
WHERE p.last_failure_at IS NOT NULL AND (p.last_answer_at IS NULL OR p.last_answer_at < p.last_failure_at)
"""
