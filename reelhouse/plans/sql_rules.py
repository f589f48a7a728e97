"""The warehouse's column rules written as DuckDB SQL expressions.

The reference SQL of the views (the ``*_SQL`` constants next to them) is
assembled from these, so each rule is spelled out once. The SQL runs over
views named after the input tables and states independently what a view
returns; the tests compare the Spark result with it.
"""

from __future__ import annotations

# White space as Java's Unicode-aware \s sees it.
_WS = r"[\s\pZ\x0b\x85]"


def month_start(ts: str) -> str:
    return f"CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor({ts} / 86400) AS INTEGER)) AS DATE)"


def month_key(d: str) -> str:
    return f"CAST(year({d}) * 100 + month({d}) AS BIGINT)"


def nan_null(x: str) -> str:
    return f"(CASE WHEN isnan({x}) THEN NULL ELSE {x} END)"


def round_rating(x: str) -> str:
    return f"(round_even(({x}) * 10000, 0) / 10000)"


def scaled(x: str) -> str:
    return f"CAST(round_even(({x}) * 10000, 0) AS BIGINT)"


def safe_int(v: str) -> str:
    d = f"TRY_CAST(CAST({v} AS VARCHAR) AS DECIMAL(38,18))"
    return f"(CASE WHEN {d} = floor({d}) THEN TRY_CAST({d} AS BIGINT) END)"


def safe_double(v: str) -> str:
    d = f"TRY_CAST(CAST({v} AS VARCHAR) AS DOUBLE)"
    return f"(CASE WHEN isnan({d}) THEN NULL ELSE {d} END)"


def strip(s: str) -> str:
    return f"regexp_replace({s}, '^{_WS}+|{_WS}+$', '', 'g')"


def primary_genre(g: str) -> str:
    return (
        f"(CASE WHEN {g} IS NULL OR {g} = '(no genres listed)' THEN 'Unknown' "
        f"ELSE {strip(f'split_part({g}, chr(124), 1)')} END)"
    )


def title_year(t: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({t}, '\\(([0-9]{{4}})\\)\\n?$', 1), '') AS BIGINT)"


def null_sentinel(c: str) -> str:
    return f"NULLIF({c}, '\\N')"


def imdb_tconst(n: str) -> str:
    return f"(CASE WHEN {n} IS NOT NULL THEN 'tt' || lpad(CAST({n} AS VARCHAR), CAST(greatest(7, length(CAST({n} AS VARCHAR))) AS INTEGER), '0') END)"


def first_value(c: str) -> str:
    head = f"(CASE WHEN contains({c}, ',') THEN split_part({c}, ',', 1) ELSE split_part({c}, chr(124), 1) END)"
    return f"(CASE WHEN {c} IS NULL OR {c} = '\\N' OR {strip(c)} = '' THEN NULL ELSE {strip(head)} END)"


def calendar(d: str) -> str:
    return (
        f"{month_key(d)} AS month_key, CAST(year({d}) AS BIGINT) AS year, "
        f"CAST(month({d}) AS BIGINT) AS month_number, strftime({d}, '%B') AS month_name, "
        f"'Q' || CAST(quarter({d}) AS VARCHAR) AS quarter, strftime({d}, '%Y-%m') AS year_month, "
        f"CAST(year({d}) - year({d}) % 10 AS BIGINT) AS decade"
    )


# Common table expressions shared by several views.
MONTHLY_ACTIVITY_CTE = f"""
events AS (
  SELECT movieId, {month_start('"timestamp"')} AS month_start, {nan_null('rating')} AS rating,
         1 AS is_rating, 0 AS is_tag
  FROM ratings
  UNION ALL
  SELECT movieId, {month_start('"timestamp"')} AS month_start, CAST(NULL AS DOUBLE), 0, 1
  FROM tags
),
activity AS (
  SELECT CAST(movieId AS BIGINT) AS movieId, month_start,
         CAST(sum(is_rating) AS BIGINT) AS rating_count,
         {round_rating('avg(rating)')} AS avg_rating,
         CAST(sum(is_tag) AS BIGINT) AS tag_count
  FROM events GROUP BY movieId, month_start
),
fact AS (
  SELECT movieId AS movie_key, {month_key('month_start')} AS month_key, rating_count, avg_rating, tag_count
  FROM activity
)"""

DIM_MOVIE_BASE_CTE = f"""
dim_movie AS (
  SELECT DISTINCT CAST(m.movieId AS BIGINT) AS movie_key, CAST(m.movieId AS BIGINT) AS movie_id,
         m.title, m.genres, {primary_genre('m.genres')} AS primary_genre,
         {title_year('m.title')} AS release_year,
         {safe_int('l.imdbId')} AS imdbId, {safe_int('l.tmdbId')} AS tmdbId
  FROM movies m LEFT JOIN links l ON m.movieId = l.movieId
)"""

STATS_CTE = f"""
stats AS (
  SELECT movie_key,
         CAST(coalesce(sum(r), 0) AS BIGINT) AS total_ratings,
         CAST(coalesce(sum(t), 0) AS BIGINT) AS total_tags,
         CAST(count(month_key) AS BIGINT) AS active_months,
         CAST(sum(k) AS DOUBLE) / NULLIF(sum(n), 0) / 10000.0 AS avg_monthly_rating
  FROM (
    SELECT movie_key, month_key, sum(rating_count) AS r, sum(tag_count) AS t,
           sum({scaled('avg_rating')}) AS k, count(avg_rating) AS n
    FROM fact WHERE movie_key IS NOT NULL GROUP BY movie_key, month_key
  ) GROUP BY movie_key
)"""

IMDB_CTE = f"""
basics AS (
  SELECT {null_sentinel('tconst')} AS imdb_tconst, {null_sentinel('titleType')} AS title_type,
         {safe_int(null_sentinel('isAdult'))} AS is_adult,
         {safe_int(null_sentinel('startYear'))} AS imdb_start_year,
         {safe_int(null_sentinel('runtimeMinutes'))} AS runtime_minutes,
         {null_sentinel('genres')} AS imdb_genres
  FROM title_basics WHERE {null_sentinel('titleType')} = 'movie'
),
iratings AS (
  SELECT {null_sentinel('tconst')} AS imdb_tconst,
         {safe_double(null_sentinel('averageRating'))} AS imdb_avg_rating,
         {safe_int(null_sentinel('numVotes'))} AS imdb_num_votes
  FROM title_ratings
),
crew AS (
  SELECT {null_sentinel('tconst')} AS imdb_tconst, {first_value('directors')} AS director_ids FROM title_crew
),
names AS (
  SELECT {null_sentinel('nconst')} AS director_ids, {null_sentinel('primaryName')} AS director_name
  FROM name_basics WHERE {null_sentinel('nconst')} IS NOT NULL
),
enriched AS (
  SELECT d.movie_key, d.movie_id, d.title, d.genres, d.primary_genre,
         coalesce(d.release_year, b.imdb_start_year) AS release_year, d.imdbId, d.tmdbId,
         d.imdb_tconst, b.title_type, b.is_adult, b.imdb_start_year, b.runtime_minutes, b.imdb_genres,
         r.imdb_avg_rating, r.imdb_num_votes, c.director_ids, n.director_name,
         coalesce(d.genres, b.imdb_genres) AS effective_genres
  FROM (SELECT *, {imdb_tconst('imdbId')} AS imdb_tconst FROM dim_movie) d
  LEFT JOIN basics b ON d.imdb_tconst = b.imdb_tconst
  LEFT JOIN iratings r ON d.imdb_tconst = r.imdb_tconst
  LEFT JOIN crew c ON d.imdb_tconst = c.imdb_tconst
  LEFT JOIN names n ON c.director_ids = n.director_ids
)"""


def is_object(j: str) -> str:
    return f"(CASE WHEN json_valid({j}) THEN json_type({j}) = 'OBJECT' ELSE false END)"


def doc_str(doc: str, path: str) -> str:
    return f"json_extract_string({doc}, '{path}')"


def flatten(doc: str, key: str, default_id: str) -> str:
    """The thirteen detail columns of a JSON document column."""
    return f"""
    {key},
    CASE WHEN json_exists({doc}, '$.tmdb_id') THEN {safe_int(doc_str(doc, '$.tmdb_id'))} ELSE {default_id} END AS tmdb_id,
    CASE WHEN json_exists({doc}, '$.fetch_status') THEN {doc_str(doc, '$.fetch_status')} ELSE 'ok' END AS tmdb_fetch_status,
    {doc_str(doc, '$.title')} AS tmdb_title,
    {doc_str(doc, '$.release_date')} AS tmdb_release_date,
    {doc_str(doc, '$.original_language')} AS tmdb_original_language,
    {safe_double(doc_str(doc, '$.popularity'))} AS tmdb_popularity,
    {safe_int(doc_str(doc, '$.budget'))} AS tmdb_budget,
    {safe_int(doc_str(doc, '$.revenue'))} AS tmdb_revenue,
    {doc_str(doc, '$.status')} AS tmdb_status,
    {safe_double(doc_str(doc, '$.vote_average'))} AS tmdb_vote_average,
    {safe_int(doc_str(doc, '$.vote_count'))} AS tmdb_vote_count,
    {doc_str(doc, '$.production_companies[0].name')} AS tmdb_primary_company,
    {doc_str(doc, '$.production_countries[0].name')} AS tmdb_primary_country"""


CACHE_CTE = f"""
current_files AS (
  SELECT CAST(regexp_extract(file_name, '^([0-9]+)', 1) AS BIGINT) AS cache_id, payload, modified_at
  FROM (
    SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY modified_at DESC, payload DESC) AS rn
    FROM detail_cache WHERE regexp_matches(file_name, '^[0-9]+\\.json$')
  ) WHERE rn = 1
),
docs AS (SELECT * FROM current_files WHERE {is_object('payload')}),
defaults AS (
  SELECT cache_id,
         CASE WHEN json_exists(payload, '$.tmdb_id') THEN {safe_int(doc_str('payload', '$.tmdb_id'))} ELSE cache_id END
           AS tmdb_id,
         CASE WHEN json_exists(payload, '$.fetch_status') THEN {doc_str('payload', '$.fetch_status')} ELSE 'ok' END
           AS fetch_status,
         payload, modified_at
  FROM docs
),
answers AS (
  SELECT tmdb_id, fetch_status, fetched_at AS answered_at, document FROM (
    SELECT *, row_number() OVER (PARTITION BY tmdb_id ORDER BY fetched_at DESC, fetch_status DESC, document DESC) AS rn
    FROM (
      SELECT tmdb_id, fetched_at, 'ok' AS fetch_status,
             json_merge_patch(body, json_object('tmdb_id', tmdb_id, 'fetch_status', 'ok')) AS document
      FROM detail_fetches WHERE http_status = 200 AND {is_object('body')}
      UNION ALL
      SELECT tmdb_id, fetched_at, 'not_found', json_object('tmdb_id', tmdb_id, 'fetch_status', 'not_found')
      FROM detail_fetches WHERE http_status = 404
    ) WHERE tmdb_id IS NOT NULL
  ) WHERE rn = 1
),
upserted AS (
  SELECT tmdb_id, fetch_status, stored_at, source, document FROM (
    SELECT *, row_number() OVER (PARTITION BY tmdb_id ORDER BY stored_at DESC, rnk DESC) AS rn FROM (
      SELECT cache_id AS tmdb_id, fetch_status, modified_at AS stored_at, 'cache' AS source, payload AS document, 0 AS rnk
      FROM defaults
      UNION ALL
      SELECT tmdb_id, fetch_status, answered_at, 'lookup', document, 1 FROM answers
    )
  ) WHERE rn = 1
)"""


def final_movie_select(src: str, columns: list[str], string_columns: set[str]) -> str:
    """One row per movie_key of ``src``: empty text null, smallest other columns win."""
    cols = ", ".join(f"NULLIF({c}, '') AS {c}" if c in string_columns else c for c in columns)
    order = ", ".join(f"{c} ASC NULLS LAST" for c in columns if c != "movie_key")
    return f"""
    SELECT * EXCLUDE (rn) FROM (
      SELECT *, row_number() OVER (PARTITION BY movie_key ORDER BY {order}) AS rn
      FROM (SELECT {cols} FROM {src})
    ) WHERE rn = 1"""


KEPT_BASE_CTE = """
kept_base AS (
  SELECT d.* FROM dim_movie d JOIN stats s ON d.movie_key = s.movie_key
  WHERE s.total_ratings >= 20 AND s.active_months >= 2
),
pruned_base_fact AS (SELECT * FROM fact WHERE movie_key IN (SELECT movie_key FROM kept_base))"""

KEPT_ENRICHED_CTE = """
kept AS (
  SELECT e.* FROM enriched e JOIN stats s ON e.movie_key = s.movie_key
  WHERE s.total_ratings >= 20 AND s.active_months >= 2 AND (e.title_type IS NULL OR e.title_type = 'movie')
),
pruned_fact AS (SELECT * FROM fact WHERE movie_key IN (SELECT movie_key FROM kept)),
pruned_months AS (SELECT DISTINCT month_key FROM pruned_fact WHERE month_key IS NOT NULL)"""

BASE_FINAL_COLUMNS = ["movie_key", "movie_id", "title", "primary_genre", "genres", "release_year", "imdbId", "tmdbId"]
IMDB_FINAL_COLUMNS = BASE_FINAL_COLUMNS[:7] + [
    "imdb_tconst", "tmdbId", "title_type", "is_adult", "runtime_minutes", "imdb_start_year", "imdb_genres",
    "imdb_avg_rating", "imdb_num_votes", "director_name", "effective_genres",
]
DETAIL_FINAL_COLUMNS = [
    "tmdb_title", "tmdb_release_date", "tmdb_original_language", "tmdb_popularity", "tmdb_budget", "tmdb_revenue",
    "tmdb_status", "tmdb_vote_average", "tmdb_vote_count", "tmdb_primary_company", "tmdb_primary_country",
]
STRING_COLUMNS = {
    "title", "primary_genre", "genres", "imdb_tconst", "title_type", "imdb_genres", "director_name",
    "effective_genres", "tmdb_title", "tmdb_release_date", "tmdb_original_language", "tmdb_status",
    "tmdb_primary_company", "tmdb_primary_country",
}

# Detail enrichment of the pruned, title-database enriched movies.
FULL_TMDB_CTE = """
wanted AS (SELECT DISTINCT tmdbId AS tmdb_id FROM kept WHERE tmdbId IS NOT NULL),
kept_flat AS (
  SELECT * FROM flat WHERE detail_key IN (SELECT tmdb_id FROM wanted)
),
kept_tmdb AS (
  SELECT k.* EXCLUDE (release_year),
         coalesce(k.release_year, year(TRY_CAST(TRY_STRPTIME(f.tmdb_release_date, '%Y-%m-%d') AS DATE))) AS release_year,
         f.* EXCLUDE (detail_key)
  FROM kept k LEFT JOIN kept_flat f ON k.tmdbId = f.detail_key
)"""

FLAT_CTE = f"""
flat AS (SELECT {flatten('document', 'tmdb_id AS detail_key', 'tmdb_id')} FROM upserted WHERE {is_object('document')})"""
