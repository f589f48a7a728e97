"""Declared schemas and column lists of inputs and warehouse tables."""

from __future__ import annotations

from pyspark.sql import types as T

# --- raw inputs -----------------------------------------------------------

RATINGS = T.StructType(
    [
        T.StructField("userId", T.LongType(), False),
        T.StructField("movieId", T.LongType(), False),
        T.StructField("rating", T.DoubleType(), True),
        T.StructField("timestamp", T.LongType(), False),
    ]
)
TAGS = T.StructType(
    [
        T.StructField("userId", T.LongType(), False),
        T.StructField("movieId", T.LongType(), False),
        T.StructField("tag", T.StringType(), True),
        T.StructField("timestamp", T.LongType(), False),
    ]
)
MOVIES = T.StructType(
    [
        T.StructField("movieId", T.LongType(), False),
        T.StructField("title", T.StringType(), True),
        T.StructField("genres", T.StringType(), True),
    ]
)
LINKS = T.StructType(
    [
        T.StructField("movieId", T.LongType(), False),
        T.StructField("imdbId", T.StringType(), True),
        T.StructField("tmdbId", T.StringType(), True),
    ]
)

# Title-database extracts: every column is text; the reader keeps these.
TITLE_BASICS_COLUMNS = [
    "tconst",
    "titleType",
    "primaryTitle",
    "originalTitle",
    "isAdult",
    "startYear",
    "runtimeMinutes",
    "genres",
]
TITLE_RATINGS_COLUMNS = ["tconst", "averageRating", "numVotes"]
TITLE_CREW_COLUMNS = ["tconst", "directors"]
NAME_BASICS_COLUMNS = ["nconst", "primaryName"]

# Required (never null, must parse) fields of the activity logs and catalogue.
REQUIRED_LONGS = {
    "ratings": ["userId", "movieId", "timestamp"],
    "tags": ["userId", "movieId", "timestamp"],
    "movies": ["movieId"],
    "links": ["movieId"],
}

# --- warehouse tables -----------------------------------------------------

FACT_COLUMNS = ["movie_key", "month_key", "rating_count", "avg_rating", "tag_count"]
FACT = T.StructType(
    [
        T.StructField("movie_key", T.LongType()),
        T.StructField("month_key", T.LongType()),
        T.StructField("rating_count", T.LongType()),
        T.StructField("avg_rating", T.DoubleType()),
        T.StructField("tag_count", T.LongType()),
    ]
)

DIM_DATE_COLUMNS = [
    "month_key",
    "month_start",
    "year",
    "month_number",
    "month_name",
    "quarter",
    "year_month",
    "decade",
]
DIM_DATE = T.StructType(
    [
        T.StructField("month_key", T.LongType()),
        T.StructField("month_start", T.DateType()),
        T.StructField("year", T.LongType()),
        T.StructField("month_number", T.LongType()),
        T.StructField("month_name", T.StringType()),
        T.StructField("quarter", T.StringType()),
        T.StructField("year_month", T.StringType()),
        T.StructField("decade", T.LongType()),
    ]
)

DIM_MOVIE_BASE_COLUMNS = [
    "movie_key",
    "movie_id",
    "title",
    "genres",
    "primary_genre",
    "release_year",
    "imdbId",
    "tmdbId",
]

# Columns the title-database enrichment adds, in order.
IMDB_COLUMNS = [
    "imdb_tconst",
    "title_type",
    "is_adult",
    "imdb_start_year",
    "runtime_minutes",
    "imdb_genres",
    "imdb_avg_rating",
    "imdb_num_votes",
    "director_ids",
    "director_name",
    "effective_genres",
]

# Columns the detail-document enrichment adds, in order.
DETAIL_COLUMNS = [
    "tmdb_id",
    "tmdb_fetch_status",
    "tmdb_title",
    "tmdb_release_date",
    "tmdb_original_language",
    "tmdb_popularity",
    "tmdb_budget",
    "tmdb_revenue",
    "tmdb_status",
    "tmdb_vote_average",
    "tmdb_vote_count",
    "tmdb_primary_company",
    "tmdb_primary_country",
]

# Activity columns attached while pruning and removed afterwards.
ACTIVITY_COLUMNS = ["total_ratings", "total_tags", "active_months", "avg_monthly_rating"]

# The published movie dimension keeps whichever of these exist, in this order.
FINAL_DIM_MOVIE_COLUMNS = [
    "movie_key",
    "movie_id",
    "title",
    "primary_genre",
    "genres",
    "release_year",
    "imdbId",
    "imdb_tconst",
    "tmdbId",
    "title_type",
    "is_adult",
    "runtime_minutes",
    "imdb_start_year",
    "imdb_genres",
    "imdb_avg_rating",
    "imdb_num_votes",
    "director_name",
    "effective_genres",
    "tmdb_title",
    "tmdb_release_date",
    "tmdb_original_language",
    "tmdb_popularity",
    "tmdb_budget",
    "tmdb_revenue",
    "tmdb_status",
    "tmdb_vote_average",
    "tmdb_vote_count",
    "tmdb_primary_company",
    "tmdb_primary_country",
]

# Published movie columns converted to integers on the way out.
FINAL_DIM_MOVIE_INTEGERS = ["movie_key", "movie_id", "release_year", "runtime_minutes"]

STAGING_COLUMNS = [
    "movie_key",
    "month_start",
    "rating_count",
    "avg_rating",
    "tag_count",
    "title",
    "genres",
    "primary_genre",
    "release_year",
    "imdbId",
    "tmdbId",
]

# Typed layout of every movie-dimension column the warehouse can produce; the
# reload of exported text applies these.
DIM_MOVIE_TYPES = {
    "movie_key": "long",
    "movie_id": "long",
    "title": "string",
    "genres": "string",
    "primary_genre": "string",
    "release_year": "long",
    "imdbId": "long",
    "tmdbId": "long",
    "imdb_tconst": "string",
    "title_type": "string",
    "is_adult": "long",
    "imdb_start_year": "long",
    "runtime_minutes": "long",
    "imdb_genres": "string",
    "imdb_avg_rating": "double",
    "imdb_num_votes": "long",
    "director_ids": "string",
    "director_name": "string",
    "effective_genres": "string",
    "tmdb_id": "long",
    "tmdb_fetch_status": "string",
    "tmdb_title": "string",
    "tmdb_release_date": "string",
    "tmdb_original_language": "string",
    "tmdb_popularity": "double",
    "tmdb_budget": "long",
    "tmdb_revenue": "long",
    "tmdb_status": "string",
    "tmdb_vote_average": "double",
    "tmdb_vote_count": "long",
    "tmdb_primary_company": "string",
    "tmdb_primary_country": "string",
    "total_ratings": "long",
    "total_tags": "long",
    "active_months": "long",
    "avg_monthly_rating": "double",
}
FACT_TYPES = {
    "movie_key": "long",
    "month_key": "long",
    "rating_count": "long",
    "avg_rating": "double",
    "tag_count": "long",
}
DIM_DATE_TYPES = {
    "month_key": "long",
    "month_start": "date",
    "year": "long",
    "month_number": "long",
    "month_name": "string",
    "quarter": "string",
    "year_month": "string",
    "decade": "long",
}
STAGING_TYPES = {
    "movie_key": "long",
    "month_start": "date",
    "rating_count": "long",
    "avg_rating": "double",
    "tag_count": "long",
    "title": "string",
    "genres": "string",
    "primary_genre": "string",
    "release_year": "long",
    "imdbId": "long",
    "tmdbId": "long",
}
