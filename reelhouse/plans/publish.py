"""Publishing views over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse.operators import pruning, publish
from reelhouse.plans import base, prune, sql_rules


def final_dim_movie(spark: SparkSession, root: str) -> DataFrame:
    """The published movie dimension of the pruned, enriched movies."""
    return publish.final_dim_movie(pruning.finalize_dim_movie(prune.kept_enriched_movies(spark, root)))


def final_dim_date(spark: SparkSession, root: str) -> DataFrame:
    """The published month dimension."""
    return publish.final_dim_date(base.dim_date(spark, root))


def final_fact(spark: SparkSession, root: str) -> DataFrame:
    """The published fact of the movies passing the activity thresholds."""
    return publish.final_fact(prune.prune_fact(spark, root))


def dedupe_by_key(spark: SparkSession, root: str) -> DataFrame:
    """One base dimension row per movie key, smallest by the other columns."""
    return publish.dedupe_by_key(base.dim_movie_base(spark, root), "movie_key")


# -- reference SQL (DuckDB, over views named after the input tables) --------

_R = sql_rules
_BASE_ORDER = ", ".join(f"{c} ASC NULLS LAST" for c in ["movie_id", "title", "genres", "primary_genre", "release_year", "imdbId", "tmdbId"])

DEDUPE_BY_KEY_SQL = f"""
WITH {_R.DIM_MOVIE_BASE_CTE}
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY movie_key ORDER BY {_BASE_ORDER}) AS rn FROM dim_movie
) WHERE rn = 1
"""

FINAL_DIM_DATE_SQL = f"""
WITH {_R.MONTHLY_ACTIVITY_CTE}
SELECT {_R.month_key('month_start')} AS month_key, month_start, {_R.calendar('month_start').split(', ', 1)[1]}
FROM (SELECT DISTINCT month_start FROM activity)
"""

FINAL_FACT_SQL = f"""
WITH {_R.MONTHLY_ACTIVITY_CTE}, {_R.DIM_MOVIE_BASE_CTE}, {_R.STATS_CTE}
SELECT * FROM fact WHERE movie_key IN (
  SELECT d.movie_key FROM dim_movie d JOIN stats s ON d.movie_key = s.movie_key
  WHERE s.total_ratings >= 20 AND s.active_months >= 2
)
"""

FINAL_DIM_MOVIE_SQL = f"""
WITH {_R.MONTHLY_ACTIVITY_CTE}, {_R.DIM_MOVIE_BASE_CTE}, {_R.STATS_CTE}, {_R.IMDB_CTE}, {_R.KEPT_ENRICHED_CTE}
{_R.final_movie_select("kept", _R.IMDB_FINAL_COLUMNS, _R.STRING_COLUMNS)}
"""
