"""Quality reports: one-row DataFrames of counts and shares.

Reports never fail a run; they return numbers. Reports that span several
tables tag each table's rows with 0/1 markers, union them and aggregate once,
so every table is scanned a single time; only the orphan checks join, and
then against distinct dimension keys.
Shares are unrounded and null when the denominator is 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _share(num: str, den: str):
    return F.try_divide(F.col(num).cast("double"), F.col(den).cast("double"))


def _long(c) -> F.Column:
    return F.coalesce(c, F.lit(0)).cast("long")


def row_count_columns(dim_movie: DataFrame, dim_date: DataFrame, fact: DataFrame) -> DataFrame:
    """Three rows-per-table markers as one unioned narrow table."""
    one, zero = F.lit(1), F.lit(0)
    return (
        dim_movie.select(one.alias("m"), zero.alias("d"), zero.alias("f"))
        .unionByName(dim_date.select(zero.alias("m"), one.alias("d"), zero.alias("f")))
        .unionByName(fact.select(zero.alias("m"), zero.alias("d"), one.alias("f")))
    )


def warehouse_row_counts(dim_movie: DataFrame, dim_date: DataFrame, fact: DataFrame) -> DataFrame:
    """movie_rows, date_rows, fact_rows; empty inputs give 0s."""
    return row_count_columns(dim_movie, dim_date, fact).agg(
        _long(F.sum("m")).alias("movie_rows"),
        _long(F.sum("d")).alias("date_rows"),
        _long(F.sum("f")).alias("fact_rows"),
    )


def _grain_per_key(fact: DataFrame) -> DataFrame:
    """Rows per (movie_key, month_key); null keys group as values."""
    return fact.groupBy("movie_key", "month_key").agg(F.count(F.lit(1)).alias("copies"))


def grain_check(dim_movie: DataFrame, dim_date: DataFrame, fact: DataFrame) -> DataFrame:
    """Surplus rows per fact key pair, null keys, and the three row counts."""
    per_key = _grain_per_key(fact).select(
        (F.col("copies") - 1).alias("surplus"),
        F.when(F.col("movie_key").isNull(), F.col("copies")).otherwise(0).alias("null_movie"),
        F.when(F.col("month_key").isNull(), F.col("copies")).otherwise(0).alias("null_month"),
        F.lit(0).alias("m"),
        F.lit(0).alias("d"),
        F.col("copies").alias("f"),
    )
    dims = (
        dim_movie.select(F.lit(1).alias("m"), F.lit(0).alias("d"))
        .unionByName(dim_date.select(F.lit(0).alias("m"), F.lit(1).alias("d")))
        .select(
            F.lit(0).alias("surplus"),
            F.lit(0).alias("null_movie"),
            F.lit(0).alias("null_month"),
            "m",
            "d",
            F.lit(0).alias("f"),
        )
    )
    return per_key.unionByName(dims).agg(
        _long(F.sum("surplus")).alias("duplicate_grain_rows"),
        _long(F.sum("null_movie")).alias("null_movie_keys"),
        _long(F.sum("null_month")).alias("null_month_keys"),
        _long(F.sum("m")).alias("movie_rows"),
        _long(F.sum("d")).alias("date_rows"),
        _long(F.sum("f")).alias("fact_rows"),
    )


def imdb_coverage(enriched: DataFrame) -> DataFrame:
    """How many dimension rows matched basics, ratings and a director name."""
    def present(c: str):
        return F.col(c).isNotNull() if c in enriched.columns else F.lit(False)

    non_movie = (
        present("title_type") & (F.col("title_type") != F.lit("movie"))
        if "title_type" in enriched.columns
        else F.lit(False)
    )
    counts = enriched.agg(
        F.count(F.lit(1)).alias("movie_rows"),
        F.count_if(present("title_type")).alias("basics_matched"),
        F.count_if(present("imdb_avg_rating")).alias("ratings_matched"),
        F.count_if(present("director_name")).alias("directors_matched"),
        F.count_if(non_movie).alias("non_movie_matches"),
    )
    return counts.select(
        _long(F.col("movie_rows")).alias("movie_rows"),
        _long(F.col("basics_matched")).alias("basics_matched"),
        _share("basics_matched", "movie_rows").alias("basics_share"),
        _long(F.col("ratings_matched")).alias("ratings_matched"),
        _share("ratings_matched", "movie_rows").alias("ratings_share"),
        _long(F.col("directors_matched")).alias("directors_matched"),
        _share("directors_matched", "movie_rows").alias("directors_share"),
        _long(F.col("non_movie_matches")).alias("non_movie_matches"),
    )


def filter_summary_of_activity(dim_movie: DataFrame, stats: DataFrame, kept: Column) -> DataFrame:
    """:func:`filter_summary` in one pass, before anything is pruned.

    ``stats`` has one row per movie of the fact, whose ``active_months`` is the
    movie's number of fact rows; ``kept`` is the keep condition over dimension
    rows with their statistics.
    """
    joined = dim_movie.withColumn("in_dim", F.lit(1)).join(stats, "movie_key", "full")
    for c in ("total_ratings", "active_months"):
        joined = joined.withColumn(c, F.coalesce(c, F.lit(0)))
    movies = joined.groupBy("movie_key").agg(
        F.count("in_dim").alias("rows"),
        F.count_if(F.col("in_dim").isNotNull() & kept).alias("kept_rows"),
        F.max("active_months").alias("facts"),
    )
    c = movies.agg(
        _long(F.sum("rows")).alias("movies_before"),
        _long(F.sum("kept_rows")).alias("movies_after"),
        _long(F.sum("facts")).alias("facts_before"),
        _long(F.sum(F.when(F.col("kept_rows") > 0, F.col("facts")))).alias("facts_after"),
    )
    return _with_removed(c)


def filter_summary(
    dim_before: DataFrame, fact_before: DataFrame, dim_after: DataFrame, fact_after: DataFrame
) -> DataFrame:
    """Movie and fact rows before and after pruning, and how many went."""
    z, o = F.lit(0), F.lit(1)
    tagged = (
        dim_before.select(o.alias("mb"), z.alias("ma"), z.alias("fb"), z.alias("fa"))
        .unionByName(dim_after.select(z.alias("mb"), o.alias("ma"), z.alias("fb"), z.alias("fa")))
        .unionByName(fact_before.select(z.alias("mb"), z.alias("ma"), o.alias("fb"), z.alias("fa")))
        .unionByName(fact_after.select(z.alias("mb"), z.alias("ma"), z.alias("fb"), o.alias("fa")))
    )
    c = tagged.agg(
        _long(F.sum("mb")).alias("movies_before"),
        _long(F.sum("ma")).alias("movies_after"),
        _long(F.sum("fb")).alias("facts_before"),
        _long(F.sum("fa")).alias("facts_after"),
    )
    return _with_removed(c)


def _with_removed(counts: DataFrame) -> DataFrame:
    return counts.select(
        "movies_before",
        "movies_after",
        (F.col("movies_before") - F.col("movies_after")).alias("movies_removed"),
        "facts_before",
        "facts_after",
        (F.col("facts_before") - F.col("facts_after")).alias("facts_removed"),
    )


def tmdb_coverage(enriched: DataFrame) -> DataFrame:
    """Detail enrichment coverage; a count whose column is absent is 0."""
    def flag(cond_col: str, cond):
        return cond if cond_col in enriched.columns else F.lit(False)

    c = enriched.agg(
        F.count(F.lit(1)).alias("movie_rows"),
        F.count_if(flag("tmdb_fetch_status", F.col("tmdb_fetch_status") == F.lit("ok"))).alias("details_matched"),
        F.count_if(flag("tmdb_original_language", F.col("tmdb_original_language").isNotNull())).alias("with_language"),
        F.count_if(flag("tmdb_primary_company", F.col("tmdb_primary_company").isNotNull())).alias("with_company"),
        F.count_if(flag("tmdb_fetch_status", F.col("tmdb_fetch_status") == F.lit("not_found"))).alias("not_found"),
    )
    return c.select(
        _long(F.col("movie_rows")).alias("movie_rows"),
        _long(F.col("details_matched")).alias("details_matched"),
        _share("details_matched", "movie_rows").alias("details_share"),
        _long(F.col("with_language")).alias("with_language"),
        _share("with_language", "movie_rows").alias("language_share"),
        _long(F.col("with_company")).alias("with_company"),
        _share("with_company", "movie_rows").alias("company_share"),
        _long(F.col("not_found")).alias("not_found"),
        _share("not_found", "movie_rows").alias("not_found_share"),
    )


def _fact_with_dimension_flags(fact: DataFrame, dim_movie: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Fact rows marked with whether their movie and month have a dimension row.

    The fact meets the *distinct* dimension keys, so it is never fanned out;
    a null key matches nothing and so counts as an orphan.
    """
    movie_keys = (
        dim_movie.select("movie_key").where(F.col("movie_key").isNotNull()).distinct()
        .withColumn("_has_movie", F.lit(True))
    )
    month_keys = (
        dim_date.select("month_key").where(F.col("month_key").isNotNull()).distinct()
        .withColumn("_has_month", F.lit(True))
    )
    return (
        fact.join(movie_keys, "movie_key", "left")
        .join(month_keys, "month_key", "left")
        .select(
            *fact.columns,
            F.col("_has_movie").isNull().alias("orphan_movie"),
            F.col("_has_month").isNull().alias("orphan_month"),
        )
    )


def orphan_facts(fact: DataFrame, dim_movie: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Fact rows whose movie or month has no dimension row, with which failed."""
    flagged = _fact_with_dimension_flags(fact, dim_movie, dim_date)
    return flagged.where(F.col("orphan_movie") | F.col("orphan_month"))


def _tally(parts: list[DataFrame], names: list[str]) -> DataFrame:
    """Union narrow per-table indicator rows and sum every column once.

    Each part supplies some of ``names`` as 0/1 (or count) columns; the
    others are filled with 0. The result is a single row of long totals.
    """
    aligned = [
        p.select(*[(F.col(n) if n in p.columns else F.lit(0)).cast("long").alias(n) for n in names])
        for p in parts
    ]
    unioned = aligned[0]
    for p in aligned[1:]:
        unioned = unioned.unionByName(p)
    return unioned.agg(*[_long(F.sum(n)).alias(n) for n in names])


VALIDATION_COLUMNS = [
    "duplicate_grain_rows",
    "null_movie_keys",
    "null_month_keys",
    "orphan_movie_keys",
    "orphan_month_keys",
    "negative_rating_counts",
    "negative_tag_counts",
    "ratings_below_min",
    "ratings_above_max",
    "missing_titles",
    "missing_primary_genres",
    "movie_rows",
    "date_rows",
    "fact_rows",
]


def validate_model(dim_movie: DataFrame, dim_date: DataFrame, fact: DataFrame) -> DataFrame:
    """The eleven integrity and range checks plus the three row counts.

    Grain surplus, null keys, orphans, negative counts, monthly means outside
    0.5 to 5.0 (a null mean passes), missing titles and primary genres.

    The fact is read once: it is first reduced per (movie_key, month_key) to
    its copies and per-check counts (a partial aggregate, at most one row per
    key pair), and only those rows meet the distinct dimension keys.
    """
    def ind(cond):
        return F.when(cond, 1).otherwise(0)

    per_key = fact.groupBy("movie_key", "month_key").agg(
        F.count(F.lit(1)).alias("copies"),
        F.sum(ind(F.col("rating_count") < 0)).alias("neg_r"),
        F.sum(ind(F.col("tag_count") < 0)).alias("neg_t"),
        F.sum(ind(F.col("avg_rating") < F.lit(0.5))).alias("below"),
        F.sum(ind(F.col("avg_rating") > F.lit(5.0))).alias("above"),
    )
    flagged = _fact_with_dimension_flags(per_key, dim_movie, dim_date)
    copies = F.col("copies")
    fact_part = flagged.select(
        copies.alias("fact_rows"),
        (copies - 1).alias("duplicate_grain_rows"),
        F.when(F.col("movie_key").isNull(), copies).otherwise(0).alias("null_movie_keys"),
        F.when(F.col("month_key").isNull(), copies).otherwise(0).alias("null_month_keys"),
        F.when(F.col("orphan_movie"), copies).otherwise(0).alias("orphan_movie_keys"),
        F.when(F.col("orphan_month"), copies).otherwise(0).alias("orphan_month_keys"),
        F.col("neg_r").alias("negative_rating_counts"),
        F.col("neg_t").alias("negative_tag_counts"),
        F.col("below").alias("ratings_below_min"),
        F.col("above").alias("ratings_above_max"),
    )

    def blank(c: str):
        if c not in dim_movie.columns:
            return F.lit(0)
        return ind(F.col(c).isNull() | (F.col(c) == F.lit("")))

    movie_part = dim_movie.select(
        F.lit(1).alias("movie_rows"),
        blank("title").alias("missing_titles"),
        blank("primary_genre").alias("missing_primary_genres"),
    )
    date_part = dim_date.select(F.lit(1).alias("date_rows"))
    return _tally([fact_part, movie_part, date_part], VALIDATION_COLUMNS)
