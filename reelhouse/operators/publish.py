"""Publishing: standardized final tables and their published order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.functions import safe_double, safe_int


def dedupe_by_key(df: DataFrame, key: str, order: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key``: the smallest by the other columns, nulls last.

    Columns are compared in ``order`` (default: all other columns in table
    order), ascending, text by code point, a null after every value. The
    winner is found with ``min`` over a struct, an aggregate with map-side
    partial aggregation, so a key holding a large share of the rows is
    reduced in every map task instead of landing whole in one task. Rows
    with a null key form one group, as ordinary grouping does.
    """
    rest = [c for c in (order or df.columns) if c != key]
    parts = []
    for i, c in enumerate(rest):
        parts.append(F.col(c).isNull().alias(f"n{i}"))
        parts.append(F.col(c).alias(f"v{i}"))
    best = df.groupBy(key).agg(F.min(F.struct(*parts)).alias("_best"))
    out = [F.col(key) if c == key else F.col(f"_best.v{rest.index(c)}").alias(c) for c in df.columns]
    return best.select(*out)


_INTEGRAL = {"tinyint", "smallint", "int", "bigint"}


def _as_long(df: DataFrame, c: str):
    """Integer column as long; other types through the lenient conversion."""
    return F.col(c).cast("long") if dict(df.dtypes)[c] in _INTEGRAL else safe_int(c)


def _as_double(df: DataFrame, c: str):
    """Double column with NaN as null; other types through the lenient conversion."""
    if dict(df.dtypes)[c] in ("double", "float"):
        return F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))
    return safe_double(c)


def _blank_to_null(df: DataFrame) -> DataFrame:
    return df.select(
        *[F.nullif(F.col(c), F.lit("")).alias(c) if t == "string" else F.col(c) for c, t in df.dtypes]
    )


def final_dim_movie(dim_movie: DataFrame) -> DataFrame:
    """The published movie dimension.

    Keeps whichever of the listed columns exist, in list order (so helper
    columns such as ``director_ids`` go), types the keys, year and runtime,
    turns empty text into null and keeps one row per ``movie_key``.
    """
    cols = [c for c in schemas.FINAL_DIM_MOVIE_COLUMNS if c in dim_movie.columns]
    typed = dim_movie.select(
        *[
            _as_long(dim_movie, c).alias(c) if c in schemas.FINAL_DIM_MOVIE_INTEGERS else F.col(c)
            for c in cols
        ]
    )
    return dedupe_by_key(_blank_to_null(typed), "movie_key")


def final_dim_date(dim_date: DataFrame) -> DataFrame:
    """The published month dimension: eight typed columns, one row per key."""
    d = dim_date.select(
        _as_long(dim_date, "month_key").alias("month_key"),
        F.col("month_start").cast("date").alias("month_start"),
        _as_long(dim_date, "year").alias("year"),
        _as_long(dim_date, "month_number").alias("month_number"),
        F.col("month_name").cast("string").alias("month_name"),
        F.col("quarter").cast("string").alias("quarter"),
        F.col("year_month").cast("string").alias("year_month"),
        _as_long(dim_date, "decade").alias("decade"),
    )
    return dedupe_by_key(d, "month_key")


def _count(df: DataFrame, c: str):
    """Null or non-numeric counts become 0; fractions are truncated."""
    if dict(df.dtypes)[c] in _INTEGRAL:
        return F.coalesce(F.col(c).cast("long"), F.lit(0))
    return F.coalesce(safe_double(c).try_cast("long"), F.lit(0)).cast("long")


def final_fact(fact: DataFrame) -> DataFrame:
    """The published fact: five typed columns; repeated key pairs are kept."""
    return fact.select(
        _as_long(fact, "movie_key").alias("movie_key"),
        _as_long(fact, "month_key").alias("month_key"),
        _count(fact, "rating_count").alias("rating_count"),
        _as_double(fact, "avg_rating").alias("avg_rating"),
        _count(fact, "tag_count").alias("tag_count"),
    )


# Published order of each table: ascending keys, nulls last.
PUBLISHED_ORDER = {
    "monthly_staging": ["month_start", "movie_key"],
    "fact_movie_month": ["month_key", "movie_key"],
    "dim_movie": ["movie_key"],
    "dim_date": ["month_key"],
}


def ordered_export(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows sorted ascending by ``keys`` with nulls last; applied once, at the sink."""
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in keys])


#: Each key of a clustered table is told apart by so many bits of its rank.
CLUSTER_BITS = 8


def clustered(df: DataFrame, keys: Sequence[str], files: int) -> DataFrame:
    """Rows laid out over ``files`` files so that each holds a narrow range of every key.

    A key's values are ranked among its quantiles, and rows are sorted by the
    interleaved bits of their ranks. A Parquet reader that wants one value of
    any of the keys then skips most files by their smallest and largest values.
    Nulls rank lowest.
    """
    marks = [(k + 1) / 2**CLUSTER_BITS for k in range(2**CLUSTER_BITS - 1)]
    bounds = df.agg(*[F.percentile_approx(k, marks, 10 * 2**CLUSTER_BITS).alias(k) for k in keys]).first()
    place = F.lit(0)
    for at, key in enumerate(keys):
        steps = sorted(set(bounds[key] or []))
        below = F.size(F.filter(F.array(*[F.lit(b) for b in steps]), lambda b: b < F.col(key))) if steps else F.lit(0)
        # Keys with few values use the same high bits as those with many.
        rank = F.floor(F.greatest(below, F.lit(0)) * 2**CLUSTER_BITS / (len(steps) + 1)).cast("int")
        for bit in range(CLUSTER_BITS):
            place = place + F.shiftleft(F.shiftright(rank, bit).bitwiseAND(F.lit(1)), bit * len(keys) + at)
    placed = df.withColumn("_place", place)
    return placed.repartitionByRange(files, "_place", *keys).sortWithinPartitions("_place", *keys).drop("_place")
