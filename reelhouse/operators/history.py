"""How a title's popularity and votes changed over its stored documents and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.operators import details

VALUES = ["fetch_status", "popularity", "vote_average", "vote_count"]


def detail_versions(detail_cache: DataFrame, fetches: DataFrame) -> DataFrame:
    """(tmdb_id, at, *VALUES) of every stored document and every usable lookup answer, replaced ones included."""
    named = detail_cache.where(F.col("file_name").rlike(details.CACHE_FILE_PATTERN)).select(
        F.regexp_extract("file_name", r"^([0-9]+)", 1).try_cast("long").alias("cache_id"), "payload", "modified_at"
    )
    stored = details.detail_defaults(named.where("cache_id is not null")).select(
        F.col("cache_id").alias("id"), F.col("modified_at").alias("at"), "fetch_status", "payload"
    )
    answered = fetches.where("tmdb_id is not null and http_status in (200, 404)").select(
        F.col("tmdb_id").alias("id"),
        F.col("fetched_at").alias("at"),
        F.when(F.col("http_status") == 200, "ok").otherwise("not_found").alias("fetch_status"),
        F.when(F.col("http_status") == 200, F.col("body")).otherwise("{}").alias("payload"),
    )
    versions = details.parsed_cache(stored.unionByName(answered))
    columns = details.flatten_document("doc", F.col("id"), F.col("fetch_status"))
    flat = versions.select("at", *columns)
    return flat.select(
        "tmdb_id",
        "at",
        F.col("tmdb_fetch_status").alias("fetch_status"),
        F.col("tmdb_popularity").alias("popularity"),
        F.col("tmdb_vote_average").alias("vote_average"),
        F.col("tmdb_vote_count").alias("vote_count"),
    )


def detail_history(versions: DataFrame) -> DataFrame:
    """Periods of unchanged values per id: tmdb_id, valid_from, valid_to and the values.

    Of versions at one instant the one with most votes counts, then the most
    popular. Periods of an id follow each other without gaps; the last is open.
    """
    best = F.max(F.struct("vote_count", "popularity", "vote_average", "fetch_status")).alias("v")
    at_once = versions.groupBy("tmdb_id", "at").agg(best)
    order = Window.partitionBy("tmdb_id").orderBy("at")
    changed = at_once.withColumn("before", F.lag("v").over(order)).where(~F.col("v").eqNullSafe(F.col("before")))
    return changed.select(
        "tmdb_id",
        F.col("at").alias("valid_from"),
        F.lead("at").over(order).alias("valid_to"),
        "v.fetch_status",
        "v.popularity",
        "v.vote_average",
        "v.vote_count",
    )
