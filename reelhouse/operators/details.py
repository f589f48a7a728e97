"""Detail documents: cache, lookups, upsert and the dimension enrichment.

Documents are JSON text. They are parsed once into Spark's VARIANT type and
read with path expressions, so every field access runs in the JVM and a
torn document simply parses to null. Values are read as text and then
converted leniently, because the documents hold numbers as text and text as
numbers.

Lookups against the detail service are side effects. Answers are kept in an
append-only log of (tmdb_id, fetched_at, http_status, body) rows; the cache is
rebuilt from the stored documents and the log by an upsert that keeps the
latest usable document per id, so replaying the same answers changes nothing
and a task retried after an executor loss does no harm.
"""

from __future__ import annotations

import heapq
import json
import math
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse import schemas
from reelhouse.functions import release_date_year, safe_double, safe_int
from reelhouse.operators.catalog import drop_existing
from reelhouse.operators.joins import left_join_skipping_null_keys

# A cache file is named by its lookup id: digits and exactly ".json".
CACHE_FILE_PATTERN = r"^[0-9]+\.json$"
# Pause after each remote lookup, as a whole-job rate (5 lookups per second).
PAUSE_SECONDS = 0.20
# Wait before the first retry of a failed lookup; it doubles with each further failure.
RETRY_SECONDS = 1.0
# So many time outs in a row mean that the service is down.
OUTAGE_CALLS = 25

_JSON_OBJECT = r"^[ \t\r\n]*\{"


def _doc(c: str = "payload"):
    """The JSON text parsed to VARIANT, or null unless it is a JSON object."""
    text = F.col(c)
    return F.when(text.rlike(_JSON_OBJECT), F.try_parse_json(text))


def _get(doc: str, path: str, typ: str = "string"):
    return F.try_variant_get(F.col(doc), path, typ)


def _has_key(doc: str, key: str):
    """True when the object has ``key``, even with a JSON null value."""
    return F.try_variant_get(F.col(doc), f"$.{key}", "variant").isNotNull()


def current_cache(detail_cache: DataFrame) -> DataFrame:
    """The latest stored version of every cache file named ``<digits>.json``.

    Stray files (listings, temporary and backup copies) are ignored. A file
    rewritten later keeps its newest version; equal timestamps are broken by
    the payload so the choice is deterministic. Returns ``cache_id``,
    ``payload`` and ``modified_at``.
    """
    named = detail_cache.where(F.col("file_name").rlike(CACHE_FILE_PATTERN))
    latest = named.groupBy("file_name").agg(
        F.max(F.struct("modified_at", "payload")).alias("v")
    )
    return latest.select(
        F.regexp_extract("file_name", r"^([0-9]+)", 1).try_cast("long").alias("cache_id"),
        F.col("v.payload").alias("payload"),
        F.col("v.modified_at").alias("modified_at"),
    ).where(F.col("cache_id").isNotNull())


def parsed_cache(current: DataFrame) -> DataFrame:
    """Current cache documents that parse as a JSON object, with ``doc``."""
    return current.withColumn("doc", _doc("payload")).where(F.col("doc").isNotNull())


def detail_defaults(current: DataFrame) -> DataFrame:
    """Id and fetch status of every usable cached document.

    An absent ``tmdb_id`` is the file's id and an absent ``fetch_status`` is
    ``ok``; a key that is present keeps its value, a JSON null included.
    """
    docs = parsed_cache(current)
    return docs.select(
        "cache_id",
        F.when(_has_key("doc", "tmdb_id"), safe_int(_get("doc", "$.tmdb_id")))
        .otherwise(F.col("cache_id"))
        .alias("tmdb_id"),
        F.when(_has_key("doc", "fetch_status"), _get("doc", "$.fetch_status"))
        .otherwise(F.lit("ok"))
        .alias("fetch_status"),
        "payload",
        "modified_at",
    )


def flatten_document(doc: str, tmdb_id, fetch_status) -> list:
    """The thirteen detail columns of a parsed document column ``doc``."""
    return [
        tmdb_id.alias("tmdb_id"),
        fetch_status.alias("tmdb_fetch_status"),
        _get(doc, "$.title").alias("tmdb_title"),
        _get(doc, "$.release_date").alias("tmdb_release_date"),
        _get(doc, "$.original_language").alias("tmdb_original_language"),
        safe_double(_get(doc, "$.popularity")).alias("tmdb_popularity"),
        safe_int(_get(doc, "$.budget")).alias("tmdb_budget"),
        safe_int(_get(doc, "$.revenue")).alias("tmdb_revenue"),
        _get(doc, "$.status").alias("tmdb_status"),
        safe_double(_get(doc, "$.vote_average")).alias("tmdb_vote_average"),
        safe_int(_get(doc, "$.vote_count")).alias("tmdb_vote_count"),
        _get(doc, "$.production_companies[0].name").alias("tmdb_primary_company"),
        _get(doc, "$.production_countries[0].name").alias("tmdb_primary_country"),
    ]


def flatten_details(current: DataFrame) -> DataFrame:
    """Thirteen typed columns per usable cached document, keyed by cache_id.

    The first company or country is taken only when the list's first element
    is an object, and its name is not stripped.
    """
    docs = parsed_cache(current)
    tmdb_id = F.when(_has_key("doc", "tmdb_id"), safe_int(_get("doc", "$.tmdb_id"))).otherwise(
        F.col("cache_id")
    )
    status = F.when(_has_key("doc", "fetch_status"), _get("doc", "$.fetch_status")).otherwise(
        F.lit("ok")
    )
    return docs.select("cache_id", *flatten_document("doc", tmdb_id, status))


def first_list_name(doc: str, list_key: str):
    """Name of a JSON list's first item (or the item itself), stripped."""
    first = F.try_variant_get(F.col(doc), f"$.{list_key}[0]", "variant")
    is_object = F.schema_of_variant(first).startswith("OBJECT")
    text = F.when(is_object, F.try_variant_get(first, "$.name", "string")).otherwise(
        F.try_variant_get(first, "$", "string")
    )
    stripped = F.regexp_replace(text, r"(?U)^\s+|\s+$", "")
    return F.nullif(stripped, F.lit(""))


def first_company(current: DataFrame) -> DataFrame:
    """``cache_id`` and the stripped first production company of each document."""
    docs = parsed_cache(current)
    return docs.select("cache_id", first_list_name("doc", "production_companies").alias("first_company"))


def release_date_years(flattened: DataFrame) -> DataFrame:
    """Year of each distinct non-null release-date text."""
    dates = flattened.select("tmdb_release_date").where(F.col("tmdb_release_date").isNotNull()).distinct()
    return dates.select("tmdb_release_date", release_date_year("tmdb_release_date").alias("release_year"))


def clean_tmdb_ids(dim_movie: DataFrame) -> DataFrame:
    """Dimension rows whose detail id reads as an integer, with it typed."""
    return dim_movie.withColumn("tmdbId", safe_int("tmdbId")).where(F.col("tmdbId").isNotNull())


def distinct_tmdb_ids(dim_movie: DataFrame) -> DataFrame:
    """Each needed detail id once, so each is looked up at most once."""
    return clean_tmdb_ids(dim_movie).select(F.col("tmdbId").alias("tmdb_id")).distinct()


def details_to_fetch(needed: DataFrame, defaults: DataFrame, force_refresh: bool = False) -> DataFrame:
    """Needed ids flagged ``is_miss``: no usable cached document (or forced).

    A cached ``not_found`` is a hit. Torn documents and stray files are misses.
    """
    if force_refresh:
        return needed.select("tmdb_id", F.lit(True).alias("is_miss"))
    hits = defaults.select(F.col("cache_id").alias("tmdb_id")).distinct().withColumn("_hit", F.lit(True))
    return needed.join(hits, "tmdb_id", "left").select(
        "tmdb_id", F.col("_hit").isNull().alias("is_miss")
    )


def _stamp(body: str, tmdb_id: str, status: str):
    """The JSON object ``body`` with ``tmdb_id`` and ``fetch_status`` set.

    When the body has neither key, both are appended to its text, so every
    other value keeps its exact spelling (``8.0`` stays ``8.0``). Otherwise
    the object is rebuilt without the old keys and with the new ones.
    Null unless ``body`` is a JSON object.
    """
    text = F.col(body)
    parsed = F.when(text.rlike(_JSON_OBJECT), F.try_parse_json(text))
    stamp = F.concat(
        F.lit('"tmdb_id":'), F.col(tmdb_id).cast("string"), F.lit(',"fetch_status":'), F.lit(json.dumps(status))
    )
    appended = F.when(text.rlike(r"^[ \t\r\n]*\{[ \t\r\n]*\}[ \t\r\n]*$"), F.concat(F.lit("{"), stamp, F.lit("}"))).otherwise(
        F.regexp_replace(text, r"\}[ \t\r\n]*$", F.concat(F.lit(","), stamp, F.lit("}")))
    )
    as_map = F.try_variant_get(parsed, "$", "map<string,variant>")
    kept = F.map_filter(as_map, lambda k, v: ~k.isin("tmdb_id", "fetch_status"))
    new_keys = F.create_map(
        F.lit("tmdb_id"),
        F.parse_json(F.col(tmdb_id).cast("string")),
        F.lit("fetch_status"),
        F.parse_json(F.lit(json.dumps(status))),
    )
    has_keys = (
        F.try_variant_get(parsed, "$.tmdb_id", "variant").isNotNull()
        | F.try_variant_get(parsed, "$.fetch_status", "variant").isNotNull()
    )
    return F.when(parsed.isNotNull(), F.when(has_keys, F.to_json(F.map_concat(kept, new_keys))).otherwise(appended))


def latest_responses(fetches: DataFrame) -> DataFrame:
    """The latest 200 or 404 row per id of a log of lookups: what the service says now, usable or not."""
    said = fetches.where(F.col("http_status").isin(200, 404))
    latest = said.groupBy("tmdb_id").agg(F.max(F.struct("fetched_at", "http_status", "body")).alias("last"))
    return latest.select("tmdb_id", "last.*")


def answers_from_log(fetches: DataFrame) -> DataFrame:
    """The latest usable answer per id from a log of lookups.

    Usable answers are a 200 whose body is a JSON object, stamped with the
    requested id and ``ok``, and a 404, recorded as exactly
    ``{"tmdb_id": id, "fetch_status": "not_found"}``. Errors (429, 5xx, time
    outs) never count. Returns tmdb_id, fetch_status, answered_at, document.
    """
    ok = fetches.where(F.col("http_status") == 200).select(
        "tmdb_id",
        "fetched_at",
        F.lit("ok").alias("fetch_status"),
        _stamp("body", "tmdb_id", "ok").alias("document"),
    ).where(F.col("document").isNotNull())
    missing = fetches.where(F.col("http_status") == 404).select(
        "tmdb_id",
        "fetched_at",
        F.lit("not_found").alias("fetch_status"),
        F.to_json(
            F.struct(F.col("tmdb_id").alias("tmdb_id"), F.lit("not_found").alias("fetch_status"))
        ).alias("document"),
    )
    usable = ok.unionByName(missing).where(F.col("tmdb_id").isNotNull())
    latest = usable.groupBy("tmdb_id").agg(
        F.max(F.struct("fetched_at", "fetch_status", "document")).alias("a")
    )
    return latest.select(
        "tmdb_id",
        F.col("a.fetch_status").alias("fetch_status"),
        F.col("a.fetched_at").alias("answered_at"),
        F.col("a.document").alias("document"),
    )


def retry_candidates(fetches: DataFrame) -> DataFrame:
    """Ids whose lookups failed and that have no usable answer since.

    A failure is a time out (null status) or any status other than a 200 with
    a JSON-object body or a 404. Per id: the number of failed attempts, the
    time and status (null for a time out) of the latest failure; ids answered
    at or after their latest failure are not listed. One aggregation per id,
    with map-side partial aggregation.
    """
    usable = ((F.col("http_status") == 200) & _doc("body").isNotNull()) | (F.col("http_status") == 404)
    marked = fetches.select(
        "tmdb_id",
        "fetched_at",
        F.coalesce(F.col("http_status"), F.lit(-1)).alias("status"),
        F.coalesce(usable, F.lit(False)).alias("usable"),
    ).where(F.col("tmdb_id").isNotNull())
    per_id = marked.groupBy("tmdb_id").agg(
        F.count_if(~F.col("usable")).alias("failed_attempts"),
        F.max(F.when(~F.col("usable"), F.struct("fetched_at", "status"))).alias("last_failure"),
        F.max(F.when(F.col("usable"), F.col("fetched_at"))).alias("last_answer_at"),
    )
    return per_id.where(
        F.col("last_failure").isNotNull()
        & (F.col("last_answer_at").isNull() | (F.col("last_answer_at") < F.col("last_failure.fetched_at")))
    ).select(
        "tmdb_id",
        F.col("failed_attempts").cast("long").alias("failed_attempts"),
        F.col("last_failure.fetched_at").alias("last_failure_at"),
        F.nullif(F.col("last_failure.status"), F.lit(-1)).alias("last_failure_status"),
    )


def lookup_misses(misses: DataFrame, answers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Answers for the missed ids, and the missed ids left unresolved."""
    ids = misses.select("tmdb_id").distinct()
    answered = answers.join(ids, "tmdb_id", "left_semi")
    unresolved = ids.join(answers.select("tmdb_id"), "tmdb_id", "left_anti")
    return answered, unresolved


FETCH_LOG_SCHEMA = T.StructType(
    [
        T.StructField("tmdb_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]
)


def _turns(place: int, places: int, pause_seconds: float) -> Iterator[None]:
    """Waits for each next turn of one of ``places`` callers that share a rate.

    Time is cut into rounds of one turn per caller, the same for all of them.
    """
    length = places * pause_seconds
    turn = -1
    while True:
        if length > 0:
            turn = max(turn + 1, math.ceil(time.time() / length - place / places))
            time.sleep(max(0.0, (turn + place / places) * length - time.time()))
        yield


def is_answer(status: int | None, body: str | None) -> bool:
    """True for a 404, or a 200 with a JSON object; anything else is a failure."""
    if status != 200:
        return status == 404
    try:
        return isinstance(json.loads(body or ""), dict)
    except ValueError:
        return False


def fetch_details(
    ids: DataFrame,
    fetch: Callable[[int], tuple | None],
    partitions: int = 1,
    pause_seconds: float = PAUSE_SECONDS,
    retries: int = 0,
    retry_seconds: float = RETRY_SECONDS,
    outage_calls: int = OUTAGE_CALLS,
) -> DataFrame:
    """Look ids up with a caller-supplied ``fetch(id) -> (status, body)``.

    Runs in ``partitions`` parallel tasks that take turns by the clock, one
    call every ``pause_seconds`` over the whole job, from the first call on.
    Each task calls its ids in ascending order.
    A status of None means a time out. ``fetch`` may return the time of the
    answer, with its zone, as a third value; the time of the call counts
    otherwise. It may also return None to give an id up, which leaves no row.

    After a failure (see :func:`is_answer`) an id is called again, up to
    ``retries`` times, first after ``retry_seconds`` and each time after twice as
    long; other ids have their turn meanwhile. When ``outage_calls`` calls of a
    task in a row time out, the service is taken to be down: the task makes no
    further calls and keeps the responses so far.

    The result has the fetch-log layout, one row per response, so
    :func:`answers_from_log` reads live answers and logged ones the same way.
    Write it out before anything else reads it: a recomputed partition would call
    the service again.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        turns = _turns(TaskContext.get().partitionId() % partitions, partitions, pause_seconds)
        silent = 0
        for batch in batches:
            rows = []
            waiting = [(0.0, place, tmdb_id, 0) for place, tmdb_id in enumerate(batch["tmdb_id"].tolist())]
            while waiting and silent < outage_calls:
                due, place, tmdb_id, failures = heapq.heappop(waiting)
                time.sleep(max(0.0, due - time.time()))
                next(turns)
                response = fetch(int(tmdb_id))
                if response is None:
                    continue
                status, body, *when = response
                rows.append(
                    {
                        "tmdb_id": int(tmdb_id),
                        "fetched_at": pd.Timestamp(when[0] if when else pd.Timestamp.now(tz="UTC")),
                        "http_status": status,
                        "body": body,
                    }
                )
                silent = silent + 1 if status is None else 0
                if failures < retries and not is_answer(status, body):
                    heapq.heappush(waiting, (time.time() + retry_seconds * 2**failures, place, tmdb_id, failures + 1))
            out = pd.DataFrame(rows, columns=["tmdb_id", "fetched_at", "http_status", "body"])
            out["http_status"] = out["http_status"].astype("Int32")
            yield out

    return ids.select("tmdb_id").repartition(partitions).sortWithinPartitions("tmdb_id").mapInPandas(run, FETCH_LOG_SCHEMA)


def lookup_summary(ids: DataFrame, responses: DataFrame) -> DataFrame:
    """Per id, the responses so far, and the status and time of its answer if one of them is an answer."""
    counted = responses.groupBy("tmdb_id").agg(F.count(F.lit(1)).alias("calls"))
    answers = answers_from_log(responses).select("tmdb_id", "fetch_status", "answered_at")
    return ids.join(counted, "tmdb_id", "left").join(answers, "tmdb_id", "left").select(
        "tmdb_id", F.coalesce("calls", F.lit(0)).cast("long").alias("calls"), "fetch_status", "answered_at"
    )


def upsert_detail_cache(defaults: DataFrame, answers: DataFrame) -> DataFrame:
    """Per id, the later of its stored document and its latest usable answer.

    Returns tmdb_id, fetch_status, stored_at, source (``cache`` or
    ``lookup``) and document. On equal times the answer wins. A per-id
    maximum is an aggregate with partial aggregation, so no id's history has
    to fit in one task.
    """
    stored = defaults.select(
        F.col("cache_id").alias("tmdb_id"),
        "fetch_status",
        F.col("modified_at").alias("stored_at"),
        F.lit("cache").alias("source"),
        F.col("payload").alias("document"),
        F.lit(0).alias("rank"),
    )
    fresh = answers.select(
        "tmdb_id",
        "fetch_status",
        F.col("answered_at").alias("stored_at"),
        F.lit("lookup").alias("source"),
        "document",
        F.lit(1).alias("rank"),
    )
    best = (
        stored.unionByName(fresh)
        .groupBy("tmdb_id")
        .agg(F.max(F.struct("stored_at", "rank", "source", "fetch_status", "document")).alias("b"))
    )
    return best.select(
        "tmdb_id",
        F.col("b.fetch_status").alias("fetch_status"),
        F.col("b.stored_at").alias("stored_at"),
        F.col("b.source").alias("source"),
        F.col("b.document").alias("document"),
    )


def flatten_cache(cache: DataFrame) -> DataFrame:
    """The thirteen detail columns of every document of an upserted cache.

    The join key ``detail_key`` is the id the document is stored under; the
    ``tmdb_id`` column follows the document, defaulting to that id.
    """
    docs = cache.withColumn("doc", _doc("document")).where(F.col("doc").isNotNull())
    tmdb_id = F.when(_has_key("doc", "tmdb_id"), safe_int(_get("doc", "$.tmdb_id"))).otherwise(
        F.col("tmdb_id")
    )
    status = F.when(_has_key("doc", "fetch_status"), _get("doc", "$.fetch_status")).otherwise(
        F.lit("ok")
    )
    return docs.select(F.col("tmdb_id").alias("detail_key"), *flatten_document("doc", tmdb_id, status))


def enrich_tmdb(dim_movie: DataFrame, documents: DataFrame) -> DataFrame:
    """Movie dimension rows with the 13 detail columns of their document.

    ``documents`` is a flattened cache (one row per ``detail_key``). Movies
    without an id or a document get nulls; movies sharing an id both get it.
    A missing release year is filled from a valid ``yyyy-MM-dd`` release date.
    """
    base = drop_existing(dim_movie, schemas.DETAIL_COLUMNS)
    base = base.withColumn("tmdbId", safe_int("tmdbId"))
    docs = documents.withColumnRenamed("detail_key", "tmdbId")
    joined = left_join_skipping_null_keys(base, docs, "tmdbId")
    if "release_year" in joined.columns:
        joined = joined.withColumn(
            "release_year", F.coalesce("release_year", release_date_year("tmdb_release_date"))
        )
    return joined.select(*base.columns, *schemas.DETAIL_COLUMNS)
