"""End-to-end warehouse jobs.

The build runs in five stages, each a function from DataFrames to
DataFrames whose outputs are written under one output root:

    base      ratings, tags, movies, links -> activity, dim_movie, dim_date,
              fact_movie_month, monthly_staging
    imdb      dim_movie + title-database extracts -> enriched dim_movie
    prune     activity statistics; dim_movie, fact and dim_date cascaded
    tmdb      dim_movie + stored documents + lookup answers -> cache, details,
              enriched dim_movie, unresolved ids
    publish   final dim_movie, dim_date and fact (Parquet and delimited text)

Every stage reads earlier stages' *written* output, which cuts the lineage
and means a lost executor only recomputes the stage at hand. Each stage
writes to its own folder, so no job writes to a location it reads. With
``resume`` a table that is complete and was made by the same steps from the
same files is not made again, so a build stopped after any stage finishes with
the same result, while new inputs, thresholds or switches rebuild what depends
on them. Reports are written next to the tables as one-row JSON files.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.operators import activity, catalog, details, monthly_sums, pruning, publish, quality, releases
from reelhouse.sources import delimited, sums_log
from reelhouse.sources import warehouse as store
from reelhouse.sources.tables import Inputs
from reelhouse.plans import sql_rules

@dataclass(frozen=True)
class RawInputs:
    """Raw inputs of a build. The title-database and detail inputs are optional."""

    ratings: DataFrame
    tags: DataFrame
    movies: DataFrame
    links: DataFrame
    title_basics: DataFrame | None = None
    title_ratings: DataFrame | None = None
    title_crew: DataFrame | None = None
    name_basics: DataFrame | None = None
    detail_cache: DataFrame | None = None
    detail_fetches: DataFrame | None = None

    @staticmethod
    def from_tables(spark: SparkSession, root: str) -> Inputs:
        """All inputs from a folder of Parquet tables, each opened when a stage first asks for it.

        A build without a stage therefore runs without that stage's tables.
        """
        return Inputs(spark, root)


@dataclass(frozen=True)
class Thresholds:
    min_total_ratings: int = pruning.MIN_TOTAL_RATINGS
    min_active_months: int = pruning.MIN_ACTIVE_MONTHS
    min_release_year: int | None = None


@dataclass
class StageResult:
    tables: dict[str, DataFrame] = field(default_factory=dict)
    reports: dict[str, DataFrame] = field(default_factory=dict)


class WarehouseBuild:
    """Runs and resumes the stages of one build under ``out_root``."""

    def __init__(self, spark: SparkSession, out_root: str, resume: bool = True):
        self.spark = spark
        self.out_root = out_root.rstrip("/")
        self.resume = resume

    def path(self, stage: str, table: str) -> str:
        return f"{self.out_root}/{stage}/{table}"

    def read(self, stage: str, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(stage, table))

    def write(self, stage: str, table: str, df: DataFrame, order: list[str] | None = None) -> DataFrame:
        """Write one stage table (unless it is there from the same origin), read it back."""
        self._make(self.path(stage, table), df, lambda out, to: store.write_parquet(publish.ordered_export(out, order) if order else out, to))
        return self.read(stage, table)

    def _make(self, target: str, df: DataFrame, write: Callable[[DataFrame, str], None]) -> None:
        made_from = store.origin(df) if self.resume else None
        if made_from and store.is_current(self.spark, target, made_from):
            return
        write(df, target)
        if made_from:
            store.mark_origin(self.spark, target, made_from)

    def write_all(self, stage: str, tables: dict[str, tuple[DataFrame, list[str] | None]]) -> dict[str, DataFrame]:
        """Write independent tables of a stage as concurrent Spark jobs.

        Small stage tables leave most executor slots idle when written one
        after another; submitting them together lets the scheduler overlap them.
        """
        with ThreadPoolExecutor(max_workers=max(len(tables), 1)) as pool:
            futures = {name: pool.submit(self.write, stage, name, df, order) for name, (df, order) in tables.items()}
            return {name: f.result() for name, f in futures.items()}

    def reports(self, stage: str, named: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Write several one-row reports concurrently."""
        with ThreadPoolExecutor(max_workers=max(len(named), 1)) as pool:
            futures = {name: pool.submit(self.report, stage, name, df) for name, df in named.items()}
            return {name: f.result() for name, f in futures.items()}

    def report(self, stage: str, name: str, df: DataFrame) -> DataFrame:
        """Write a one-row report as JSON and read it back."""
        target = self.path("reports", f"{stage}_{name}")
        self._make(target, df, lambda out, to: out.coalesce(1).write.mode("overwrite").json(to))
        return self.spark.read.schema(df.schema).json(target)

    # -- stages ------------------------------------------------------------

    def catalogue(self, inputs: RawInputs) -> DataFrame:
        """The base movie dimension, which needs no activity."""
        return self.write("base", "dim_movie", catalog.dim_movie_base(inputs.movies, inputs.links))

    def activity(self, inputs: RawInputs) -> DataFrame:
        """Monthly activity, which the fact, its months and monthly staging are made from."""
        return self.write("base", "activity", activity.monthly_activity(inputs.ratings, inputs.tags))

    def facts(self, act: DataFrame, dim_movie: DataFrame) -> StageResult:
        """The fact and its months, and how many rows the base tables have."""
        made = self.write_all(
            "base", {"dim_date": (activity.dim_date(act), None), "fact_movie_month": (activity.fact_from_activity(act), None)}
        )
        counts = self.report("base", "warehouse_row_counts", quality.warehouse_row_counts(dim_movie, made["dim_date"], made["fact_movie_month"]))
        return StageResult({"dim_movie": dim_movie, **made}, {"warehouse_row_counts": counts})

    def staging(self, act: DataFrame, dim_movie: DataFrame) -> DataFrame:
        return self.write("base", "monthly_staging", activity.monthly_staging(act, dim_movie), publish.PUBLISHED_ORDER["monthly_staging"])

    def base(self, inputs: RawInputs) -> StageResult:
        """Activity, both dimensions, the fact and monthly staging."""
        return self.run(inputs, stop_after="base")["base"]

    def imdb(self, dim_movie: DataFrame, inputs: RawInputs) -> StageResult:
        """The movie dimension enriched from the title database."""
        enriched = catalog.enrich_imdb(
            dim_movie, inputs.title_basics, inputs.title_ratings, inputs.title_crew, inputs.name_basics
        )
        out = self.write("imdb", "dim_movie", enriched)
        return StageResult({"dim_movie": out}, {"imdb_coverage": self.report("imdb", "imdb_coverage", quality.imdb_coverage(out))})

    def prune(
        self, dim_movie: DataFrame, dim_date: DataFrame, fact: DataFrame, thresholds: Thresholds, stats: DataFrame | None = None
    ) -> StageResult:
        """Statistics over the unpruned fact, unless they are given; kept movies cascade to fact and months."""
        if stats is None:
            stats = activity.movie_activity_stats(fact, unique=True)
        stats = self.write("prune", "movie_activity_stats", stats)
        kept = pruning.filter_active_movies(
            pruning.movies_with_activity(dim_movie, stats),
            thresholds.min_total_ratings,
            thresholds.min_active_months,
            thresholds.min_release_year,
        )
        kept_dim = self.write("prune", "dim_movie", pruning.finalize_dim_movie(kept), ["movie_key"])
        kept_fact = self.write("prune", "fact_movie_month", pruning.prune_fact(fact, kept_dim))
        kept_dates = self.write("prune", "dim_date", pruning.prune_dim_date(dim_date, kept_fact), ["month_key"])
        reports = self.reports(
            "prune",
            {
                "filter_summary": quality.filter_summary(dim_movie, fact, kept_dim, kept_fact),
                "grain_check": quality.grain_check(kept_dim, kept_dates, kept_fact),
            },
        )
        return StageResult(
            {"dim_movie": kept_dim, "fact_movie_month": kept_fact, "dim_date": kept_dates, "movie_activity_stats": stats},
            reports,
        )

    def tmdb(
        self,
        dim_movie: DataFrame,
        inputs: RawInputs,
        fetch: Callable[[int], tuple[int | None, str | None]] | None = None,
        fetch_partitions: int = 1,
        force_refresh: bool = False,
        pause_seconds: float = details.PAUSE_SECONDS,
        fetch_chunks: int = 1,
    ) -> StageResult:
        """Detail columns for the movie dimension, stored documents first.

        Answers already in the lookup log count as received; ids still
        without a usable document are looked up with ``fetch`` when one is
        given (every wanted id with ``force_refresh``), in ``fetch_chunks``
        chunks; each chunk of answers is written before it is used, and a
        rerun reads the stored chunks first, so no answered id is looked up
        twice. The merged cache is written as this build's cache table.
        """
        wanted = self.write("tmdb", "wanted_ids", details.distinct_tmdb_ids(dim_movie))
        stored = cache_rows_as_defaults(inputs.detail_cache)
        log = fetch_log_answers(inputs.detail_fetches, self.spark)
        previous = self._stored_fetches()
        if previous is not None:
            log = log.unionByName(previous)
        if fetch is not None:
            if force_refresh:
                # Ids whose earlier lookup failed are tried again.
                done = details.answers_from_log(previous).select("tmdb_id") if previous is not None else None
                misses = wanted if done is None else wanted.join(done, "tmdb_id", "left_anti")
            else:
                so_far = details.answers_from_log(log).join(wanted, "tmdb_id", "left_semi")
                have = details.upsert_detail_cache(stored, so_far).select("tmdb_id")
                misses = wanted.join(have, "tmdb_id", "left_anti")
            misses = self.write("tmdb", f"pending-{uuid.uuid4().hex[:12]}", misses)
            for chunk in range(fetch_chunks):
                # Each chunk of ids is looked up and stored as its own batch, so
                # a stop during lookups loses at most the chunk in flight.
                part = misses.where(F.pmod(F.xxhash64("tmdb_id"), F.lit(fetch_chunks)) == chunk)
                batch = self.path("tmdb", f"fetches/batch={uuid.uuid4().hex[:12]}")
                store.write_parquet(details.fetch_details(part, fetch, fetch_partitions, pause_seconds), batch)
                log = log.unionByName(self.spark.read.parquet(batch))
        answers = details.answers_from_log(log).join(wanted, "tmdb_id", "left_semi")
        cache = self.write("tmdb", "cache", details.upsert_detail_cache(stored, answers))
        side = self.write_all(
            "tmdb",
            {
                "unresolved_ids": (wanted.join(cache.select("tmdb_id"), "tmdb_id", "left_anti"), None),
                "tmdb_movies": (details.flatten_cache(cache.join(wanted, "tmdb_id", "left_semi")), None),
            },
        )
        unresolved, docs = side["unresolved_ids"], side["tmdb_movies"]
        enriched = self.write("tmdb", "dim_movie", details.enrich_tmdb(dim_movie, docs))
        return StageResult(
            {"dim_movie": enriched, "cache": cache, "tmdb_movies": docs, "unresolved_ids": unresolved},
            {"tmdb_coverage": self.report("tmdb", "tmdb_coverage", quality.tmdb_coverage(enriched))},
        )

    def _stored_fetches(self) -> DataFrame | None:
        """Lookup answers stored by earlier runs of this build (complete batches only)."""
        done = store.complete_folders(self.spark, self.path("tmdb", "fetches"))
        if not done:
            return None
        return self.spark.read.parquet(*done).select(*details.FETCH_LOG_SCHEMA.fieldNames())

    def publish(self, dim_movie: DataFrame, dim_date: DataFrame, fact: DataFrame, single_file: bool = False) -> StageResult:
        """Final tables as Parquet and as sorted delimited text, then validation."""
        final = self.write_all(
            "publish",
            {
                "dim_movie": (publish.final_dim_movie(dim_movie), None),
                "dim_date": (publish.final_dim_date(dim_date), None),
                "fact_movie_month": (publish.final_fact(fact), None),
            },
        )
        final_movie, final_date, final_fact = final["dim_movie"], final["dim_date"], final["fact_movie_month"]

        with ThreadPoolExecutor(max_workers=3) as pool:
            exports = [pool.submit(self.export, name, df, single_file) for name, df in final.items()]
            checks = self.report("publish", "validate_model", quality.validate_model(final_movie, final_date, final_fact))
            for f in exports:
                f.result()
        return StageResult(
            {"dim_movie": final_movie, "dim_date": final_date, "fact_movie_month": final_fact},
            {"validate_model": checks},
        )

    def export(self, name: str, df: DataFrame, single_file: bool = False) -> None:
        """One final table as sorted delimited text."""
        order = publish.PUBLISHED_ORDER[name]
        self._make(self.path("export", name), df, lambda out, to: store.write_csv(publish.ordered_export(out, order), to, single_file))

    # -- the whole build ---------------------------------------------------

    def run(
        self,
        inputs: RawInputs,
        thresholds: Thresholds = Thresholds(),
        with_imdb: bool = True,
        with_tmdb: bool = True,
        fetch: Callable[[int], tuple[int | None, str | None]] | None = None,
        fetch_partitions: int = 1,
        stop_after: str | None = None,
        fetch_chunks: int = 1,
        force_refresh: bool = False,
        single_file: bool = False,
        monthly: DataFrame | None = None,
    ) -> dict[str, StageResult]:
        """Run the stages in order; ``stop_after`` ends the build after a stage.

        ``force_refresh`` looks every wanted id up again, ``single_file`` exports each
        final table as one file, and ``monthly`` gives the activity where it is stored already.
        """
        results: dict[str, StageResult] = {}
        inputs = self._with_stored_rows(inputs)
        # Monthly staging and the title database need nothing of the steps that they run beside.
        with ThreadPoolExecutor(max_workers=2) as beside:
            catalogue = beside.submit(self.catalogue, inputs)
            act = monthly if monthly is not None else self.activity(inputs)
            dim_movie = catalogue.result()
            enriched = beside.submit(self.imdb, dim_movie, inputs) if with_imdb and stop_after != "base" else None
            b = results["base"] = self.facts(act, dim_movie)
            staging = beside.submit(self.staging, act, dim_movie)
            if enriched:
                results["imdb"] = enriched.result()
                dim_movie = results["imdb"].tables["dim_movie"]
            if stop_after not in ("base", "imdb"):
                p = results["prune"] = self.prune(dim_movie, b.tables["dim_date"], b.tables["fact_movie_month"], thresholds)
                dim_movie = p.tables["dim_movie"]
            if with_tmdb and stop_after not in ("base", "imdb", "prune"):
                results["tmdb"] = self.tmdb(
                    dim_movie, inputs, fetch, fetch_partitions, force_refresh=force_refresh, fetch_chunks=fetch_chunks
                )
                dim_movie = results["tmdb"].tables["dim_movie"]
            if stop_after not in ("base", "imdb", "prune", "tmdb"):
                results["publish"] = self.publish(dim_movie, p.tables["dim_date"], p.tables["fact_movie_month"], single_file)
            b.tables["monthly_staging"] = staging.result()
        return results

    def _with_stored_rows(self, inputs: RawInputs) -> RawInputs:
        """Inputs that hold rows in memory, stored under a digest of these rows.

        A rerun then recognises equal rows as it recognises unchanged files.
        """
        if not self.resume or not isinstance(inputs, RawInputs):
            return inputs
        held = {}
        for name, df in vars(inputs).items():
            if df is not None and not store.only_files(df):
                path = self.path("inputs", f"{name}-{store.content_digest(df)}")
                if not store.is_complete(self.spark, path):
                    store.write_parquet(df, path)
                held[name] = self.spark.read.schema(df.schema).parquet(path)
        return replace(inputs, **held)


def cache_rows_as_defaults(cache_rows: DataFrame | None) -> DataFrame:
    """Stored documents in the layout the cache upsert reads.

    Accepts either stored file versions (file_name, payload, modified_at) or
    a cache table written by an earlier build (tmdb_id, fetch_status,
    stored_at, source, document).
    """
    if cache_rows is None:
        return _empty_defaults()
    if "file_name" in cache_rows.columns:
        return details.detail_defaults(details.current_cache(cache_rows))
    return cache_rows.select(
        F.col("tmdb_id").alias("cache_id"),
        F.col("tmdb_id"),
        "fetch_status",
        F.col("document").alias("payload"),
        F.col("stored_at").alias("modified_at"),
    )


def _empty_defaults() -> DataFrame:
    return _empty("cache_id bigint, tmdb_id bigint, fetch_status string, payload string, modified_at timestamp")


def _empty(columns: str) -> DataFrame:
    """No rows, by a plan that looks the same in every session."""
    typed = [c.split(" ") for c in columns.split(", ")]
    return SparkSession.getActiveSession().range(0).select(*[F.lit(None).cast(t).alias(c) for c, t in typed])


def fetch_log_answers(fetches: DataFrame | None, spark: SparkSession) -> DataFrame:
    """The lookup log in its declared layout (empty when there is none)."""
    if fetches is None:
        return _empty(", ".join(f"{f.name} {f.dataType.simpleString()}" for f in details.FETCH_LOG_SCHEMA))
    return fetches.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in details.FETCH_LOG_SCHEMA.fields])


def build_warehouse(
    spark: SparkSession,
    inputs: RawInputs,
    out_root: str,
    thresholds: Thresholds = Thresholds(),
    with_imdb: bool = True,
    with_tmdb: bool = True,
    fetch: Callable[[int], tuple[int | None, str | None]] | None = None,
    fetch_partitions: int = 1,
    resume: bool = True,
    stop_after: str | None = None,
    fetch_chunks: int = 1,
    force_refresh: bool = False,
    single_file: bool = False,
) -> dict[str, StageResult]:
    """One entry point for the whole build: inputs, output root, thresholds."""
    return WarehouseBuild(spark, out_root, resume).run(
        inputs, thresholds, with_imdb, with_tmdb, fetch, fetch_partitions, stop_after, fetch_chunks, force_refresh, single_file
    )


def republish(
    spark: SparkSession,
    inputs: RawInputs,
    earlier: dict[str, StageResult],
    out_root: str,
    fetch: Callable[[int], tuple[int | None, str | None]],
    fetch_partitions: int = 1,
) -> DataFrame:
    """Publish a warehouse again with every wanted detail looked up afresh, and list what changed.

    ``earlier`` holds the stages of the release before, which stays as it is. Each
    answer is stored before it is used, ids without one are listed
    (``tmdb/unresolved_ids``), and each final table is exported as one file under
    ``out_root``. Returns :func:`releases.changed_values` of the movies, stored as ``changes``.
    """
    build = WarehouseBuild(spark, out_root, resume=False)
    kept = earlier["prune"].tables
    details_now = build.tmdb(kept["dim_movie"], inputs, fetch, fetch_partitions, force_refresh=True)
    now = build.publish(details_now.tables["dim_movie"], kept["dim_date"], kept["fact_movie_month"], single_file=True)
    changes = releases.changed_values(earlier["publish"].tables["dim_movie"], now.tables["dim_movie"])
    return build.write("publish", "changes", changes)


def published_facts(spark: SparkSession, export: str) -> DataFrame:
    """The exported fact with its month and what is most asked about its movie, read from the delimited files."""
    fact = store.read_csv_table(spark, f"{export}/fact_movie_month", schemas.FACT_TYPES)
    months = store.read_csv_table(spark, f"{export}/dim_date", {"month_key": "long", "month_start": "date"})
    about = ["movie_key", "title", "primary_genre", "release_year", "director_name", "tmdb_original_language"]
    movies = store.read_csv_table(spark, f"{export}/dim_movie", {c: schemas.DIM_MOVIE_TYPES[c] for c in about})
    return fact.join(months, "month_key").join(movies, "movie_key").select(
        "movie_key", "month_key", "month_start", *about[1:], "rating_count", "avg_rating", "tag_count"
    )


def warehouse_from_files(
    spark: SparkSession,
    locations: dict[str, str],
    out_root: str,
    fetch: Callable[[int], tuple[int | None, str | None]],
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """From raw text, gzipped and JSON files to the published files in one run; returns :func:`published_facts`.

    ``locations`` names the raw files as for ``ingest_raw``. Only wanted ids without
    a stored document are looked up with ``fetch``. Answers are stored under
    ``out_root``, so another run asks only for ids that are still without one.
    """
    from reelhouse.plans import ingest

    typed = f"{out_root.rstrip('/')}/raw"
    ingest.ingest_raw(spark, locations, typed)
    build_warehouse(spark, Inputs(spark, typed), out_root, thresholds, fetch=fetch)
    return published_facts(spark, f"{out_root.rstrip('/')}/export")


def refresh_published(
    spark: SparkSession, sums_path: str, batch: int, dim_date: DataFrame, new_ratings: DataFrame, new_tags: DataFrame, out_root: str
) -> dict[str, DataFrame]:
    """Take newly arrived events into a fact kept as a log of sums, and into its month dimension.

    Only the batch itself and stored sums are read. Movie-months that the batch
    touches change, others stay, and unseen months are added to the month
    dimension. Both tables are written as new versions under ``out_root`` (never
    over the inputs) and returned read back. Repeating a batch changes nothing.
    """
    out = out_root.rstrip("/")
    sums_log.append(monthly_sums.event_sums(new_ratings, new_tags), sums_path, batch)
    store.write_parquet(monthly_sums.fact_of_sums(sums_log.current(spark, sums_path)), f"{out}/fact_movie_month")
    store.write_parquet(activity.add_months(dim_date, new_ratings, new_tags), f"{out}/dim_date")
    return {
        "fact_movie_month": spark.read.parquet(f"{out}/fact_movie_month"),
        "dim_date": spark.read.parquet(f"{out}/dim_date"),
    }


# -- table-level entry points ----------------------------------------------
# Each builds into a fresh folder under the session's shared directory and
# returns the stage's main table read back from what was written.


def _fresh_build(spark: SparkSession, label: str) -> WarehouseBuild:
    from reelhouse.session import fresh_dir

    return WarehouseBuild(spark, fresh_dir(spark, label), resume=False)


def job_base_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Base star schema from the activity logs and catalogue; returns the fact."""
    b = _fresh_build(spark, "base-warehouse")
    return b.base(RawInputs.from_tables(spark, root)).tables["fact_movie_month"]


def job_imdb(spark: SparkSession, root: str) -> DataFrame:
    """The base movie dimension enriched from the title database."""
    b = _fresh_build(spark, "imdb")
    inputs = RawInputs.from_tables(spark, root)
    dim_movie = b.write("base", "dim_movie", catalog.dim_movie_base(inputs.movies, inputs.links))
    return b.imdb(dim_movie, inputs).tables["dim_movie"]


def imdb_from_files(spark: SparkSession, inputs: RawInputs, extracts: dict[str, str], out_root: str) -> DataFrame:
    """The base movie dimension enriched straight from the (gzipped) extract files at ``extracts``."""
    b = WarehouseBuild(spark, out_root, resume=False)
    dim_movie = b.write("base", "dim_movie", catalog.dim_movie_base(inputs.movies, inputs.links))
    read = delimited.read_extracts(spark, extracts)
    return b.imdb(dim_movie, RawInputs(None, None, inputs.movies, inputs.links, **read)).tables["dim_movie"]


def job_prune(spark: SparkSession, root: str) -> DataFrame:
    """Base warehouse, title-database enrichment and pruning; returns the fact."""
    b = _fresh_build(spark, "prune")
    return b.run(RawInputs.from_tables(spark, root), stop_after="prune")["prune"].tables["fact_movie_month"]


def job_tmdb(spark: SparkSession, root: str) -> DataFrame:
    """Detail columns for the pruned movie dimension."""
    b = _fresh_build(spark, "tmdb")
    dim = b.run(RawInputs.from_tables(spark, root), stop_after="tmdb")["tmdb"].tables["dim_movie"]
    return dim.select("movie_key", "tmdbId", "release_year", *schemas.DETAIL_COLUMNS)


def job_publish(spark: SparkSession, root: str) -> DataFrame:
    """The whole build; returns the validation report of the final tables."""
    b = _fresh_build(spark, "publish")
    return b.run(RawInputs.from_tables(spark, root))["publish"].reports["validate_model"]


def job_full_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """The whole build; returns the published movie dimension."""
    b = _fresh_build(spark, "full-warehouse")
    return b.run(RawInputs.from_tables(spark, root))["publish"].tables["dim_movie"]


def job_minimal_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Build and publish from the activity logs and catalogue alone."""
    b = _fresh_build(spark, "minimal-warehouse")
    out = b.run(RawInputs.from_tables(spark, root), with_imdb=False, with_tmdb=False)
    return out["publish"].tables["dim_movie"]


def write_warehouse(spark: SparkSession, root: str, single_file: bool = False) -> DataFrame:
    """Export the base warehouse as delimited text; rows written per table."""
    from reelhouse.session import fresh_dir

    out = fresh_dir(spark, "export")
    inputs = RawInputs.from_tables(spark, root)
    act = activity.monthly_activity(inputs.ratings, inputs.tags)
    tables = {
        "dim_movie": catalog.dim_movie_base(inputs.movies, inputs.links),
        "dim_date": activity.dim_date(act),
        "fact_movie_month": activity.fact_from_activity(act),
    }
    counts = []
    for name, df in tables.items():
        target = f"{out}/{name}"
        store.write_csv(publish.ordered_export(df, publish.PUBLISHED_ORDER[name]), target, single_file)
        counts.append(spark.read.options(**store.CSV_READ_OPTIONS).csv(target).select(F.lit(name).alias("table_name")))
    unioned = counts[0].unionByName(counts[1]).unionByName(counts[2])
    return unioned.groupBy("table_name").agg(F.count(F.lit(1)).cast("long").alias("rows"))


# -- reference SQL (DuckDB, over views named after the input tables) --------

_R = sql_rules
_ALL = f"{_R.MONTHLY_ACTIVITY_CTE}, {_R.DIM_MOVIE_BASE_CTE}, {_R.STATS_CTE}"
_FULL = f"{_ALL}, {_R.IMDB_CTE}, {_R.KEPT_ENRICHED_CTE}, {_R.CACHE_CTE}, {_R.FLAT_CTE}, {_R.FULL_TMDB_CTE}"
_FULL_DIM = _R.final_movie_select(
    "kept_tmdb", _R.IMDB_FINAL_COLUMNS + _R.DETAIL_FINAL_COLUMNS, _R.STRING_COLUMNS
)

JOB_BASE_WAREHOUSE_SQL = f"""
WITH {_R.MONTHLY_ACTIVITY_CTE}
SELECT * FROM fact
"""

JOB_IMDB_SQL = f"""
WITH {_R.DIM_MOVIE_BASE_CTE}, {_R.IMDB_CTE}
SELECT * FROM enriched
"""

JOB_PRUNE_SQL = f"""
WITH {_ALL}, {_R.IMDB_CTE}, {_R.KEPT_ENRICHED_CTE}
SELECT * FROM pruned_fact
"""

JOB_MINIMAL_WAREHOUSE_SQL = f"""
WITH {_ALL}, {_R.KEPT_BASE_CTE}
{_R.final_movie_select("kept_base", _R.BASE_FINAL_COLUMNS, _R.STRING_COLUMNS)}
"""

JOB_FULL_WAREHOUSE_SQL = f"""
WITH {_FULL}
{_FULL_DIM}
"""

JOB_TMDB_SQL = f"""
WITH {_FULL}
SELECT movie_key, tmdbId, release_year, tmdb_id, tmdb_fetch_status, {", ".join(_R.DETAIL_FINAL_COLUMNS)}
FROM kept_tmdb
"""

JOB_PUBLISH_SQL = f"""
WITH {_FULL}, final_dim AS ({_FULL_DIM})
SELECT
  CAST(0 AS BIGINT) AS duplicate_grain_rows,
  CAST(count_if(movie_key IS NULL) AS BIGINT) AS null_movie_keys,
  CAST(count_if(month_key IS NULL) AS BIGINT) AS null_month_keys,
  CAST(count_if(movie_key IS NULL OR movie_key NOT IN (SELECT movie_key FROM final_dim)) AS BIGINT) AS orphan_movie_keys,
  CAST(count_if(month_key IS NULL OR month_key NOT IN (SELECT month_key FROM pruned_months)) AS BIGINT) AS orphan_month_keys,
  CAST(count_if(rating_count < 0) AS BIGINT) AS negative_rating_counts,
  CAST(count_if(tag_count < 0) AS BIGINT) AS negative_tag_counts,
  CAST(count_if(avg_rating < 0.5) AS BIGINT) AS ratings_below_min,
  CAST(count_if(avg_rating > 5.0) AS BIGINT) AS ratings_above_max,
  (SELECT CAST(count_if(title IS NULL OR title = '') AS BIGINT) FROM final_dim) AS missing_titles,
  (SELECT CAST(count_if(primary_genre IS NULL OR primary_genre = '') AS BIGINT) FROM final_dim) AS missing_primary_genres,
  (SELECT CAST(count(*) AS BIGINT) FROM final_dim) AS movie_rows,
  (SELECT CAST(count(*) AS BIGINT) FROM pruned_months) AS date_rows,
  CAST(count(*) AS BIGINT) AS fact_rows
FROM pruned_fact
"""

WRITE_WAREHOUSE_SQL = f"""
WITH {_R.MONTHLY_ACTIVITY_CTE}, {_R.DIM_MOVIE_BASE_CTE}
SELECT 'dim_movie' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM dim_movie
UNION ALL SELECT 'dim_date', CAST(count(DISTINCT month_start) AS BIGINT) FROM activity
UNION ALL SELECT 'fact_movie_month', CAST(count(*) AS BIGINT) FROM fact
"""
