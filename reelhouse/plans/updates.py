"""A published warehouse that takes in changes as new versions.

It takes in batches of ratings and tags, new extracts of the title database, and
requests to forget users. Everything lies under one root:

    events/<name>/{ratings,tags}.parquet   the stored history
    sums-<number>/                         its monthly sums, a log of runs (``sources.sums_log``)
    versions/version=<number>              what a change made anew, laid out as in ``plans.jobs``

A version's ``contents`` table names the folder of each of its tables, its own
or that of an earlier version where nothing changed, and is written last. So
readers never see half a version, a change that stopped halfway starts over
from the last complete one, and a change that is already in changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators import activity, activity_state, monthly_sums, pruning, publish, quality, snapshots
from reelhouse.plans.jobs import RawInputs, StageResult, Thresholds, WarehouseBuild
from reelhouse.sources import sums_log
from reelhouse.sources import warehouse as store

#: The published tables.
_MAIN_TABLES = ("dim_movie", "dim_date", "fact_movie_month")
_EXTRACTS = ("title_basics", "title_ratings", "title_crew", "name_basics")


@dataclass
class _Version:
    """One version: its build, the folders of its tables and reports, and those of the event batches that it holds."""

    number: int
    build: WarehouseBuild
    folders: dict[str, str] = field(default_factory=dict)
    batches: dict[str, str] = field(default_factory=dict)

    def read(self, name: str) -> DataFrame:
        return self.build.spark.read.parquet(self.folders[name])

    def write(self, name: str, df: DataFrame) -> DataFrame:
        stage, table = name.split("/")
        self.folders[name] = self.build.path(stage, table)
        return self.build.write(stage, table, df)

    def keep(self, stage: str, result: StageResult) -> StageResult:
        """Note the tables and reports that a stage of the build wrote."""
        self.folders |= {f"{stage}/{table}": self.build.path(stage, table) for table in result.tables}
        self.folders |= {f"reports/{name}": self.build.path("reports", f"{stage}_{name}") for name in result.reports}
        return result

    def complete(self) -> None:
        rows = [("table", *x) for x in self.folders.items()] + [("batch", *x) for x in self.batches.items()]
        store.write_parquet(self.build.spark.createDataFrame(rows, "kind string, name string, folder string"), self._contents)

    @property
    def _contents(self) -> str:
        return f"{self.build.out_root}/contents"

    def load(self) -> _Version | None:
        """This version as it was completed, if it was."""
        if not store.is_complete(self.build.spark, self._contents):
            return None
        for kind, name, folder in self.build.spark.read.parquet(self._contents).collect():
            (self.folders if kind == "table" else self.batches)[name] = folder
        return self

    def events(self, table: str) -> DataFrame:
        """The whole stored history of ``ratings`` or ``tags``."""
        return self.build.spark.read.parquet(*[f"{folder}/{table}.parquet" for folder in sorted(set(self.batches.values()))])


def _version(spark: SparkSession, root: str, number: int) -> _Version:
    return _Version(number, WarehouseBuild(spark, f"{root}/versions/version={number}", resume=False))


def _newest(spark: SparkSession, root: str) -> _Version | None:
    """The newest complete version."""
    found, number = None, 0
    while version := _version(spark, root, number).load():
        found, number = version, number + 1
    return found


def _next(spark: SparkSession, root: str, old: _Version) -> _Version:
    """The version after ``old``, with the same tables until it writes its own."""
    new = _version(spark, root, old.number + 1)
    new.folders, new.batches = dict(old.folders), dict(old.batches)
    return new


def _result(version: _Version, **changes: DataFrame) -> StageResult:
    reports = {
        name.split("/")[1]: version.build.spark.read.json(folder)
        for name, folder in version.folders.items()
        if name.startswith("reports/")
    }
    return StageResult({name: version.read(f"publish/{name}") for name in _MAIN_TABLES} | changes, reports)


def published(spark: SparkSession, root: str) -> StageResult:
    """The published tables of the newest version, the movies that entered and left with it, and its reports."""
    newest = _newest(spark, root.rstrip("/"))
    return _result(newest, **{name: newest.read(f"prune/{name}") for name in ("entered_movies", "left_movies")})


def _store_events(spark: SparkSession, folder: str, ratings: DataFrame, tags: DataFrame) -> list[DataFrame]:
    store.write_parquet(ratings, f"{folder}/ratings.parquet")
    store.write_parquet(tags, f"{folder}/tags.parquet")
    return [spark.read.parquet(f"{folder}/{table}.parquet") for table in ("ratings", "tags")]


def publish_first(
    spark: SparkSession,
    root: str,
    batch: str,
    inputs: RawInputs,
    thresholds: Thresholds = Thresholds(),
    with_tmdb: bool = True,
) -> StageResult:
    """Build and publish the first version from ``inputs``, and keep its events as the history's first batch."""
    root = root.rstrip("/")
    if _newest(spark, root) is None:
        new = _version(spark, root, 0)
        new.batches[batch], new.folders["sums"] = f"{root}/events/{batch}", f"{root}/sums-0"
        events = _store_events(spark, new.batches[batch], inputs.ratings, inputs.tags)
        sums_log.append(monthly_sums.event_sums(*events), new.folders["sums"], 0)
        monthly = monthly_sums.activity_of_sums(sums_log.current(spark, new.folders["sums"]))
        new.write("imdb/digests", snapshots.title_digests(*[getattr(inputs, name) for name in _EXTRACTS]))
        stages = new.build.run(inputs, thresholds, with_tmdb=with_tmdb, monthly=monthly)
        for stage, result in stages.items():
            new.keep(stage, result)
        new.write("prune/activity_state", activity_state.state_of(stages["base"].tables["fact_movie_month"]))
        new.write("prune/entered_movies", stages["prune"].tables["dim_movie"].select("movie_key").distinct())
        new.write("prune/left_movies", stages["prune"].tables["dim_movie"].select("movie_key").limit(0))
        new.complete()
    return published(spark, root)


def take_in(
    spark: SparkSession,
    root: str,
    batch: str,
    ratings: DataFrame,
    tags: DataFrame,
    detail_fetches: DataFrame | None = None,
    thresholds: Thresholds = Thresholds(),
) -> StageResult:
    """Add one named batch of events to the published warehouse, as a new version.

    Only the batch and stored sums are read, never the history. The pruning rules
    then run over the whole fact, so a movie that has enough activity only now
    enters with its whole history, and its details come from the stored
    documents or ``detail_fetches``. A batch that the warehouse already holds
    changes nothing.
    """
    root = root.rstrip("/")
    old = _newest(spark, root)
    if batch not in old.batches:
        new = _next(spark, root, old)
        new.batches[batch] = f"{root}/events/{batch}"
        arrived = _store_events(spark, new.batches[batch], ratings, tags)
        sums_log.append(monthly_sums.event_sums(*arrived), new.folders["sums"], new.number)
        _publish_events(old, new, _state_after(old, new), detail_fetches, thresholds)
    return published(spark, root)


def forget_users(spark: SparkSession, root: str, users: DataFrame, thresholds: Thresholds = Thresholds()) -> StageResult:
    """Remove all events of the users in ``userId`` from the history and from every published figure.

    Their sums are taken away from the stored ones, and the history is written
    anew without them. Movies that no longer have enough activity leave
    (``left_movies``). ``outdated_folders`` lists what still holds these users'
    events; delete these folders when nobody reads the earlier versions any
    more. Users without events change nothing.
    """
    root = root.rstrip("/")
    old = _newest(spark, root)
    # Stored once: each of the joins below would find the users again, and could not tell that they are few.
    asked = store.stored(users.select(F.col("userId").cast("long")).where("userId is not null").distinct(), "asked-users")
    history = {table: old.events(table) for table in ("ratings", "tags")}
    theirs = [events.join(asked, "userId", "left_semi") for events in history.values()]
    gone = store.stored(monthly_sums.event_sums(*theirs), "forgotten")
    if gone.isEmpty():
        nothing = _outdated(spark, [])
        return _result(old, entered_movies=old.read("prune/entered_movies").limit(0), left_movies=old.read("prune/left_movies").limit(0), outdated_folders=nothing)

    new = _next(spark, root, old)
    kept = f"{root}/events/without-forgotten-{new.number}"
    _store_events(spark, kept, *[events.join(asked, "userId", "left_anti") for events in history.values()])
    new.batches = dict.fromkeys(old.batches, kept)
    new.folders["sums"] = f"{root}/sums-{new.number}"
    sums = sums_log.current(spark, old.folders["sums"], before=new.number)
    sums_log.rewrite(monthly_sums.add_up(sums.unionByName(monthly_sums.taken_away(gone))), new.folders["sums"], new.number)
    _publish_events(old, new, None, None, thresholds)
    before = [old.folders["sums"], *old.batches.values(), *(_version(spark, root, n).build.out_root for n in range(new.number))]
    return StageResult(published(spark, root).tables | {"outdated_folders": _outdated(spark, before)}, published(spark, root).reports)


def _outdated(spark: SparkSession, folders: list[str]) -> DataFrame:
    return spark.createDataFrame([(f,) for f in sorted(set(folders))], "folder string")


def _state_after(old: _Version, new: _Version) -> DataFrame:
    """The movies' activity after the newest batch, from the state before it and the movie-months that it touches."""
    spark, path = new.build.spark, new.folders["sums"]
    batch = sums_log.batch_sums(spark, path, new.number)
    stored = sums_log.current(spark, path, before=new.number, movies=batch)
    before = stored.join(batch.select("movie_key", "month_key"), ["movie_key", "month_key"], "left_semi")
    after = monthly_sums.add_up(before.unionByName(batch))
    changed = activity_state.change(monthly_sums.fact_of_sums(before), monthly_sums.fact_of_sums(after))
    return activity_state.merged(old.read("prune/activity_state"), changed)


def _publish_events(
    old: _Version, new: _Version, state: DataFrame | None, detail_fetches: DataFrame | None, thresholds: Thresholds
) -> None:
    """Publish ``new`` from the sums up to its number, the enriched movies that it has and the movies' activity."""
    sums = sums_log.current(new.build.spark, new.folders["sums"], before=new.number + 1)
    fact = new.write("base/fact_movie_month", monthly_sums.fact_of_sums(sums))
    months = new.write("base/dim_date", activity.dim_date_from_fact(fact))
    state = new.write("prune/activity_state", activity_state.state_of(fact) if state is None else state)
    stats = activity_state.statistics(state)
    kept = new.keep("prune", new.build.prune(new.read("imdb/dim_movie"), months, fact, thresholds, stats))
    _publish(old, new, kept.tables["dim_movie"], detail_fetches)


def _publish(old: _Version, new: _Version, kept: DataFrame, detail_fetches: DataFrame | None) -> None:
    """Final tables of the kept movies with their details, and which movies entered or left."""
    keys, before = kept.select("movie_key").distinct(), old.read("prune/dim_movie").select("movie_key").distinct()
    new.write("prune/entered_movies", keys.join(before, "movie_key", "left_anti"))
    new.write("prune/left_movies", before.join(keys, "movie_key", "left_anti"))
    movies = kept
    if "tmdb/cache" in old.folders:
        stored = RawInputs(None, None, None, None, detail_cache=old.read("tmdb/cache"), detail_fetches=detail_fetches)
        movies = new.keep("tmdb", new.build.tmdb(kept, stored)).tables["dim_movie"]
    if new.folders["prune/fact_movie_month"] != old.folders["prune/fact_movie_month"]:
        new.keep("publish", new.build.publish(movies, new.read("prune/dim_date"), new.read("prune/fact_movie_month")))
    else:
        final = new.write("publish/dim_movie", publish.final_dim_movie(movies))
        new.build.export("dim_movie", final)
        checks = quality.validate_model(final, new.read("publish/dim_date"), new.read("publish/fact_movie_month"))
        new.keep("publish", StageResult({}, {"validate_model": new.build.report("publish", "validate_model", checks)}))
    new.complete()


def take_in_titles(
    spark: SparkSession, root: str, extracts: dict[str, DataFrame], thresholds: Thresholds = Thresholds()
) -> StageResult:
    """Take newly delivered title-database extracts into the published movies, as a new version.

    ``extracts`` holds the four whole extracts by name. Rows are compared with the
    delivery before by their hashes, and only movies that a change touches are
    enriched again. ``changed_movies`` returns the published rows that are new or
    differ from the version before, with their new values. Fact and months are
    written again only if a movie enters or leaves. Equal extracts change
    nothing.
    """
    root = root.rstrip("/")
    old = _newest(spark, root)
    # Stored once: gzipped text would be read by one task, and by each step again.
    delivered = [store.stored(extracts[name], name.replace("_", "-")) for name in _EXTRACTS]
    digests = snapshots.title_digests(*delivered)
    changed = store.stored(snapshots.changed_keys(old.read("imdb/digests"), digests), "changed-titles")
    if changed.isEmpty():
        return _result(old, changed_movies=old.read("publish/dim_movie").limit(0))

    new = _next(spark, root, old)
    new.write("imdb/digests", digests)
    enriched = old.read("imdb/dim_movie")
    touched = store.stored(snapshots.touched_movies(enriched, changed), "touched-movies")
    movies = new.write("imdb/dim_movie", snapshots.enrich_again(old.read("base/dim_movie"), enriched, touched, *delivered))
    new.keep("imdb", StageResult({}, {"imdb_coverage": new.build.report("imdb", "imdb_coverage", quality.imdb_coverage(movies))}))

    active = pruning.filter_active_movies(
        pruning.movies_with_activity(movies, old.read("prune/movie_activity_stats")),
        thresholds.min_total_ratings,
        thresholds.min_active_months,
        thresholds.min_release_year,
    )
    kept = new.write("prune/dim_movie", pruning.finalize_dim_movie(active))
    keys, before = kept.select("movie_key").distinct(), old.read("prune/dim_movie").select("movie_key").distinct()
    if not keys.exceptAll(before).isEmpty() or not before.exceptAll(keys).isEmpty():
        fact = new.write("prune/fact_movie_month", pruning.prune_fact(old.read("base/fact_movie_month"), kept))
        new.write("prune/dim_date", pruning.prune_dim_date(old.read("base/dim_date"), fact))
    _publish(old, new, kept, None)
    now = new.read("publish/dim_movie").join(touched, "movie_key", "left_semi")
    return _result(new, changed_movies=now.exceptAll(old.read("publish/dim_movie").select(*now.columns)))
