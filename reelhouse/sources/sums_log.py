"""Monthly sums kept as a log of runs that add up to the present state.

    <path>/run=<first>-<last>-<level>/bucket=<k>/*.parquet

A batch of events, however late they are, only writes its own sums: one small
run. Whenever ``FAN`` runs of a level have gathered, they are added up into one
run of the next level, so a reader adds up few runs and every row is written
again only as often as there are levels. Movies are dealt to buckets, so the
sums of a few movies are read from a few files.

Runs are numbered by batch. Writing a batch again replaces its run, which makes
repeats harmless. A longer run takes the place of those that it covers; these
stay on disk for readers that began earlier, until someone clears them away.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.monthly_sums import SUMS, add_up, with_events
from reelhouse.sources import warehouse as store

#: So many runs of a level are merged into one of the next.
FAN = 8
BUCKETS = 16
_TABLE = "movie_key bigint, month_key bigint, rating_rows bigint, rating_sum double, rated bigint, tag_rows bigint, bucket int"


@dataclass(frozen=True)
class Run:
    first: int
    last: int
    level: int
    folder: str


def live_runs(spark: SparkSession, path: str, before: int | None = None) -> list[Run]:
    """The runs that together hold every batch once, of all batches or those below ``before``."""
    found = [Run(*map(int, f.rsplit("=", 1)[1].split("-")), f) for f in store.complete_folders(spark, path)]
    chosen: list[Run] = []
    for run in sorted(found, key=lambda r: (r.first, -r.last, -r.level)):
        if (before is None or run.last < before) and (not chosen or run.first > chosen[-1].last):
            chosen.append(run)
    return chosen


def _bucket(movie_key: str):
    return F.pmod(F.xxhash64(movie_key), F.lit(BUCKETS)).cast("int")


def _write(sums: DataFrame, path: str, first: int, last: int, level: int) -> None:
    rows = sums.select("movie_key", "month_key", *SUMS, _bucket("movie_key").alias("bucket"))
    # Buckets go to few files each, and a large one to several.
    ordered = rows.hint("rebalance", "bucket").sortWithinPartitions("bucket", "movie_key", "month_key")
    ordered.write.mode("overwrite").partitionBy("bucket").parquet(f"{path}/run={first}-{last}-{level}")


def _read(spark: SparkSession, path: str, runs: list[Run]) -> DataFrame:
    if not runs:
        return spark.createDataFrame([], _TABLE)
    # One reader for all runs: their folders differ in the run's name only.
    return spark.read.schema(_TABLE).option("basePath", path).parquet(*[r.folder for r in runs])


def append(sums: DataFrame, path: str, batch: int) -> None:
    """Add one batch's sums, one row per movie and month, to the log.

    Earlier runs are merged first where enough of them have gathered. The batch
    itself is not, so it can still be replaced.
    """
    spark = sums.sparkSession
    while True:
        newest = live_runs(spark, path, before=batch)[-FAN:]
        if len(newest) < FAN or len({r.level for r in newest}) > 1:
            break
        _write(add_up(_read(spark, path, newest)), path, newest[0].first, newest[-1].last, newest[0].level + 1)
    _write(sums, path, batch, batch, 0)


def batch_sums(spark: SparkSession, path: str, batch: int) -> DataFrame:
    """What one batch wrote."""
    return spark.read.schema(_TABLE).parquet(f"{path}/run={batch}-{batch}-0").select("movie_key", "month_key", *SUMS)


def current(spark: SparkSession, path: str, before: int | None = None, movies: DataFrame | None = None) -> DataFrame:
    """One row of sums per movie and month, over all batches or those below ``before``.

    With ``movies`` (a ``movie_key`` column), only theirs, read from their buckets.
    """
    runs = live_runs(spark, path, before)
    rows = _read(spark, path, runs)
    if movies is not None:
        wanted = [b[0] for b in movies.select(_bucket("movie_key")).distinct().collect()]  # at most BUCKETS
        rows = rows.where(F.col("bucket").isin(wanted)).join(movies.select("movie_key").distinct(), "movie_key", "left_semi")
    # A run has one row per movie and month, so a single one is added up already.
    return with_events(rows.select("movie_key", "month_key", *SUMS)) if len(runs) == 1 else add_up(rows)


def rewrite(sums: DataFrame, path: str, last: int) -> None:
    """Make ``sums`` the whole state up to batch ``last``, in place of all runs so far."""
    top = max((r.level for r in live_runs(sums.sparkSession, path)), default=0)
    _write(sums, path, 0, last, top + 1)
