"""The streamed and the incrementally refreshed fact equal the batch fact."""

import os

from reelhouse import schemas
from reelhouse.operators import activity, monthly_sums
from reelhouse.plans import jobs
from reelhouse.sources import sums_log
from reelhouse.streaming import fact_stream

DAY = 86400
BASE = 978307200  # 2001-01-01T00:00Z


def events(spark):
    """Made-up rating and tag events, with late and repeated rows."""
    r = [(u, m, (u % 10 + 1) / 2.0, BASE + (u * 7 + m) * 11 * DAY) for u in range(40) for m in (1, 2, 3)]
    r += [r[0], r[0], (5, 1, None, BASE), (6, 2, float("nan"), BASE + 400 * DAY), (7, 3, 4.5, BASE - 90 * DAY)]
    t = [(u, m, "tag", BASE + (u * 5 + m) * 13 * DAY) for u in range(12) for m in (1, 4)] + [(1, 4, None, BASE)]
    ratings = spark.createDataFrame(r, schemas.RATINGS)
    tags = spark.createDataFrame(t, schemas.TAGS)
    return ratings, tags


def test_stream_with_restart_equals_batch_fact(spark, tmp_path):
    ratings, tags = events(spark)
    r_dir, t_dir = str(tmp_path / "in_r"), str(tmp_path / "in_t")
    for k in range(3):
        ratings.where(f"pmod(userId, 3) = {k}").coalesce(1).write.mode("append").parquet(r_dir)
        tags.where(f"pmod(userId, 3) = {k}").coalesce(1).write.mode("append").parquet(t_dir)
    table, ckpt = str(tmp_path / "fact"), str(tmp_path / "ckpt")

    def run():
        rs = spark.readStream.schema(schemas.RATINGS).option("maxFilesPerTrigger", 1).parquet(r_dir)
        ts = spark.readStream.schema(schemas.TAGS).option("maxFilesPerTrigger", 1).parquet(t_dir)
        q = fact_stream.start_fact_stream(rs, ts, table, ckpt)
        q.processAllAvailable()
        q.stop()

    run()
    extra = spark.createDataFrame([(99, 1, 5.0, BASE - 400 * DAY)], schemas.RATINGS)
    extra.coalesce(1).write.mode("append").parquet(r_dir)
    run()  # restart from the checkpoint: only the new file is read
    streamed = fact_stream.read_fact(spark, table)
    expected = activity.fact_movie_month(ratings.unionByName(extra), tags)
    assert sorted(streamed.collect()) == sorted(expected.select(*streamed.columns).collect())
    assert os.path.isdir(ckpt)
    fact_stream.compact_fact(spark, table, str(tmp_path / "compacted"))
    assert sorted(fact_stream.read_fact(spark, str(tmp_path / "compacted")).collect()) == sorted(streamed.collect())


def test_replayed_batch_changes_nothing_and_keys_stay_unique(spark, tmp_path):
    ratings, tags = events(spark)
    table = str(tmp_path / "fact")
    for number, part in ((0, "userId < 20"), (1, "userId >= 20"), (1, "userId >= 20")):
        sums_log.append(monthly_sums.event_sums(ratings.where(part), tags.where(part)), table, number)
    sums = sums_log.current(spark, table)
    assert sums.count() == sums.select("movie_key", "month_key").distinct().count()
    fact = fact_stream.read_fact(spark, table)
    assert sorted(fact.collect()) == sorted(activity.fact_movie_month(ratings, tags).select(*fact.columns).collect())


def test_runs_merge_and_a_late_event_writes_only_its_own_sums(spark, tmp_path):
    ratings, tags = events(spark)
    log = str(tmp_path / "log")
    for k in range(10):
        part = f"pmod(userId, 10) = {k}"
        sums_log.append(monthly_sums.event_sums(ratings.where(part), tags.where(part)), log, k)
    assert [(r.first, r.last, r.level) for r in sums_log.live_runs(spark, log)] == [(0, 7, 1), (8, 8, 0), (9, 9, 0)]
    late = spark.createDataFrame([(99, 2, 5.0, BASE - 400 * DAY)], schemas.RATINGS)
    sums_log.append(monthly_sums.event_sums(late, tags.limit(0)), log, 10)
    assert spark.read.parquet(sums_log.live_runs(spark, log)[-1].folder).count() == 1
    expected = monthly_sums.event_sums(ratings.unionByName(late), tags)
    columns = expected.columns
    assert sorted(map(str, sums_log.current(spark, log).select(*columns).collect())) == sorted(map(str, expected.collect()))
    two = spark.createDataFrame([(2,), (77,)], "movie_key long")
    one_movie = sums_log.current(spark, log, movies=two).select(*columns).collect()
    assert sorted(map(str, one_movie)) == sorted(map(str, expected.where("movie_key = 2").collect()))
    before = sums_log.current(spark, log, before=3).select(*columns).collect()
    first = "pmod(userId, 10) < 3"
    assert sorted(map(str, before)) == sorted(map(str, monthly_sums.event_sums(ratings.where(first), tags.where(first)).collect()))


def test_sums_that_are_taken_away_leave_no_trace(spark):
    ratings, tags = events(spark)
    theirs = monthly_sums.event_sums(ratings.where("userId % 3 = 0"), tags.where("userId % 3 = 0"))
    left = monthly_sums.add_up(monthly_sums.event_sums(ratings, tags).unionByName(monthly_sums.taken_away(theirs)))
    fact = activity.fact_from_activity(monthly_sums.activity_of_sums(left))
    expected = activity.fact_movie_month(ratings.where("userId % 3 <> 0"), tags.where("userId % 3 <> 0"))
    assert sorted(map(str, fact.collect())) == sorted(map(str, expected.collect()))


def test_refresh_reads_stored_sums_and_adds_months(spark, tmp_path):
    ratings, tags = events(spark)
    old, new = "userId < 30", "userId >= 30"
    sums, out = str(tmp_path / "sums"), str(tmp_path / "new")
    sums_log.append(monthly_sums.event_sums(ratings.where(old), tags.where("userId < 8")), sums, 0)
    months = activity.dim_date(activity.monthly_activity(ratings.where(old), tags.where("userId < 8")))
    for _ in range(2):  # the second time changes nothing
        refreshed = jobs.refresh_published(spark, sums, 1, months, ratings.where(new), tags.where("userId >= 8"), out)
    expected = activity.monthly_activity(ratings, tags)
    assert sorted(map(str, refreshed["fact_movie_month"].collect())) == sorted(map(str, activity.fact_from_activity(expected).collect()))
    assert sorted(refreshed["dim_date"].collect()) == sorted(activity.dim_date(expected).collect())


def test_a_single_run_is_read_without_adding_it_up_again(spark, tmp_path):
    log = str(tmp_path / "log")
    sums = monthly_sums.event_sums(*events(spark))
    sums_log.append(sums, log, 0)
    read = sums_log.current(spark, log)
    assert sorted(map(str, read.collect())) == sorted(map(str, sums.select(*read.columns).collect()))
    assert "Exchange" not in read._jdf.queryExecution().executedPlan().toString()
