"""The staged build: outputs, resume and reruns."""

import os

from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.plans import jobs
from tests.conftest import data_dir


def marker_time(build, stage, table):
    return os.path.getmtime(os.path.join(build.path(stage, table), "_SUCCESS"))


def test_resume_skips_completed_stages_and_matches_a_fresh_build(spark, tmp_path):
    inputs = jobs.RawInputs.from_tables(spark, data_dir("sf0.001"))
    out = str(tmp_path / "build")
    build = jobs.WarehouseBuild(spark, out, resume=True)
    build.run(inputs, stop_after="prune")
    assert not os.path.exists(build.path("publish", "dim_movie"))
    stamp = marker_time(build, "prune", "fact_movie_month")
    resumed = jobs.WarehouseBuild(spark, out, resume=True).run(inputs)
    assert marker_time(build, "prune", "fact_movie_month") == stamp
    fresh = jobs.WarehouseBuild(spark, str(tmp_path / "fresh"), resume=False).run(inputs)
    for table in ("dim_movie", "dim_date", "fact_movie_month"):
        a = resumed["publish"].tables[table]
        b = fresh["publish"].tables[table]
        assert sorted(a.collect()) == sorted(b.collect()), table
    for folder in ("base", "imdb", "prune", "tmdb", "publish", "export", "reports"):
        assert os.path.isdir(os.path.join(out, folder))
    checks = resumed["publish"].reports["validate_model"].first()
    assert (checks.duplicate_grain_rows, checks.orphan_movie_keys, checks.orphan_month_keys) == (0, 0, 0)


def test_minimal_build_has_only_base_columns(spark, tmp_path):
    inputs = jobs.RawInputs.from_tables(spark, data_dir("sf0.001"))
    out = jobs.build_warehouse(spark, inputs, str(tmp_path / "min"), with_imdb=False, with_tmdb=False)
    assert out["publish"].tables["dim_movie"].columns == [
        "movie_key", "movie_id", "title", "primary_genre", "genres", "release_year", "imdbId", "tmdbId",
    ]
    assert "imdb" not in out and "tmdb" not in out


def test_rerun_follows_thresholds_and_inputs(spark, tmp_path):
    """The events are made up for the test."""
    def events(rows):
        spark.createDataFrame(rows, "userId long, movieId long, rating double, timestamp long").write.mode("overwrite").parquet(f"{tmp_path}/in/ratings.parquet")

    month = 31 * 86400
    spark.createDataFrame([], "userId long, movieId long, tag string, timestamp long").write.parquet(f"{tmp_path}/in/tags.parquet")
    spark.createDataFrame([(1, "A (1999)", "Drama"), (2, "B", None)], "movieId long, title string, genres string").write.parquet(f"{tmp_path}/in/movies.parquet")
    spark.createDataFrame([(1, "5", "7")], "movieId long, imdbId string, tmdbId string").write.parquet(f"{tmp_path}/in/links.parquet")
    events([(u, 1, 4.0, u * month) for u in range(20)] + [(1, 2, 3.0, 5), (1, 2, 3.0, month)])

    def build(least):
        inputs = jobs.RawInputs.from_tables(spark, f"{tmp_path}/in")
        out = jobs.build_warehouse(spark, inputs, f"{tmp_path}/out", jobs.Thresholds(least), with_imdb=False, with_tmdb=False)
        tables = out["publish"].tables
        return sorted(x.movie_key for x in tables["dim_movie"].collect()), tables["fact_movie_month"].count()

    assert build(20) == ([1], 20)
    stamp = os.path.getmtime(f"{tmp_path}/out/base/activity/_SUCCESS")
    assert build(2) == ([1, 2], 22)
    assert os.path.getmtime(f"{tmp_path}/out/base/activity/_SUCCESS") == stamp
    events([(u, 2, 4.0, u * month) for u in range(3)])
    assert build(2) == ([2], 3)


def test_from_raw_files_to_published_files(spark, tmp_path):
    """Files and the detail service are made up for the test; the service fails at first for one movie."""
    def write(name, text):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text, encoding="utf-8")
        return str((tmp_path / name).parent)

    ratings = "".join(f"{u},{m},4.0,{u * 31 * 86400}\n" for u in range(20) for m in (1, 2, 3))
    where = {
        "ratings": write("r/ratings.csv", "userId,movieId,rating,timestamp\n" + ratings),
        "tags": write("t/tags.csv", "userId,movieId,tag,timestamp\n"),
        "movies": write("m/movies.csv", 'movieId,title,genres\n1,"One, ""The"" (1999)",Drama\n2,Two,\n3, Three ,War\n'),
        "links": write("l/links.csv", "movieId,imdbId,tmdbId\n1,0000001,11\n2,,22\n3,,33\n"),
        "title_basics": write("tb/a.tsv", "tconst\ttitleType\tprimaryTitle\toriginalTitle\tisAdult\tstartYear\tendYear\truntimeMinutes\tgenres\n"),
        "title_ratings": write("tr/a.tsv", "tconst\taverageRating\tnumVotes\n"),
        "title_crew": write("tc/a.tsv", "tconst\tdirectors\twriters\ntt0000001\tnm5\t\\N\n"),
        "name_basics": write("n/a.tsv", "nconst\tprimaryName\tbirthYear\tdeathYear\tprimaryProfession\tknownForTitles\nnm5\tAda Made\t\\N\t\\N\t\t\n"),
        "detail_cache": write("d/11.json", '{"original_language": "de"}'),
    }
    calls, down = tmp_path / "calls", tmp_path / "down"
    calls.mkdir()
    down.touch()

    def fetch(tmdb_id):
        (calls / f"{tmdb_id}-{len(list(calls.iterdir()))}").touch()
        return (503, None) if tmdb_id == 33 and down.exists() else (200, '{"original_language": "fr"}')

    def run():
        rows = jobs.warehouse_from_files(spark, where, str(tmp_path / "out"), fetch).collect()
        assert len(rows) == 60
        return {(x.title, x.director_name, x.tmdb_original_language) for x in rows}

    assert run() == {('One, "The" (1999)', "Ada Made", "de"), ("Two", None, "fr"), (" Three ", None, None)}
    down.unlink()
    assert run() == {('One, "The" (1999)', "Ada Made", "de"), ("Two", None, "fr"), (" Three ", None, "fr")}
    assert sorted(p.name.split("-")[0] for p in calls.iterdir()) == ["22", "33", "33"]


def test_rerun_tells_rows_in_memory_and_wide_steps_apart(spark, tmp_path):
    """The rows are made up for the test."""
    def inputs(rating):
        return jobs.RawInputs(
            spark.createDataFrame([(u, 1, rating, u * 31 * 86400) for u in range(3)], schemas.RATINGS),
            spark.createDataFrame([], schemas.TAGS),
            spark.createDataFrame([(1, "A", "Drama")], schemas.MOVIES),
            spark.createDataFrame([], schemas.LINKS),
        )

    def build(rating):
        out = jobs.build_warehouse(spark, inputs(rating), f"{tmp_path}/out", jobs.Thresholds(1), with_imdb=False, with_tmdb=False)
        return {x.avg_rating for x in out["publish"].tables["fact_movie_month"].collect()}

    assert build(4.0) == {4.0}
    stamp = os.path.getmtime(f"{tmp_path}/out/base/activity/_SUCCESS")
    assert build(4.0) == {4.0} and os.path.getmtime(f"{tmp_path}/out/base/activity/_SUCCESS") == stamp
    assert build(2.5) == {2.5}

    made = jobs.WarehouseBuild(spark, f"{tmp_path}/wide")
    for last in (1, 2):
        wide = spark.range(1).select(*[F.lit(last if k == 30 else 0).alias(f"c{k}") for k in range(40)])
        assert made.write("a", "wide", wide).first().c30 == last
