"""A published warehouse that takes in changes equals one built anew. Rows are made up for the tests."""

import os

from reelhouse import schemas
from reelhouse.plans import jobs, updates

DAY = 86400
BASE = 978307200  # 2001-01-01T00:00Z


def inputs(spark, ratings, tags):
    movies = spark.createDataFrame([(m, f"Film {m} (1999)", "Drama") for m in (1, 2, 3)], schemas.MOVIES)
    links = spark.createDataFrame([(m, str(m), str(m)) for m in (1, 2, 3)], schemas.LINKS)
    extracts = ("title_basics", "title_ratings", "title_crew", "name_basics")
    columns = {n: getattr(schemas, f"{n.upper()}_COLUMNS") for n in extracts}
    empty = {n: spark.createDataFrame([], ", ".join(f"{c} string" for c in columns[n])) for n in extracts}
    log = spark.sql("SELECT 2L AS tmdb_id, timestamp'2024-10-01' AS fetched_at, 200 AS http_status, '{\"title\": \"Two\"}' AS body")
    return jobs.RawInputs(ratings, tags, movies, links, **empty, detail_fetches=log)


def test_batches_add_up_to_a_full_build_and_count_once(spark, tmp_path):
    r = [(u, m, 3.0 + u % 3 / 2, BASE + u * 9 * DAY) for m, n in ((1, 30), (2, 25), (3, 5)) for u in range(n)]
    ratings = spark.createDataFrame(r + [(99, 1, 1.0, BASE - 300 * DAY)], schemas.RATINGS)
    tags = spark.createDataFrame([(1, 2, "t", BASE), (2, 1, "t", BASE + 900 * DAY)], schemas.TAGS)
    early, late = "userId < 15 or movieId = 1 and userId < 90", "not (userId < 15 or movieId = 1 and userId < 90)"
    root = str(tmp_path / "warehouse")
    first = updates.publish_first(spark, root, "a", inputs(spark, ratings.where(early), tags.where("userId = 1")))
    assert {x.movie_key for x in first.tables["dim_movie"].collect()} == {1}
    # The activity is read from the stored sums, not stored a second time.
    base = f"{root}/versions/version=0/base"
    assert sorted(os.listdir(base)) == ["dim_date", "dim_movie", "fact_movie_month", "monthly_staging"]

    def add():
        log = inputs(spark, ratings, tags).detail_fetches
        return updates.take_in(spark, root, "b", ratings.where(late), tags.where("userId = 2"), log)

    second = add()
    whole = jobs.build_warehouse(spark, inputs(spark, ratings, tags), str(tmp_path / "whole"))["publish"]
    for name in ("dim_movie", "dim_date", "fact_movie_month"):
        expected = whole.tables[name]
        assert sorted(map(str, second.tables[name].select(*expected.columns).collect())) == sorted(map(str, expected.collect())), name
    assert [x.movie_key for x in second.tables["entered_movies"].collect()] == [2]
    assert [x.tmdb_title for x in second.tables["dim_movie"].where("movie_key = 2").collect()] == ["Two"]
    assert second.reports["validate_model"].first().orphan_movie_keys == 0
    again = add()
    assert sorted(again.tables["fact_movie_month"].collect()) == sorted(second.tables["fact_movie_month"].collect())
    assert not (tmp_path / "warehouse" / "versions" / "version=2").exists()


def same(a, b):
    return sorted(map(str, a.collect())) == sorted(map(str, b.select(*a.columns).collect()))


def activity_of(spark, counts):
    """Made-up events: user ``u`` rates movie ``m`` for the first ``n`` users of ``counts[m]``, a month apart."""
    rows = [(u, m, 3.0 + u % 3 / 2, BASE + u * 31 * DAY) for m, n in counts.items() for u in range(n)]
    return spark.createDataFrame(rows, schemas.RATINGS), spark.createDataFrame([(3, 1, "t", BASE), (5, 1, "t", BASE)], schemas.TAGS)


def extracts_of(spark, titles, names):
    """Extracts for made-up titles {number: (type, year, director)} and persons."""
    tt = {k: f"tt{k:07d}" for k in titles}
    basics = [(tt[k], typ, "P", "O", "0", year, "90", "Drama") for k, (typ, year, _) in titles.items()]
    return {
        "title_basics": spark.createDataFrame(basics, ", ".join(f"{c} string" for c in schemas.TITLE_BASICS_COLUMNS)),
        "title_ratings": spark.createDataFrame([(tt[k], "7.5", "10") for k in titles], "tconst string, averageRating string, numVotes string"),
        "title_crew": spark.createDataFrame([(tt[k], d) for k, (_, _, d) in titles.items()], "tconst string, directors string"),
        "name_basics": spark.createDataFrame(list(names.items()), "nconst string, primaryName string"),
    }


def test_new_extracts_change_only_the_movies_they_touch(spark, tmp_path):
    ratings, tags = activity_of(spark, {1: 30, 2: 25, 3: 22})
    plain = inputs(spark, ratings, tags)
    parts = {"ratings": ratings, "tags": tags, "movies": plain.movies, "links": plain.links}
    titles, names = {1: ("movie", "1999", "nm1"), 2: ("movie", "2000", "nm2"), 3: ("movie", "2001", "nm2")}, {"nm1": "Ada", "nm2": "Bo"}
    root = str(tmp_path / "warehouse")
    first = updates.publish_first(spark, root, "a", jobs.RawInputs(**parts, **extracts_of(spark, titles, names)), with_tmdb=False)
    assert first.tables["dim_movie"].count() == 3
    fact_files = first.tables["fact_movie_month"].inputFiles()

    # Another start year for movie 1, another name for its director; the others stay.
    newer = extracts_of(spark, titles | {1: ("movie", "1998", "nm1")}, names | {"nm1": "Ada B."})
    second = updates.take_in_titles(spark, root, newer)
    changed = second.tables["changed_movies"].collect()
    assert [(x.movie_key, x.imdb_start_year, x.director_name) for x in changed] == [(1, 1998, "Ada B.")]
    whole = jobs.build_warehouse(spark, jobs.RawInputs(**parts, **newer), str(tmp_path / "whole"), with_tmdb=False)["publish"]
    assert all(same(second.tables[name], whole.tables[name]) for name in ("dim_movie", "dim_date", "fact_movie_month"))
    assert second.tables["fact_movie_month"].inputFiles() == fact_files  # nothing to write again
    assert second.reports["imdb_coverage"].first().directors_matched == 3
    assert updates.take_in_titles(spark, root, newer).tables["changed_movies"].count() == 0
    assert not os.path.exists(f"{root}/versions/version=2")

    # Batches and extracts take turns: movie 2 gets events after the extracts changed.
    more = spark.createDataFrame([(99, 2, 1.0, BASE - 500 * DAY)], schemas.RATINGS)
    third = updates.take_in(spark, root, "b", more, tags.limit(0))
    everything = jobs.RawInputs(**parts | {"ratings": ratings.unionByName(more)}, **newer)
    whole = jobs.build_warehouse(spark, everything, str(tmp_path / "both"), with_tmdb=False)["publish"]
    assert all(same(third.tables[name], whole.tables[name]) for name in ("dim_movie", "dim_date", "fact_movie_month"))


def test_forgotten_users_leave_no_trace(spark, tmp_path):
    ratings, tags = activity_of(spark, {1: 30, 2: 20, 3: 5})
    root = str(tmp_path / "warehouse")
    updates.publish_first(spark, root, "a", inputs(spark, ratings.where("userId < 25"), tags))
    updates.take_in(spark, root, "b", ratings.where("userId >= 25"), tags.limit(0))
    users = spark.createDataFrame([(3,), (3,), (None,), (777,)], "userId long")
    result = updates.forget_users(spark, root, users)
    left = inputs(spark, ratings.where("userId <> 3"), tags.where("userId <> 3"))
    whole = jobs.build_warehouse(spark, left, str(tmp_path / "whole"))["publish"]
    assert all(same(whole.tables[name], result.tables[name]) for name in ("dim_movie", "dim_date", "fact_movie_month"))
    assert [x.movie_key for x in result.tables["left_movies"].collect()] == [2]
    outdated = [x.folder for x in result.tables["outdated_folders"].collect()]
    # What is not listed as outdated holds no event of the user.
    kept = [p for p in (tmp_path / "warehouse" / "events").iterdir() if str(p) not in outdated]
    assert len(kept) == 1 and spark.read.parquet(f"{kept[0]}/ratings.parquet").where("userId = 3").count() == 0
    assert updates.forget_users(spark, root, users).tables["outdated_folders"].count() == 0
    assert not os.path.exists(f"{root}/versions/version=3")
