"""Detail documents: cache rules, lookups, upsert and enrichment.

All documents and log rows here are made up for the tests.
"""

import datetime as dt
import json
import time

from reelhouse.operators import details
from reelhouse.plans import details as details_plans
from reelhouse.plans import jobs

T0 = dt.datetime(2024, 5, 1, 12, 0, 0)
T1 = dt.datetime(2024, 11, 1, 12, 0, 0)


def cache_rows(spark, rows):
    return spark.createDataFrame(rows, "file_name string, payload string, modified_at timestamp")


def fetch_rows(spark, rows):
    return spark.createDataFrame(rows, "tmdb_id bigint, fetched_at timestamp, http_status int, body string")


DOCS = [
    ("9.json", '{\n  "title": "Bare"\n}', T0),
    ("10.json", '{"tmdb_id": "10", "fetch_status": null, "budget": "12.0", "popularity": "7.5"}', T0),
    ("11.json", '{"tmdb_id": 11, "fetch_status": "not_found"}', T0),
    ("12.json", '{"title": "Torn", "budg', T0),
    ("13.json", '{"production_companies": ["Acme"], "production_countries": [{}]}', T0),
    ("14.json", '{"production_companies": [{"name": " Acme "}], "release_date": ""}', T0),
    ("14.json", '{"production_companies": [{"name": "Old"}]}', T0 - dt.timedelta(days=30)),
    ("15.json.tmp", "{", T0),
    (".listing", "", T0),
    ("16.JSON.bak", '{"title": "x"}', T0),
]


def test_defaults_current_versions_and_stray_files(spark):
    current = details.current_cache(cache_rows(spark, DOCS))
    d = {r.cache_id: r for r in details.detail_defaults(current).collect()}
    assert sorted(d) == [9, 10, 11, 13, 14]
    assert (d[9].tmdb_id, d[9].fetch_status) == (9, "ok")
    assert (d[10].tmdb_id, d[10].fetch_status) == (10, None)
    assert d[11].fetch_status == "not_found"


def test_flatten_and_first_names(spark):
    current = details.current_cache(cache_rows(spark, DOCS))
    f = {r.cache_id: r for r in details.flatten_details(current).collect()}
    assert (f[10].tmdb_budget, f[10].tmdb_popularity) == (12, 7.5)
    assert f[13].tmdb_primary_company is None and f[13].tmdb_primary_country is None
    assert f[14].tmdb_primary_company == " Acme "
    assert f[14].tmdb_release_date == ""
    names = {r.cache_id: r.first_company for r in details.first_company(current).collect()}
    assert names[13] == "Acme" and names[14] == "Acme" and names[9] is None


def test_misses_answers_and_upsert(spark):
    current = details.current_cache(cache_rows(spark, DOCS))
    defaults = details.detail_defaults(current)
    needed = spark.createDataFrame([(9,), (11,), (12,), (20,), (21,)], "tmdb_id bigint")
    misses = {r.tmdb_id: r.is_miss for r in details.details_to_fetch(needed, defaults).collect()}
    assert misses == {9: False, 11: False, 12: True, 20: True, 21: True}
    log = fetch_rows(
        spark,
        [
            (20, T1, 200, '{"id": 20, "title": "New"}'),
            (20, T1 - dt.timedelta(days=1), 500, "<html>error</html>"),
            (21, T1, 404, '{"success": false}'),
            (12, T1, 429, '{"status_message": "slow down"}'),
            (9, T1, 200, '{"id": 9, "title": "Refetched"}'),
        ],
    )
    answers = details.answers_from_log(log)
    got = {r.tmdb_id: r for r in answers.collect()}
    assert json.loads(got[20].document) == {"id": 20, "title": "New", "tmdb_id": 20, "fetch_status": "ok"}
    assert json.loads(got[21].document) == {"tmdb_id": 21, "fetch_status": "not_found"}
    assert 12 not in got
    answered, unresolved = details.lookup_misses(details.details_to_fetch(needed, defaults).where("is_miss"), answers)
    assert sorted(r.tmdb_id for r in answered.collect()) == [20, 21]
    assert [r.tmdb_id for r in unresolved.collect()] == [12]
    merged = {r.tmdb_id: r for r in details.upsert_detail_cache(defaults, answers).collect()}
    assert merged[9].source == "lookup" and json.loads(merged[9].document)["title"] == "Refetched"
    assert merged[11].source == "cache"
    again = details.upsert_detail_cache(defaults, answers.unionByName(answers))
    assert sorted(again.collect()) == sorted(details.upsert_detail_cache(defaults, answers).collect())


def test_enrichment_shares_documents_and_fills_year(spark):
    dim = spark.createDataFrame(
        [(1, None, 20), (2, 1980, 20), (3, None, None), (4, None, 99)],
        "movie_key bigint, release_year bigint, tmdbId bigint",
    )
    cache = spark.createDataFrame(
        [(20, "ok", T0, "lookup", '{"tmdb_id": 20, "release_date": "1999-03-31", "original_language": "en"}')],
        "tmdb_id bigint, fetch_status string, stored_at timestamp, source string, document string",
    )
    out = {r.movie_key: r for r in details.enrich_tmdb(dim, details.flatten_cache(cache)).collect()}
    assert (out[1].release_year, out[1].tmdb_original_language) == (1999, "en")
    assert (out[2].release_year, out[2].tmdb_id) == (1980, 20)
    assert out[3].tmdb_id is None and out[4].tmdb_id is None


def fake_service(tmdb_id):
    """A made-up detail service: even ids exist, odd ids are unknown."""
    if tmdb_id % 2 == 0:
        return 200, json.dumps({"id": tmdb_id, "title": f"Movie {tmdb_id}", "original_language": "en"})
    return 404, json.dumps({"success": False})


def test_detail_stage_looks_up_only_misses_and_not_again(spark, tmp_path):
    dim = spark.createDataFrame(
        [(1, None, 9), (2, None, 30), (3, None, 31), (4, None, 30)], "movie_key bigint, release_year bigint, tmdbId bigint"
    )
    inputs = jobs.RawInputs(
        ratings=None, tags=None, movies=None, links=None,
        detail_cache=cache_rows(spark, DOCS), detail_fetches=fetch_rows(spark, []),
    )
    build = jobs.WarehouseBuild(spark, str(tmp_path / "out"), resume=True)
    first = build.tmdb(dim, inputs, fetch=fake_service, fetch_partitions=2, pause_seconds=0.0)
    got = {r.movie_key: r for r in first.tables["dim_movie"].collect()}
    assert got[2].tmdb_title == "Movie 30" and got[4].tmdb_title == "Movie 30"
    assert got[3].tmdb_fetch_status == "not_found"
    assert got[1].tmdb_fetch_status == "ok"
    fetched = spark.read.parquet(build.path("tmdb", "fetches"))
    assert sorted(r.tmdb_id for r in fetched.collect()) == [30, 31]
    rerun = jobs.WarehouseBuild(spark, str(tmp_path / "out"), resume=False)
    rerun.tmdb(dim, inputs, fetch=fake_service, fetch_partitions=2, pause_seconds=0.0)
    fetched = spark.read.parquet(build.path("tmdb", "fetches"))
    assert sorted(r.tmdb_id for r in fetched.collect()) == [30, 31]


def test_stamping_keeps_the_answer_text(spark):
    log = fetch_rows(
        spark,
        [
            (5, T1, 200, '{"id": 5, "vote_average": 8.0, "title": "Ünï \\"q\\""}'),
            (6, T1, 200, "{ }"),
            (7, T1, 200, '{"tmdb_id": "old", "fetch_status": "stale", "x": 1}'),
            (8, T1, 200, "[1, 2]"),
        ],
    )
    got = {r.tmdb_id: r.document for r in details.answers_from_log(log).collect()}
    assert '"vote_average": 8.0' in got[5]
    assert json.loads(got[5]) == {"id": 5, "vote_average": 8.0, "title": 'Ünï "q"', "tmdb_id": 5, "fetch_status": "ok"}
    assert json.loads(got[6]) == {"tmdb_id": 6, "fetch_status": "ok"}
    assert json.loads(got[7]) == {"x": 1, "tmdb_id": 7, "fetch_status": "ok"}
    assert 8 not in got


def test_stop_during_lookups_keeps_stored_chunks(spark, tmp_path):
    """A service that fails midway stops the stage; the rerun fetches only the rest."""
    ids = list(range(100, 140, 2))
    dim = spark.createDataFrame([(i, None, t) for i, t in enumerate(ids)], "movie_key bigint, release_year bigint, tmdbId bigint")
    inputs = jobs.RawInputs(ratings=None, tags=None, movies=None, links=None,
                            detail_cache=cache_rows(spark, []), detail_fetches=fetch_rows(spark, []))
    out = str(tmp_path / "out")
    first_chunk = {r.tmdb_id for r in dim.selectExpr("tmdbId AS tmdb_id").where("pmod(xxhash64(tmdb_id), 4) = 0").collect()}

    def failing(tmdb_id):
        if tmdb_id not in first_chunk:
            raise RuntimeError("service went away")
        return fake_service(tmdb_id)

    build = jobs.WarehouseBuild(spark, out, resume=True)
    try:
        build.tmdb(dim, inputs, fetch=failing, pause_seconds=0.0, fetch_chunks=4)
    except Exception:
        pass
    stored = spark.read.parquet(build.path("tmdb", "fetches"))
    assert {r.tmdb_id for r in stored.collect()} == first_chunk
    result = jobs.WarehouseBuild(spark, out, resume=True).tmdb(dim, inputs, fetch=fake_service, pause_seconds=0.0, fetch_chunks=4)
    fetched = [r.tmdb_id for r in spark.read.parquet(build.path("tmdb", "fetches")).collect()]
    assert sorted(fetched) == sorted(ids)
    assert result.tables["dim_movie"].where("tmdb_title IS NOT NULL").count() == len(ids)


def test_forced_refresh_looks_every_wanted_id_up_and_newer_answers_win(spark, tmp_path):
    dim = spark.createDataFrame([(1, None, 9), (2, None, 11)], "movie_key bigint, release_year bigint, tmdbId bigint")
    inputs = jobs.RawInputs(ratings=None, tags=None, movies=None, links=None,
                            detail_cache=cache_rows(spark, DOCS), detail_fetches=fetch_rows(spark, []))

    def renamed(tmdb_id):
        return 200, json.dumps({"id": tmdb_id, "title": f"Fresh {tmdb_id}"})

    build = jobs.WarehouseBuild(spark, str(tmp_path / "out"), resume=False)
    out = build.tmdb(dim, inputs, fetch=renamed, pause_seconds=0.0, force_refresh=True)
    titles = {r.movie_key: (r.tmdb_title, r.tmdb_fetch_status) for r in out.tables["dim_movie"].collect()}
    assert titles == {1: ("Fresh 9", "ok"), 2: ("Fresh 11", "ok")}
    cache = {r.tmdb_id: r.source for r in out.tables["cache"].collect()}
    assert cache[9] == "lookup" and cache[11] == "lookup" and cache[10] == "cache"


def test_retry_candidates(spark):
    later = T1 + dt.timedelta(days=1)
    log = fetch_rows(
        spark,
        [
            (1, T1, 500, "<html/>"), (1, later, 200, '{"id": 1}'),
            (2, T1, 200, '{"id": 2}'), (2, later, 503, "<html/>"),
            (3, T1, None, None), (3, later, None, None),
            (4, T1, 200, '{"id": 4, "ti'),
            (5, T1, 404, '{"success": false}'),
        ],
    )
    got = {r.tmdb_id: (r.failed_attempts, r.last_failure_status) for r in details.retry_candidates(log).collect()}
    assert got == {2: (1, 503), 3: (2, None), 4: (1, 200)}


def test_lookup_takes_the_latest_response_even_if_it_is_torn(spark):
    log = spark.sql(
        """SELECT * FROM VALUES (1L, timestamp'2024-10-01', 200, '{"id": 1}'), (1L, timestamp'2024-10-02', 200, '{"id": '),
           (2L, timestamp'2024-10-01', 200, '{"id": 2}'), (2L, timestamp'2024-10-02', 503, 'down') AS t(tmdb_id, fetched_at, http_status, body)"""
    )
    assert [r.tmdb_id for r in details.answers_from_log(details.latest_responses(log)).collect()] == [2]
    assert sorted(r.tmdb_id for r in details.answers_from_log(log).collect()) == [1, 2]


def test_callers_share_the_rate_from_the_first_call_on(monkeypatch):
    clock = [1000.03]
    monkeypatch.setattr(details.time, "time", lambda: clock[0])
    monkeypatch.setattr(details.time, "sleep", lambda s: clock.__setitem__(0, clock[0] + s))
    calls = []
    for place in range(8):
        clock[0] = 1000.03
        turns = details._turns(place, 8, 0.2)
        for _ in range(3):
            next(turns)
            calls.append(clock[0])
    gaps = [b - a for a, b in zip(sorted(calls), sorted(calls)[1:])]
    assert len(calls) == 24 and min(gaps) > 0.199


def test_failed_lookups_are_retried_with_growing_waits_and_others_go_on(spark, tmp_path):
    """The service is made up: id 1 is busy twice, 2 answers, 3 stays broken, 4 is given up after one time out."""
    said = {1: [(429, None), (503, "down"), (200, "{}")], 2: [(404, None)], 3: [(200, '{"torn')] * 9, 4: [(None, None)]}

    def service(tmdb_id):
        place = tmp_path / str(tmdb_id)
        calls = place.read_text().split() if place.exists() else []
        place.write_text(" ".join([*calls, str(time.time())]))
        return said[tmdb_id][len(calls)] if len(calls) < len(said[tmdb_id]) else None

    ids = spark.createDataFrame([(k,) for k in said], "tmdb_id long").coalesce(1)
    log = details.fetch_details(ids, service, pause_seconds=0.0, retries=3, retry_seconds=0.3)
    log.write.parquet(str(tmp_path / "log"))
    rows = details.lookup_summary(ids, spark.read.parquet(str(tmp_path / "log"))).collect()
    assert {x.tmdb_id: (x.calls, x.fetch_status) for x in rows} == {1: (3, "ok"), 2: (1, "not_found"), 3: (4, None), 4: (1, None)}
    times = [float(t) for t in (tmp_path / "3").read_text().split()]
    waits = [b - a for a, b in zip(times, times[1:])]
    assert len(waits) == 3 and waits[0] >= 0.3 and waits[1] >= 0.6 and waits[2] >= 1.2
    assert float((tmp_path / "2").read_text()) < float((tmp_path / "1").read_text().split()[1])


def test_an_outage_ends_the_run_and_keeps_its_answers(spark, tmp_path):
    """The made-up service answers the first three ids and then nothing any more."""
    def service(tmdb_id):
        (tmp_path / f"call-{len(list(tmp_path.glob('call-*')))}").touch()
        return (200, "{}") if len(list(tmp_path.glob("call-*"))) <= 3 else (None, None)

    ids = spark.range(500).selectExpr("id AS tmdb_id").coalesce(1)
    log = details.fetch_details(ids, service, pause_seconds=0.0, retries=5, retry_seconds=60, outage_calls=10)
    log.write.parquet(str(tmp_path / "log"))
    stored = spark.read.parquet(str(tmp_path / "log"))
    assert (stored.count(), details.answers_from_log(stored).count(), len(list(tmp_path.glob("call-*")))) == (13, 3, 13)


def table(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(str(folder / f"{name}.parquet"))


def test_another_run_calls_only_ids_without_an_answer(spark, tmp_path):
    """Tables and service are made up; the service knows movie 7 only from the second run on."""
    table(spark, tmp_path, "movies", [(k, "M", None) for k in (1, 2, 3)], "movieId long, title string, genres string")
    table(spark, tmp_path, "links", [(1, "1", "5"), (2, "2", "7"), (3, "3", "9")], "movieId long, imdbId string, tmdbId string")
    table(spark, tmp_path, "detail_cache", DOCS, "file_name string, payload string, modified_at timestamp")
    out = str(tmp_path / "out")
    first = details_plans.retry_lookups(spark, str(tmp_path), lambda i: (200, "{}") if i == 5 else (500, ""), out, retries=1, pause_seconds=0, retry_seconds=0)
    assert {(x.tmdb_id, x.calls, x.fetch_status) for x in first.collect()} == {(5, 1, "ok"), (7, 2, None)}
    second = details_plans.retry_lookups(spark, str(tmp_path), lambda i: (404, "") if i == 7 else 1 / 0, out, pause_seconds=0)
    assert {(x.tmdb_id, x.calls, x.fetch_status) for x in second.collect()} == {(5, 1, "ok"), (7, 3, "not_found")}
    assert spark.read.parquet(f"{out}/unresolved_ids").count() == 0
    assert {5, 7, 9} <= {x.tmdb_id for x in spark.read.parquet(f"{out}/cache-1").collect()}
