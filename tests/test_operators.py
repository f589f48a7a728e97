"""Warehouse operators on small hand-made tables."""

import pytest
from pyspark.sql import Row

from reelhouse.operators import activity, catalog, pruning, publish, quality

DAY = 86400
JAN_2001 = 978307200  # 2001-01-01T00:00Z
MAR_2001 = JAN_2001 + 59 * DAY


def ratings(spark, rows):
    return spark.createDataFrame(rows, "userId bigint, movieId bigint, rating double, timestamp bigint")


def tags(spark, rows):
    return spark.createDataFrame(rows, "userId bigint, movieId bigint, tag string, timestamp bigint")


def test_counts_rows_and_averages_usable_ratings(spark):
    r = ratings(spark, [(1, 7, 4.0, JAN_2001), (2, 7, 3.0, JAN_2001), (3, 7, None, JAN_2001), (4, 7, float("nan"), JAN_2001)])
    t = tags(spark, [(1, 8, None, MAR_2001), (1, 8, "noir", MAR_2001)])
    fact = {(x.movie_key, x.month_key): x for x in activity.fact_movie_month(r, t).collect()}
    assert fact[(7, 200101)].rating_count == 4
    assert fact[(7, 200101)].avg_rating == 3.5
    assert fact[(8, 200103)].rating_count == 0
    assert fact[(8, 200103)].avg_rating is None
    assert fact[(8, 200103)].tag_count == 2


def test_fused_activity_equals_full_outer_combination(spark):
    r = ratings(spark, [(1, 1, 2.5, JAN_2001), (1, 2, 5.0, MAR_2001), (1, 1, 0.5, MAR_2001)])
    t = tags(spark, [(1, 1, "a", JAN_2001), (1, 3, "b", MAR_2001)])
    fused = activity.monthly_activity(r, t)
    joined = activity.combine_monthly(activity.ratings_monthly(r), activity.tags_monthly(t))
    assert sorted(fused.collect()) == sorted(joined.select(*fused.columns).collect())


def test_dim_date_keeps_calendar_gaps(spark):
    r = ratings(spark, [(1, 1, 3.0, JAN_2001), (1, 1, 3.0, MAR_2001)])
    months = activity.dim_date(activity.monthly_activity(r, tags(spark, [])))
    assert sorted(m.month_key for m in months.collect()) == [200101, 200103]


def test_unweighted_mean_and_thresholds(spark):
    feb = JAN_2001 + 31 * DAY
    rows = [(u, 1, 5.0, JAN_2001) for u in range(19)] + [(99, 1, 1.0, feb)]  # kept
    rows += [(u, 2, 4.0, JAN_2001 if u < 10 else feb) for u in range(19)]  # 19 ratings: dropped
    rows += [(u, 3, 4.0, JAN_2001) for u in range(20)]  # one month: dropped
    rows += [(u, 4, 4.0, JAN_2001) for u in range(20)]  # plus a tag-only month: kept
    rows += [(u, 9, 4.0, JAN_2001 if u < 10 else feb) for u in range(20)]  # unknown movie
    fact = activity.fact_movie_month(ratings(spark, rows), tags(spark, [(1, 4, "x", feb)]))
    stats = {s.movie_key: s for s in activity.movie_activity_stats(fact).collect()}
    assert stats[1].avg_monthly_rating == 3.0
    assert stats[4].active_months == 2
    dim = spark.createDataFrame([(k, f"Movie {k}") for k in (1, 2, 3, 4)], "movie_key bigint, title string")
    kept = pruning.filter_active_movies(pruning.movies_with_activity(dim, stats_df := activity.movie_activity_stats(fact)))
    assert sorted(k.movie_key for k in kept.collect()) == [1, 4]
    pruned = pruning.prune_fact(fact, kept)
    assert {p.movie_key for p in pruned.collect()} == {1, 4}
    assert stats_df.where("movie_key = 9").count() == 1


def test_month_cascade_drops_months_of_removed_movies(spark):
    fact = spark.createDataFrame([Row(movie_key=1, month_key=200101), Row(movie_key=2, month_key=200102)])
    dates = spark.createDataFrame([Row(month_key=200101), Row(month_key=200102)])
    kept = fact.where("movie_key = 1")
    assert [d.month_key for d in pruning.prune_dim_date(dates, kept).collect()] == [200101]


def test_title_type_filter_and_release_year(spark):
    rows = spark.createDataFrame(
        [
            (1, "movie", 1999, 30, 3),
            (2, None, 2000, 30, 3),
            (3, "tvSeries", 2005, 30, 3),
            (4, None, None, 30, 3),
        ],
        "movie_key bigint, title_type string, release_year bigint, total_ratings bigint, active_months bigint",
    )
    assert sorted(r.movie_key for r in pruning.filter_active_movies(rows).collect()) == [1, 2, 4]
    with_year = pruning.filter_active_movies(rows, min_release_year=2000)
    assert [r.movie_key for r in with_year.collect()] == [2]


def test_dim_movie_base_fans_out_links_and_dedupes_rows(spark):
    movies = spark.createDataFrame(
        [(1, "A (1995)", "Drama|War"), (1, "A (1995)", "Drama|War"), (2, "B", None)],
        "movieId bigint, title string, genres string",
    )
    links = spark.createDataFrame(
        [(1, "0200451", "1037.0"), (1, "tt0200451", "n/a"), (3, "1", "2")],
        "movieId bigint, imdbId string, tmdbId string",
    )
    dim = sorted(catalog.dim_movie_base(movies, links).collect(), key=lambda r: (r.movie_key, str(r.imdbId)))
    assert len(dim) == 3
    assert (dim[0].imdbId, dim[0].tmdbId, dim[0].release_year) == (200451, 1037, 1995)
    assert (dim[1].imdbId, dim[1].tmdbId) == (None, None)
    assert (dim[2].movie_key, dim[2].primary_genre, dim[2].imdbId) == (2, "Unknown", None)


def test_enrich_imdb_keeps_series_and_falls_back(spark):
    dim = spark.createDataFrame(
        [(1, 1, "A", None, "Unknown", None, 11, None), (2, 2, "B (1990)", "(no genres listed)", "Unknown", 1990, 22, None),
         (3, 3, "C", "Drama", "Drama", None, None, None)],
        "movie_key bigint, movie_id bigint, title string, genres string, primary_genre string, "
        "release_year bigint, imdbId bigint, tmdbId bigint",
    )
    basics = spark.createDataFrame(
        [("tt0000011", "movie", "A", "A", "0", "1985", "\\N", "90", "Drama,War"),
         ("tt0000022", "tvSeries", "B", "B", "\\N", "2001", "\\N", "Comedy", "Comedy")],
        "tconst string, titleType string, primaryTitle string, originalTitle string, isAdult string, "
        "startYear string, endYear string, runtimeMinutes string, genres string",
    ).drop("endYear")
    ratings_x = spark.createDataFrame([("tt0000022", "7.4", "12")], "tconst string, averageRating string, numVotes string")
    crew = spark.createDataFrame([("tt0000022", "nm1,nm2", "\\N"), ("tt0000011", "\\N", "\\N")], "tconst string, directors string, writers string")
    names = spark.createDataFrame([("nm1", "Ann  Lee")], "nconst string, primaryName string")
    out = {r.movie_key: r for r in catalog.enrich_imdb(dim, basics, ratings_x, crew, names).collect()}
    assert (out[1].title_type, out[1].release_year, out[1].effective_genres, out[1].runtime_minutes) == ("movie", 1985, "Drama,War", 90)
    assert (out[2].title_type, out[2].imdb_avg_rating, out[2].director_name) == (None, 7.4, "Ann  Lee")
    assert (out[2].release_year, out[2].effective_genres) == (1990, "(no genres listed)")
    assert (out[3].imdb_tconst, out[3].title_type) == (None, None)
    again = catalog.enrich_imdb(catalog.enrich_imdb(dim, basics, ratings_x, crew, names), basics, ratings_x, crew, names)
    assert sorted(again.collect()) == sorted(catalog.enrich_imdb(dim, basics, ratings_x, crew, names).collect())


def test_dedupe_by_key_smallest_other_columns_nulls_last(spark):
    df = spark.createDataFrame(
        [(1, None, "b"), (1, "a", "z"), (1, "a", None), (2, "x", "y"), (None, "n", "n")],
        "k bigint, a string, b string",
    )
    got = {r.k: (r.a, r.b) for r in publish.dedupe_by_key(df, "k").collect()}
    assert got == {1: ("a", "z"), 2: ("x", "y"), None: ("n", "n")}


def test_reports_on_dirty_and_clean_tables(spark):
    fact = spark.createDataFrame(
        [(1, 200101, 2, 0.4, 0), (1, 200101, 2, 5.1, 0), (1, 200101, 1, None, -1), (None, 200101, 1, 0.5, 0),
         (5, 200102, -1, 5.0, 0), (1, None, 1, 3.0, 0)],
        "movie_key bigint, month_key bigint, rating_count bigint, avg_rating double, tag_count bigint",
    )
    dim = spark.createDataFrame([(1, "T", ""), (2, None, "Drama")], "movie_key bigint, title string, primary_genre string")
    dates = spark.createDataFrame([(200101,)], "month_key bigint")
    v = quality.validate_model(dim, dates, fact).first().asDict()
    assert v == {
        "duplicate_grain_rows": 2,
        "null_movie_keys": 1,
        "null_month_keys": 1,
        "orphan_movie_keys": 2,
        "orphan_month_keys": 2,
        "negative_rating_counts": 1,
        "negative_tag_counts": 1,
        "ratings_below_min": 1,
        "ratings_above_max": 1,
        "missing_titles": 1,
        "missing_primary_genres": 1,
        "movie_rows": 2,
        "date_rows": 1,
        "fact_rows": 6,
    }
    assert quality.grain_check(dim, dates, fact).first().duplicate_grain_rows == 2
    assert publish.final_fact(fact).count() == 6
    clean = fact.where("movie_key = 1 AND month_key IS NOT NULL AND rating_count = 1")
    c = quality.validate_model(dim.where("movie_key = 1"), dates, clean).first()
    assert (c.duplicate_grain_rows, c.orphan_movie_keys, c.orphan_month_keys, c.ratings_below_min) == (0, 0, 0, 0)
    empty = quality.warehouse_row_counts(dim.limit(0), dates.limit(0), fact.limit(0)).first()
    assert tuple(empty) == (0, 0, 0)
    cov = quality.imdb_coverage(dim.limit(0)).first()
    assert cov.movie_rows == 0 and cov.basics_share is None


def test_final_fact_counts_from_text(spark):
    fact = spark.createDataFrame(
        [("1", "200101", "2.7", "3.5", None), ("x", "200101", "bad", "NaN", "4")],
        "movie_key string, month_key string, rating_count string, avg_rating string, tag_count string",
    )
    got = sorted(publish.final_fact(fact).collect(), key=lambda r: str(r.movie_key))
    assert tuple(got[0]) == (1, 200101, 2, 3.5, 0)
    assert tuple(got[1]) == (None, 200101, 0, None, 4)


def test_hot_key_join_equals_plain_join(spark):
    from reelhouse.operators import joins

    # Made-up crew rows: one person directs most titles, some titles have none.
    left = spark.createDataFrame(
        [(f"tt{i}", "nm1" if i % 5 else ("nm2" if i % 10 else None)) for i in range(200)],
        "imdb_tconst string, director_ids string",
    )
    right = spark.createDataFrame([("nm1", "Ann"), ("nm2", "Bo"), ("nm3", "Cy")], "director_ids string, director_name string")
    spread = joins.left_join_spreading_keys(left, right, "director_ids", buckets=4)
    plain = left.join(right, "director_ids", "left").select(*left.columns, "director_name")
    assert sorted(spread.collect()) == sorted(plain.collect())
    assert "Broadcast" not in spread._jdf.queryExecution().executedPlan().toString()


def test_events_of_unknown_movies_are_found_without_sending_the_catalogue_to_every_task(spark):
    from reelhouse.operators import quarantine

    ratings = spark.sql("SELECT * FROM VALUES (1L, 9.0D), (1L, 4.0D), (3L, 0.1D), (3L, NULL) AS t(movieId, rating)")
    tags = spark.sql("SELECT * FROM VALUES (2L, 'x'), (4L, NULL) AS t(movieId, tag)")
    movies = spark.sql("SELECT * FROM VALUES (1L), (1L), (2L) AS t(movieId)")
    unknown = quarantine.unknown_movies([ratings, tags], movies)
    assert sorted(r.movieId for r in unknown.collect()) == [3, 4]
    assert "Broadcast" not in unknown._jdf.queryExecution().executedPlan().toString()
    reasons = sorted((r.movieId, r.rating or 0.0, r.reasons) for r in quarantine.with_reasons(ratings, unknown).collect())
    assert reasons == [
        (1, 4.0, []),
        (1, 9.0, ["rating_out_of_range"]),
        (3, 0.0, ["unknown_movie"]),
        (3, 0.1, ["rating_out_of_range", "unknown_movie"]),
    ]


def test_a_missing_user_stops_the_fact(spark, tmp_path):
    from reelhouse.plans import base

    spark.sql("SELECT CAST(NULL AS LONG) userId, 1L movieId, 4.0D rating, 10L timestamp").write.parquet(f"{tmp_path}/ratings.parquet")
    spark.sql("SELECT 1L userId, 1L movieId, 'x' tag, 10L timestamp").write.parquet(f"{tmp_path}/tags.parquet")
    with pytest.raises(Exception, match="missing userId"):
        base.fact_movie_month(spark, str(tmp_path)).collect()


def test_minimal_build_needs_four_tables_only(spark, tmp_path):
    from reelhouse.plans import jobs

    for name, row in {
        "ratings": "1L userId, 1L movieId, 4.0D rating, 10L timestamp",
        "tags": "1L userId, 1L movieId, 'x' tag, 10L timestamp",
        "movies": "1L movieId, 'Harbor (1995)' title, 'Drama' genres",
        "links": "1L movieId, '0000001' imdbId, '7' tmdbId",
    }.items():
        spark.sql(f"SELECT {row}").write.parquet(f"{tmp_path}/{name}.parquet")
    assert jobs.job_minimal_warehouse(spark, str(tmp_path)).count() >= 0


def test_director_months_add_up_to_the_directors_totals(spark):
    from reelhouse.plans import reports
    from tests.conftest import data_dir

    months, totals = reports.director_months(spark, data_dir("sf0.001")), reports.engagement_by_director(spark, data_dir("sf0.001"))
    summed = {r[0]: (r[1], r[2]) for r in months.groupBy("director_name").sum("ratings", "tags").collect()}
    assert summed == {r.director_name: (r.ratings, r.tags) for r in totals.collect()} and summed
    assert months.count() == months.select("director_name", "month_key").distinct().count()


def test_popularity_counts_each_movie_once(spark):
    from reelhouse.operators import reports

    movies = spark.createDataFrame([(1, "Drama"), (2, "Drama"), (3, None)], "movie_key bigint, primary_genre string")
    columns = "movie_key bigint, month_key bigint, rating_count bigint, avg_rating double, tag_count bigint"
    fact = spark.createDataFrame([(1, 202401, 2, 3.5, 0), (2, 202401, 1, 4.0, 1), (2, 202402, 0, None, 3), (3, 202401, 1, 1.0, 0)], columns)
    want = {("Drama", 202401, 2, 3, 1, 3.75), ("Drama", 202402, 1, 0, 3, None), (None, 202401, 1, 1, 0, 1.0)}
    direct = reports.popularity_by_genre_month(movies, fact, unique=True)
    assert {tuple(r) for r in direct.collect()} == want
    assert {tuple(r) for r in reports.popularity_by_genre_month(movies, fact).collect()} == want
    # Unique rows are added up per genre and month at once, never held per movie.
    assert direct._jdf.queryExecution().optimizedPlan().toString().count("Aggregate") == 1
    repeated = reports.popularity_by_genre_month(movies, fact.union(fact)).where("month_key = 202401 and primary_genre = 'Drama'")
    assert tuple(repeated.first())[2:] == (2, 6, 2, 3.75)
