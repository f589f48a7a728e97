"""Laws of the fact table on generated event logs (made-up data)."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reelhouse import schemas
from reelhouse.operators import activity, publish, quality

HALF_STARS = st.one_of(st.none(), st.sampled_from([x / 2 for x in range(0, 11)]), st.just(float("nan")))
# Epoch seconds from 1965 to 2035, so months before 1970 appear too.
TIMES = st.integers(min_value=-157766400, max_value=2051222400)
MOVIES = st.integers(min_value=1, max_value=6)

RATING = st.tuples(st.integers(1, 5), MOVIES, HALF_STARS, TIMES)
TAG = st.tuples(st.integers(1, 5), MOVIES, st.one_of(st.none(), st.text(max_size=3)), TIMES)

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(RATING, max_size=40), st.lists(TAG, max_size=20), st.integers(1, 5))
def test_fact_laws(spark, rating_rows, tag_rows, parts):
    ratings = spark.createDataFrame(rating_rows, schemas.RATINGS)
    tags = spark.createDataFrame(tag_rows, schemas.TAGS)
    fact = activity.fact_movie_month(ratings, tags)
    rows = fact.collect()
    assert sum(r.rating_count for r in rows) == len(rating_rows)
    assert sum(r.tag_count for r in rows) == len(tag_rows)
    assert all(r.rating_count >= 0 and r.tag_count >= 0 and r.rating_count + r.tag_count >= 1 for r in rows)
    assert len({(r.movie_key, r.month_key) for r in rows}) == len(rows)
    dims = spark.createDataFrame([], "movie_key bigint")
    assert quality.grain_check(dims, dims, fact).first().duplicate_grain_rows == 0
    # The same events in another partitioning give the same fact.
    reshuffled = activity.fact_movie_month(ratings.repartition(parts), tags.repartition(parts))
    assert sorted(reshuffled.collect()) == sorted(rows)
    # The fused plan agrees with aggregating each log and joining.
    joined = activity.fact_from_activity(
        activity.combine_monthly(activity.ratings_monthly(ratings), activity.tags_monthly(tags))
    )
    assert sorted(joined.collect()) == sorted(rows)


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 4), st.sampled_from([None, "a", "b", ""]), st.sampled_from([None, 1, 2])), max_size=12))
def test_dedupe_keeps_the_smallest_row_per_key(spark, rows):
    df = spark.createDataFrame(rows, "k bigint, a string, b bigint")
    got = {r.k: (r.a, r.b) for r in publish.dedupe_by_key(df, "k").collect()}

    def order(row):
        return tuple((v is None, v if v is not None else 0 if isinstance(v, int) else "") for v in row[1:])

    expected = {}
    for row in rows:
        if row[0] not in expected or order(row) < order((row[0], *expected[row[0]])):
            expected[row[0]] = row[1:]
    assert got == expected


@SETTINGS
@given(st.lists(RATING, max_size=60), st.lists(st.tuples(MOVIES, st.sampled_from(["A (1999)", "B", None])), max_size=8),
       st.integers(1, 4), st.integers(1, 3))
def test_pruning_leaves_no_orphans(spark, rating_rows, movie_rows, min_ratings, min_months):
    from reelhouse.operators import pruning

    ratings = spark.createDataFrame(rating_rows, schemas.RATINGS)
    fact = activity.fact_movie_month(ratings, spark.createDataFrame([], schemas.TAGS))
    dim = spark.createDataFrame(movie_rows, "movie_key bigint, title string")
    dates = activity.dim_date_from_fact(fact)
    kept = pruning.filter_active_movies(
        pruning.movies_with_activity(dim, activity.movie_activity_stats(fact)), min_ratings, min_months
    )
    pruned = pruning.prune_fact(fact, kept)
    kept_dates = pruning.prune_dim_date(dates, pruned)
    checks = quality.validate_model(pruning.finalize_dim_movie(kept), kept_dates, pruned).first()
    assert (checks.orphan_movie_keys, checks.orphan_month_keys, checks.duplicate_grain_rows) == (0, 0, 0)
    assert checks.date_rows == len({r.month_key for r in pruned.collect()})
