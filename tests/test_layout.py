"""Merged statistics, clustered files and repeated scans of a folder of documents. Rows are made up for the tests."""

import os

import pytest

from reelhouse.operators import activity, activity_state, publish
from tests.test_plans import plan_text
from reelhouse.plans import base, prune
from tests.conftest import data_dir

FACT = "movie_key long, month_key long, rating_count long, avg_rating double, tag_count long"


def test_merged_state_gives_the_statistics_of_the_whole_fact(spark):
    rows = [(m, 199900 + 100 * (k // 12) + k % 12 + 1, k % 5, None if k % 5 == 0 else 1 + (k * m % 37) / 9.7, k % 2) for m in range(1, 6) for k in range(90 * m % 130 + 1)]
    rows = [(m, k, r, a and round(a, 4), t) for m, k, r, a, t in rows] + [(None, 200001, 1, 1.0, 0)]
    old = spark.createDataFrame([r for r in rows if r[1] % 3], FACT)
    # A batch changes one month that is there already and adds the others.
    before = old.where("month_key = 199902 and movie_key = 3")
    after = before.selectExpr("movie_key", "month_key", "rating_count + 2L", "4.25D", "tag_count").toDF(*before.columns)
    after = after.unionByName(spark.createDataFrame([r for r in rows if r[1] % 3 == 0], FACT))
    merged = activity_state.merged(activity_state.state_of(old), activity_state.change(before, after))
    whole = old.exceptAll(before).unionByName(after)
    expected = activity.movie_activity_stats(whole)
    assert sorted(activity_state.statistics(merged).collect()) == sorted(expected.collect())
    assert sorted(activity.movie_activity_stats(whole, unique=True).collect()) == sorted(expected.collect())


def test_one_movie_or_month_opens_few_clustered_files(spark, tmp_path):
    fact = spark.range(40_000).selectExpr("pmod(id * 7919, 1000) AS movie_key", "200000 + floor(id / 1000) AS month_key", "id")
    publish.clustered(fact.unionByName(spark.sql("SELECT null AS movie_key, 200001L AS month_key, -1L AS id")), ["movie_key", "month_key"], 64).write.parquet(str(tmp_path / "fact"))
    files = sorted((tmp_path / "fact").glob("*.parquet"))
    assert spark.read.parquet(str(tmp_path / "fact")).count() == 40_001 and len(files) > 40
    for wanted in ("movie_key = 123", "month_key = 200017"):
        opened = spark.read.parquet(str(tmp_path / "fact")).where(wanted).selectExpr("_metadata.file_name").distinct().count()
        assert opened <= len(files) / 4


@pytest.mark.parametrize("view", [base.validate_model, base.orphan_facts, base.grain_check, prune.prune_fact, prune.prune_dim_date])
def test_views_over_the_whole_warehouse_read_the_logs_once(spark, view):
    plan = plan_text(view(spark, data_dir("sf0.001")))
    assert "/ratings.parquet" not in plan and "/tags.parquet" not in plan  # the fact was stored before


def test_statistics_need_two_exchanges(spark):
    assert plan_text(base.movie_activity_stats(spark, data_dir("sf0.001"))).count("Exchange hashpartitioning") == 2
