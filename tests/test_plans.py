"""Physical plan shape of the heavy views."""

import contextlib
import io

from pyspark.sql import functions as F

from reelhouse.operators import pruning
from reelhouse.plans import base, imdb
from tests.conftest import data_dir


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_fused_fact_has_one_exchange_and_pruned_scans(spark):
    plan = plan_text(base.fact_movie_month(spark, data_dir("sf0.01")))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "tag:" not in plan.split("ReadSchema")[-1]


def test_no_python_evaluation_in_core_views(spark):
    root = data_dir("sf0.01")
    for view in (base.fact_movie_month, base.validate_model, imdb.enrich_imdb, base.movie_activity_stats):
        plan = plan_text(view(spark, root))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, view.__name__


def test_enrichment_reads_each_extract_once(spark):
    plan = plan_text(imdb.enrich_imdb(spark, data_dir("sf0.01")))
    for table, scans in (("title_basics", 1), ("title_ratings", 1), ("title_crew", 1), ("name_basics", 1), ("movies", 1)):
        assert plan.count(f"/{table}.parquet") == scans, table


def test_month_pruning_moves_each_used_month_once(spark):
    months = spark.range(202001, 202007).select(F.col("id").alias("month_key"))
    fact = spark.range(100).select((F.lit(202001) + F.col("id") % 3).alias("month_key"))
    kept = pruning.prune_dim_date(months, fact)
    assert sorted(x.month_key for x in kept.collect()) == [202001, 202002, 202003]
    assert "Aggregate" in kept._jdf.queryExecution().optimizedPlan().toString()
