"""Raw file readers and warehouse exports, round-tripped through files.

The rows are made up for the tests.
"""

import gzip
import os

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from reelhouse import schemas
from reelhouse.sources import warehouse as store


def write(path, text, mode="w"):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, mode, encoding="utf-8", newline="") as f:
        f.write(text)
    return path


def test_export_and_reload_accept_decimal_integers(spark, tmp_path):
    df = spark.createDataFrame(
        [(1, 1, 'Harbor, The "x" (1995)', "", "Drama", "1995.0", "862.0", None)],
        "movie_key bigint, movie_id bigint, title string, genres string, primary_genre string, "
        "release_year string, imdbId string, tmdbId string",
    )
    out = str(tmp_path / "dim_movie")
    store.write_csv(df, out, single_file=True)
    assert len([f for f in os.listdir(out) if f.endswith(".csv")]) == 1
    types = {c: schemas.DIM_MOVIE_TYPES[c] for c in schemas.DIM_MOVIE_BASE_COLUMNS}
    row = store.read_csv_table(spark, out, types).first()
    assert tuple(row) == (1, 1, 'Harbor, The "x" (1995)', "", "Drama", 1995, 862, None)
    assert store.is_complete(spark, out)
    assert not store.is_complete(spark, str(tmp_path / "missing"))


def test_typed_tables_fail_on_a_missing_required_field(spark, tmp_path):
    from reelhouse.sources.tables import read_table

    spark.createDataFrame([(1, None, 3.0, 10)], "userId bigint, movieId bigint, rating double, timestamp bigint").write.parquet(
        str(tmp_path / "ratings.parquet")
    )
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_table(spark, str(tmp_path), "ratings").collect()
