"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = [
    "ratings",
    "tags",
    "movies",
    "links",
    "title_basics",
    "title_ratings",
    "title_crew",
    "name_basics",
    "detail_cache",
    "detail_fetches",
]


def duckdb_result(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t)}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "isoformat"):
        return str(v)[:10] if len(str(v)) >= 10 else str(v)
    if isinstance(v, bool):
        return int(v)
    try:
        import numpy as np

        if isinstance(v, np.generic):
            return _norm(v.item())
    except ImportError:
        pass
    if pd.isna(v) if not isinstance(v, (list, dict)) else False:
        return None
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, str(x) if not isinstance(x, (int, float)) else f"{x:.6f}") for x in row)


def _json_cells(df: pd.DataFrame, columns) -> pd.DataFrame:
    import json

    out = df.copy()
    for c in columns:
        out[c] = out[c].map(lambda v: None if v is None else json.dumps(json.loads(v), sort_keys=True))
    return out


def _epoch_micros(spark_df, expected: pd.DataFrame):
    """Timestamps on both sides as UTC epoch microseconds (zone independent)."""
    from pyspark.sql import functions as F

    stamps = [c for c, t in spark_df.dtypes if t.startswith("timestamp")]
    spark_df = spark_df.select(*[F.unix_micros(c).alias(c) if c in stamps else F.col(c) for c in spark_df.columns])
    expected = expected.copy()
    for c in stamps:
        col = pd.to_datetime(expected[c], utc=True)
        expected[c] = [None if pd.isna(v) else int(v.value // 1000) for v in col]
    return spark_df, expected


def assert_same_rows(spark_df, expected: pd.DataFrame, rel: float = 1e-9, json_columns=()):
    spark_df, expected = _epoch_micros(spark_df, expected)
    got = spark_df.toPandas()
    if json_columns:
        got, expected = _json_cells(got, json_columns), _json_cells(expected, json_columns)
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    a = sorted((tuple(_norm(v) for v in r) for r in got.itertuples(index=False)), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in expected.itertuples(index=False)), key=_key)
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None and math.isclose(x, y, rel_tol=rel, abs_tol=1e-12), (ra, rb)
            else:
                assert x == y, (ra, rb)
