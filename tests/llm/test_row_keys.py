"""Operators that read a table twice find the same rows again, however the files are split over the cores."""

from __future__ import annotations

import pytest

from reelhouse.llm import exact, fingerprints, mixing, passages, shards, simhash
from reelhouse.llm.tables import key_rows


@pytest.fixture
def other_split(spark):
    """Switches between two ways of cutting the same files into tasks."""
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    yield lambda size: spark.conf.set(name, size)
    spark.conf.set(name, before)


@pytest.fixture
def docs(spark, tmp_path):
    path = str(tmp_path / "docs")
    rows = [(k, f"text {k // 2} " * 40, f"source{k % 3}", "en") for k in range(3000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string").repartition(7, "doc_id")
    frame.write.option("parquet.block.size", 4096).parquet(path)
    return lambda: spark.read.parquet(path)


def test_keys_do_not_depend_on_the_split(docs, other_split):
    found = []
    for size in ("64m", "2k"):
        other_split(size)
        found.append({(bytes(x.key), x.doc_id) for x in key_rows(docs(), "key").select("key", "doc_id").collect()})
    assert found[0] == found[1] and len({key for key, _ in found[0]}) == 3000


@pytest.mark.parametrize("operator", [exact.without_exact_copies, simhash.without_near_copies, mixing.sample_mixture])
def test_same_rows_stay(docs, other_split, operator):
    kept = []
    for size in ("64m", "2k"):
        other_split("64m")
        result = operator(docs())
        other_split(size)  # the operator's last step now reads the files in other parts than its first ones
        kept.append(sorted(x.doc_id for x in result.collect()))
    assert kept[0] == kept[1]
    if operator is exact.without_exact_copies:
        assert kept[0] == list(range(1, 3000, 2))


def test_every_row_is_found_again(docs, other_split):
    results = [passages.without_repeated_passages(docs()), fingerprints.with_next(docs()), shards.shuffle_into_shards(docs()).select("record.doc_id")]
    other_split("2k")
    for result in results:
        assert sorted(x.doc_id for x in result.select("doc_id").collect()) == list(range(3000))
