"""Web archives written as WARC files, and audits of damaged copies. All pages and damage are made up for these tests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from reelhouse.llm import archives


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("archives")
    rows = [(k, f"https://a.example/{k} x", f"é{k} " * (k % 900) + "\r\n\r\n" * (k % 3), "x") for k in range(900)]
    rows += [(None, None, None, None), (5, "u", "again", None), (5, "u", "again", None)]
    schema = "page_id int, url string, html string, row string"
    spark.createDataFrame(rows, schema).write.parquet(str(folder / "pages"))
    archives.write_archives(spark.read.parquet(str(folder / "pages")), str(folder / "warc"), archive_pages=300)
    files = archives.archive_files(spark, str(folder / "warc"))
    return rows, {x.archive: bytes(x.content) for x in files.collect()}


def records(spark, contents):
    return archives.read_records(spark.createDataFrame(list(contents.items()), "archive long, content binary"))


def test_files_hold_every_page_where_its_record_says(written):
    rows, contents = written
    assert len(contents) == 4
    bodies = []
    for content in contents.values():
        at = 0
        for offset, length, _, digest in archives.records_in(content):
            assert offset == at and digest == hashlib.sha256(content[at : at + length]).hexdigest()
            bodies.append(content[at : at + length].split(b"\r\n\r\n", 2)[2][:-4].decode())
            at += length
        assert at == len(content)
    assert sorted(bodies) == sorted(r[2] or "" for r in rows)


def test_audit_finds_exactly_the_damage(spark, written):
    _, contents = written
    ours = archives.stored(records(spark, contents), "records")
    assert archives.audit(ours, ours).count() == 0
    places = {k: list(archives.records_in(c)) for k, c in contents.items()}
    copy = {k: bytearray(c) for k, c in contents.items()}
    at = {k: [p[0] for p in places[k]] for k in places}
    copy[0][at[0][40] + 3] ^= 1  # the start of a record's head
    copy[1][at[1][50] + 60] ^= 8  # in its id
    copy[1][at[1][70] - 9] ^= 4  # the end of the text before
    del copy[2][at[2][10] : at[2][11]]  # a whole record
    del copy[3][at[3][20] - 7 : at[3][20] - 5]  # two bytes
    theirs = archives.stored(records(spark, {k: bytes(c) for k, c in copy.items()}), "records")
    found = archives.audit(ours, theirs).select("archive", "offset", "status").collect()
    assert sorted(map(tuple, found)) == [
        (0, at[0][40], "changed"),
        (1, at[1][50], "changed"),
        (1, at[1][69], "changed"),
        (2, at[2][10], "missing"),
        (3, at[3][19], "changed"),
    ]


def test_a_lost_archive_is_missing_as_a_whole(spark, written):
    _, contents = written
    ours = records(spark, contents)
    found = archives.audit(ours, ours.where("archive <> 1"))
    assert found.where(F.col("status") == "missing").count() == found.count() == len(list(archives.records_in(contents[1])))
