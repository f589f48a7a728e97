"""Web archives: records in WARC form and the audit of replicas by hash trees."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.llm.tables import key_rows, spare_name, text_of
from reelhouse.sources.warehouse import stored

#: Bytes of an archive that one leaf of its tree covers, and children of an inner node.
LEAF_BYTES = 1 << 16
FANOUT = 16
RECORD_START, RECORD_END = b"WARC/1.1\r\n", b"\r\n\r\n"
CONTENT_LENGTH = re.compile(rb"\r\nContent-Length: (\d{1,12})\r\n\r\n$")
WRITTEN_AT = re.compile(rb"\r\nWARC-Record-ID: <urn:offset:(\d{20}):([0-9A-F]{8})>\r\n")
PAGE_ID = re.compile(rb"\r\nPage-ID: (-?\d{1,18})\r\n")


def write_archives(pages: DataFrame, path: str, archive_pages: int = 1000, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Write a stored table of pages as WARC files of about ``archive_pages`` response records each.

    Each archive is a folder ``archive=N`` under ``path``. A record's id names the
    place at which it was written, with a checksum of that place, so that it is
    known again in a replica that has lost what stood before it. Nulls count as empty.
    """
    rows = key_rows(pages, spare_name(pages, "row")).select(
        F.col(spare_name(pages, "row")).alias("row"),
        F.coalesce(pages[id_col].cast("string"), F.lit("")).alias("page_id"),
        F.regexp_replace(text_of(pages, url_col), r"\s", "%20").alias("url"),
        F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"), text_of(pages, html_col)).alias("http"),
    )
    archives = -(-pages.count() // archive_pages) or 1
    head = F.concat(
        F.lit("\r\nPage-ID: "), "page_id", F.lit("\r\nWARC-Target-URI: "), "url",
        F.lit("\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: "), F.octet_length("http").cast("string"),
        F.lit("\r\n\r\n"),
    )
    start = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:offset:"
    # The offset always has 20 digits, so a record's length doesn't depend on it.
    length = F.octet_length("head") + F.octet_length("http") + (len(start) + 20 + len(":01234567>") + len(RECORD_END))
    before = Window.partitionBy("archive").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        rows.withColumn("archive", F.pmod(F.xxhash64("row"), F.lit(archives)))
        .withColumn("head", head)
        .withColumn("offset", F.coalesce(F.sum(length.cast("long")).over(before), F.lit(0)))
    )
    place = F.lpad(F.col("offset").cast("string"), 20, "0")
    proof = F.lpad(F.hex(F.crc32(place.cast("binary"))), 8, "0")
    record = F.concat(F.lit(start), place, F.lit(":"), proof, F.lit(">"), "head", "http")
    placed.select("archive", record.alias("value")).write.partitionBy("archive").text(path, lineSep=RECORD_END.decode())


def records_in(content: bytes) -> Iterator[tuple[int, int, int | None, str]]:
    """(offset, length, page_id, digest) of each record of a WARC file, damaged or not.

    ``digest`` is the SHA-256 of all its bytes and ``offset`` the place at which it
    was first written. A record whose id can't be read is taken to follow the one
    before; one whose length is wrong ends where the next begins.
    """
    at = place = 0
    while at < len(content):
        head = content[at : content.find(b"\r\n\r\n", at) + 4]
        size, written, page = (p.search(head) for p in (CONTENT_LENGTH, WRITTEN_AT, PAGE_ID))
        end = at + len(head) + int(size[1]) + len(RECORD_END) if size else 0
        if not size or content[end - len(RECORD_END) : end] != RECORD_END:
            following = content.find(RECORD_END + RECORD_START, at + 1)
            end = len(content) if following < 0 else following + len(RECORD_END)
        if written and zlib.crc32(written[1]) == int(written[2], 16):
            place = int(written[1])
        yield place, end - at, int(page[1]) if page else None, hashlib.sha256(content[at:end]).hexdigest()
        place, at = place + end - at, end


def _read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for archive, content in zip(batch["archive"], batch["content"]):
            found = pd.DataFrame(records_in(content), columns=["offset", "length", "page_id", "digest"])
            yield found.assign(archive=archive, page_id=found["page_id"].astype("Int64"))


def archive_files(spark: SparkSession, path: str) -> DataFrame:
    """(archive, content) of the files that ``write_archives`` wrote."""
    archive = F.regexp_extract("path", r"archive=(\d+)/[^/]*$", 1).cast("long")
    return spark.read.format("binaryFile").load(path).select(archive.alias("archive"), "content")


def read_records(files: DataFrame) -> DataFrame:
    """(archive, offset, length, page_id, digest) of every record in files of (archive, content)."""
    return files.mapInPandas(_read, "archive long, offset long, length long, page_id long, digest string")


def hash_tree(records: DataFrame, levels: int) -> DataFrame:
    """(archive, level, range, digest) of every node over records of (archive, offset, length, digest).

    Level 0 hashes the records that begin in the same ``LEAF_BYTES``, in order;
    each higher node hashes ``FANOUT`` successive ranges. ``levels`` is the root's.
    """

    def node(rows: DataFrame, order: str) -> DataFrame:
        return rows.groupBy("archive", "range").agg(
            F.sha2(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(order, "digest"))), lambda x: F.concat_ws(":", x[order], x["digest"])), "\n"), 256).alias("digest")
        )

    leaf = F.floor(F.col("offset") / LEAF_BYTES)
    whole = records.select("archive", leaf.alias("range"), F.concat_ws(":", "offset", "length").alias("place"), "digest")
    nodes = tree = node(whole, "place").withColumn("level", F.lit(0))
    for level in range(1, levels + 1):
        children = nodes.select("archive", F.col("range").alias("child"), F.floor(F.col("range") / FANOUT).alias("range"), "digest")
        nodes = node(children, "child").withColumn("level", F.lit(level))
        tree = tree.unionByName(nodes)
    return tree


def audit(records: DataFrame, replica: DataFrame) -> DataFrame:
    """Records in which a replica differs: (archive, offset, status, digest, replica_digest).

    Both sides are (archive, offset, length, digest). The roots of their trees
    are compared, then only the children of nodes that differ, down to the
    leaves, whose records are compared one by one. ``status`` is ``changed``,
    ``missing`` (from the replica) or ``added``. Equal records that repeat count
    once; two empty tables give an empty result.
    """
    last = max((side.agg(F.max("offset")).first()[0] or 0) for side in (records, replica))
    levels, ranges = 0, last // LEAF_BYTES
    while ranges:
        levels, ranges = levels + 1, ranges // FANOUT
    ours, theirs = stored(hash_tree(records, levels), "tree"), stored(hash_tree(replica, levels), "tree")
    differing = None
    for level in range(levels, -1, -1):
        sides = [side.where(F.col("level") == level).select("archive", "range", "digest") for side in (ours, theirs)]
        if differing is not None:
            parents = differing.select("archive", F.col("range").alias("parent"))
            sides = [
                s.withColumn("parent", F.floor(F.col("range") / FANOUT)).join(parents, ["archive", "parent"], "left_semi").drop("parent")
                for s in sides
            ]
        one, two = sides[0], sides[1].withColumnRenamed("digest", "other")
        differing = stored(
            one.join(two, ["archive", "range"], "full").where(~F.col("digest").eqNullSafe(F.col("other"))).select("archive", "range"), "nodes"
        )
    within = [
        side.select("archive", "offset", F.concat_ws(":", "length", "digest").alias(name), F.floor(F.col("offset") / LEAF_BYTES).alias("range"))
        .join(differing, ["archive", "range"], "left_semi").drop("range").distinct()
        for side, name in ((records, "digest"), (replica, "replica_digest"))
    ]
    status = F.when(F.col("replica_digest").isNull(), "missing").when(F.col("digest").isNull(), "added").otherwise("changed")
    return (
        within[0].join(within[1], ["archive", "offset"], "full")
        .where(~F.col("digest").eqNullSafe(F.col("replica_digest")))
        .select("archive", "offset", status.alias("status"), "digest", "replica_digest")
    )
