"""Exact duplicates found by naming blocks of text with integers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.tables import key_rows, spare_name, text_of
from reelhouse.sources.warehouse import stored

#: Names are ranks within this many groups of equal hash, so that no single task has to rank them all.
NAME_GROUPS = 4096


def _named(distinct: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct rows with an integer ``name`` of their own: group number and rank in the sorted group."""
    group = F.pmod(F.xxhash64(*keys), F.lit(NAME_GROUPS))
    rank = F.row_number().over(Window.partitionBy("_group").orderBy(*keys))
    return distinct.withColumn("_group", group).withColumn(
        "name", F.shiftleft(F.col("_group"), 48) + rank
    ).drop("_group")


def exact_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = 8192
) -> DataFrame:
    """One row per input row with the group of identical texts that it belongs to.

    Every text is cut into blocks of ``block_bytes`` UTF-8 bytes. Distinct
    blocks are sorted and named by integers; then adjacent names are paired
    and each distinct pair is named anew, until one name is left per text.
    Two texts get the same last name after the same number of steps exactly
    when they are identical. Blocks travel as SHA-256 digests, and the naming
    fails if two different blocks should ever share one.

    Returns ``row`` (the input row's key), ``doc_id``, ``keep_id`` (the
    largest id of the group), ``group_size``, ``kept`` and ``text_sha256``. Null
    counts as the empty text, which equals other empty texts. Null ids sort
    lowest. If the largest id occurs in several rows of a group, the last of
    these rows stays. Other columns of the input are not looked at.
    """
    digest = F.unhex(F.sha2(F.col("block"), 256))
    texts = key_rows(docs.select(docs[id_col].alias("doc_id"), text_of(docs, text_col).alias("text")), "row")
    blocks = texts.select(
        "row", "doc_id", F.sha2("text", 256).alias("text_sha256"), F.col("text").cast("binary").alias("data")
    ).select(
        "row",
        "doc_id",
        "text_sha256",
        F.transform(
            F.sequence(F.lit(0), F.greatest(F.ceil((F.octet_length("data") - 1) / block_bytes), F.lit(1)).cast("int") - 1),
            lambda i: F.substring("data", i * block_bytes + 1, F.lit(block_bytes)),
        ).alias("blocks"),
    )
    read = stored(
        blocks.withColumn("digests", F.transform("blocks", lambda b: F.unhex(F.sha2(b, 256)))).drop("blocks"), "blocks"
    )
    distinct = blocks.select(F.explode("blocks").alias("block")).select(digest.alias("digest"), "block").distinct()
    checked = distinct.groupBy("digest").agg(F.count(F.lit(1)).alias("n")).select(
        F.when(F.col("n") > 1, F.raise_error(F.lit("two blocks of text share a digest"))).otherwise(F.col("digest")).alias("digest")
    )
    parts = stored(
        read.select("row", F.size("digests").alias("parts"), F.posexplode("digests").alias("place", "digest"))
        .join(_named(checked, ["digest"]), "digest")
        .select("row", "parts", "place", "name"),
        "names",
    )
    whole, step = [], 0
    longest = parts.agg(F.max("parts")).first()[0] or 1
    while True:
        whole.append(parts.where("parts = 1").select("row", F.lit(step).alias("step"), "name"))
        if longest == 1:
            break
        left, right = F.when(F.col("place") % 2 == 0, F.col("name")), F.when(F.col("place") % 2 == 1, F.col("name"))
        pairs = (
            parts.where("parts > 1")
            .groupBy("row", "parts", F.floor(F.col("place") / 2).cast("int").alias("place"))
            .agg(F.max(left).alias("one"), F.coalesce(F.max(right), F.lit(-1)).alias("two"))
        )
        names = _named(pairs.select("one", "two").distinct(), ["one", "two"])
        parts = stored(
            pairs.join(names, ["one", "two"]).select("row", F.ceil(F.col("parts") / 2).cast("int").alias("parts"), "place", "name"),
            "names",
        )
        longest, step = (longest + 1) // 2, step + 1
    named = whole[0]
    for more in whole[1:]:
        named = named.unionByName(more)
    named = read.select("row", "doc_id", "text_sha256").join(named, "row")
    # A stored table leaves the rows of a very large group free to be joined by several tasks.
    groups = stored(
        named.groupBy("step", "name").agg(
            F.max(F.struct("doc_id", "row")).alias("last"), F.count(F.lit(1)).alias("group_size")
        ),
        "groups",
    )
    return named.join(groups, ["step", "name"]).select(
        "row",
        "doc_id",
        F.col("last.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("last.row")).alias("kept"),
        "text_sha256",
    )


def without_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of a stored table that stay when identical texts are reduced to one row, all columns unchanged."""
    row = spare_name(docs, "row")
    kept = exact_copies(docs, id_col, text_col).where("kept").select(F.col("row").alias(row))
    return key_rows(docs, row).join(kept, row, "left_semi").drop(row)
