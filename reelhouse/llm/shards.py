"""Shuffling records into shards of equal row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.tables import key_rows, text_of

#: What one shuffled bucket may hold, in bytes of text.
BUCKET_BYTES = 16 << 20


def shuffle_into_shards(
    docs: DataFrame, shards: int = 16, seed: int = 11, text_col: str = "text", bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """All records of a stored table in random order, dealt to ``shards`` shards.

    The first pass scatters the records over buckets of about ``bucket_bytes``
    by a seeded hash of their key, so that copies and records of one
    source go everywhere. The second applies a Fisher-Yates shuffle to each
    bucket. The buckets laid end to end are the new order; position modulo
    ``shards`` is the shard, so row counts differ by one at most.

    Returns (shard, slot, size, record): ``slot`` counts from 0 without gaps in
    each shard, ``size`` is the text's UTF-8 bytes plus one (null: one), and
    ``record`` holds the input row with all its columns, whatever their names.
    A record is never split, so one text larger than a bucket makes that bucket
    as large. An empty table gives an empty result. The order is repeatable for
    the same table, seed and number of shuffle partitions.
    """
    size = F.octet_length(text_of(docs, text_col)).cast("long") + 1
    records = key_rows(docs.select(size.alias("size"), F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("record")), "row")
    total = records.agg(F.sum("size")).first()[0] or 1
    bucket = F.pmod(F.xxhash64(F.col("row"), F.lit(seed)), F.lit(-(-total // bucket_bytes)))
    scattered = records.withColumn("bucket", bucket)
    # One row per bucket, so this running sum stays small: 6 million rows for 100 TB.
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = scattered.groupBy("bucket").agg(F.count(F.lit(1)).alias("rows")).select(
        "bucket", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start")
    )
    in_order = F.array_sort(
        "records", lambda a, b: F.when(a["row"] < b["row"], -1).when(a["row"] > b["row"], 1).otherwise(0)
    )
    gathered = scattered.groupBy("bucket").agg(F.collect_list(F.struct("row", "size", "record")).alias("records"))
    # A task draws for its buckets in turn, so these come in order: a repeated task then shuffles them alike.
    shuffled = gathered.sortWithinPartitions("bucket").select("bucket", F.shuffle(in_order, seed).alias("records"))
    place = F.col("start") + F.col("at")
    return (
        shuffled.join(starts, "bucket")
        .select("start", F.posexplode("records").alias("at", "one"))
        .select(
            (place % shards).cast("int").alias("shard"),
            F.floor(place / shards).alias("slot"),
            "one.size",
            "one.record",
        )
    )


def write_shards(sharded: DataFrame, path: str, files: int = 200) -> None:
    """Write one folder per shard, its records in slot order over as many files as the data needs."""
    sharded.repartitionByRange(files, "shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)
