"""The corpus operators applied to whole tables: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import (
    exact,
    fingerprints,
    infilling,
    mixing,
    packing,
    passages,
    quality,
    shards,
    simhash,
    toxicity,
    webpages,
    whitening,
)
from reelhouse.llm.tables import key_rows
from reelhouse.sources.tables import table_path


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def identical_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its group of identical texts; the largest id of a group stays."""
    return exact.exact_copies(_read(spark, root, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each document goes when all are shuffled into 16 shards of equal row counts."""
    sharded = shards.shuffle_into_shards(_read(spark, root, "documents"), shards=16)
    return sharded.select(
        "record.doc_id",
        "size",
        F.crc32(F.coalesce("record.text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def edit_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """How close each document's fingerprint stays to a half replaced copy, and to the next document."""
    pairs = fingerprints.with_next(_read(spark, root, "documents")).withColumn(
        "edited", fingerprints.edited_copy(F.col("text"), F.col("next_text"))
    )
    for text, sketch in (("text", "sketch"), ("edited", "edited_sketch"), ("next_text", "next_sketch")):
        pairs = fingerprints.with_sketch(pairs, text, sketch)
    return pairs.select(
        "doc_id",
        F.char_length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.sketch_text(F.col("sketch")).alias("fingerprint"),
        fingerprints.sketch_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        fingerprints.containment(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        fingerprints.containment(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
    )


def near_identical_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the group that it is linked to."""
    return simhash.near_copies(_read(spark, root, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_mixture(spark: SparkSession, root: str) -> DataFrame:
    """Every document's chance to enter the training mixture, and whether it does."""
    docs = _read(spark, root, "documents")
    ids = key_rows(docs.select("doc_id"), "row")
    return ids.join(mixing.mixture(docs), "row").drop("row")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity, by a lexicon that never saw the labels of the held-out quarter."""
    docs = _read(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    lexicon = toxicity.learn_lexicon(docs, _read(spark, root, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), lexicon).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxicity.CUT).cast("int"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 4096 tokens."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.packed_documents(_read(spark, root, "documents"), model).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    text = F.col("main_text")
    return webpages.extract(_read(spark, root, "pages")).select(
        "page_id", "url", text.alias("text"), F.char_length(text).cast("long").alias("n_chars")
    )


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur twice."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["first"])
    return passages.without_repeated_passages(_read(spark, root, "documents")).select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality, by a model that never saw the labels of the held-out fifth."""
    docs = _read(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = quality.learn_quality(docs, _read(spark, root, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), quality.quality(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.CUT).cast("int"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding along the eight directions in which embeddings differ most, one row per direction."""
    white = whitening.whitened_vectors(_read(spark, root, "embeddings"), "embedding", "vec_id")
    along = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "along")
    return white.select("vec_id", "n", "deviation", "identity_error", along).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        "n",
        "deviation",
        "along.whitened",
        "along.explained",
        "identity_error",
    )


def infilling_forms(spark: SparkSession, root: str) -> DataFrame:
    """How every document is rearranged for fill-in-the-middle training, with digests that prove it can be undone."""
    return infilling.rearrangement_digests(_read(spark, root, "documents")).drop("row")
