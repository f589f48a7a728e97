"""Document fingerprints that keep a fixed fraction of all shingle hashes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.tables import key_rows, text_of
from reelhouse.sources.warehouse import stored

#: One shingle hash in so many is kept.
SCALE = 8
SHINGLE_WORDS = 5
#: Neighbours in id order are found within ranges of so many ids.
ID_RANGE = 512


def with_sketch(df: DataFrame, text: str, name: str, scale: int = SCALE, words: int = SHINGLE_WORDS) -> DataFrame:
    """``df`` with the sketch of the string column ``text`` as a sorted array of longs.

    The sketch holds each distinct hash of ``words`` successive words that lies
    in the lowest ``1 / scale`` of the hash range. A text of fewer words is one
    shingle, the empty text included. The sketch of several texts together is
    the union of their sketches. Short texts may have no hash that low; these keep
    their smallest one, so that they can still be told apart, and a union should
    leave such hashes out.
    """
    at = F.transform(F.split(text, r"\s+"), lambda w: F.xxhash64(w))
    rows = df.withColumn("_words", at)
    shingle = F.transform("_words", lambda w, i: F.xxhash64(w, *[F.get("_words", i + k) for k in range(1, words)]))
    rows = rows.withColumn(
        "_hashes", F.slice(shingle, 1, F.greatest(F.size("_words") - (words - 1), F.lit(1)))
    )
    limit = -(1 << 63) + (1 << 64) // scale
    rows = rows.withColumn("_low", F.filter("_hashes", lambda h: h < F.lit(limit)))
    kept = F.when(F.size("_low") > 0, F.col("_low")).otherwise(F.array(F.array_min("_hashes")))
    return rows.withColumn(name, F.sort_array(F.array_distinct(kept))).drop("_words", "_hashes", "_low")


def containment(a: Column, b: Column) -> Column:
    """Share of the smaller sketch that the other one holds too, from 0 to 1."""
    return F.size(F.array_intersect(a, b)) / F.least(F.size(a), F.size(b))


def sketch_text(sketch: Column) -> Column:
    """A sketch as text: the low 32 bits of each hash in eight hex digits."""
    return F.concat_ws("", F.transform(sketch, lambda h: F.lpad(F.hex(h.bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")))


def with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(row, doc_id, text, next_text) of a stored table: each text with the following one by ascending id.

    The first text follows the last. Ids that repeat are taken in table order,
    null ids come first, and a null text is empty. Ids are integers; they are
    ordered within ranges of ``ID_RANGE``, and each range passes its first text
    to the range before it.
    """
    texts = key_rows(
        docs.select(docs[id_col].cast("long").alias("doc_id"), text_of(docs, text_col).alias("text")), "row"
    ).withColumn("range", F.coalesce(F.floor(F.col("doc_id") / ID_RANGE), F.lit(-(1 << 62))))
    heads = stored(
        texts.groupBy("range").agg(F.min(F.struct("doc_id", "row", "text"))["text"].alias("head_text")), "heads"
    )
    # One row for every range of ids, without text.
    order = Window.orderBy("range")
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = heads.select("range", F.coalesce(F.lag("range").over(order), F.last("range").over(everything)).alias("before"))
    heads = heads.join(before, "range").select(F.col("before").alias("range"), "head_text")
    following = F.lead("text").over(Window.partitionBy("range").orderBy("doc_id", "row"))
    return (
        texts.withColumn("following", following)
        .join(heads, "range")
        .select("row", "doc_id", "text", F.coalesce("following", "head_text").alias("next_text"))
    )


def edited_copy(text: Column, other: Column) -> Column:
    """``text`` with its last half replaced by the first code points of ``other``, as many or all."""
    half = F.floor(F.char_length(text) / 2).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.char_length(text) - half), F.substring(other, F.lit(1), half))
