"""Helpers shared by the corpus operators: column names, row identities, texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def spare_name(df: DataFrame, base: str) -> str:
    """A column name starting with ``base`` that ``df`` does not use yet."""
    used = {c.lower() for c in df.columns}
    while base.lower() in used:
        base += "_"
    return base


def key_rows(df: DataFrame, name: str) -> DataFrame:
    """``df``, read from stored files, with a binary key in column ``name`` that tells each row from all others.

    It holds the number in the file's name (``part-00012``), a hash of the file's
    path and the row's place in that file. So another read of the same table gives
    each row the same key, however many cores there are and however the files are
    split, and keys sort in the order in which Spark wrote the rows.
    """
    part = F.lpad(F.regexp_extract("_metadata.file_name", r"^part-([0-9]{1,10})", 1), 10, "0")
    place = F.xxhash64("_metadata.file_path"), F.col("_metadata.row_index")
    return df.withColumn(name, F.unhex(F.concat(part, *[F.lpad(F.hex(p), 16, "0") for p in place])))


def text_of(df: DataFrame, column: str) -> Column:
    """The text column as string, with null as the empty text."""
    return F.coalesce(df[column].cast("string"), F.lit(""))
