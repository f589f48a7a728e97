"""Removal of long passages that occur more than once in a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.tables import key_rows, text_of
from reelhouse.sources.warehouse import stored

#: Rolling hashes cover so many bytes, and the smallest of so many successive ones triggers a phrase.
GRAM, REACH = 16, 256
#: Starts that are judged together where only part of a phrase repeats.
CELL = 16


def _hash(data: bytes) -> int:
    return xxhash.xxh3_64_intdigest(data) - (1 << 63)


def phrases(data: bytes, length: int) -> list[tuple[int, int, int]]:
    """The starts of all strings of ``length`` bytes, as ranges [first, end) that share a trigger.

    A string's trigger is the place of the smallest rolling hash in its first
    ``REACH`` ones, the last of equals. It depends on the string alone, so equal
    strings have it in the same place wherever they stand.
    """
    if len(data) < length:
        return []
    h = np.frombuffer(data, np.uint8).astype(np.uint32)
    for k in (1, 2, 4, 8):
        h = h[:-k] * np.uint32(0x9E3779B1 + 2 * k) + h[k:]
    h = h * np.uint32(0x85EBCA6B)
    h ^= h >> np.uint32(15)
    low = (h.astype(np.uint64) << np.uint64(32)) | np.arange(len(h), 0, -1, dtype=np.uint64)
    width = 1
    while width < REACH:
        low, width = np.minimum(low[:-width], low[width:]), 2 * width
    trigger = len(h) - (low[: len(data) - length + 1] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], trigger[1:] != trigger[:-1])))
    return list(zip(first.tolist(), np.append(first[1:], len(trigger)).tolist(), trigger[first].tolist()))


def _frame(rows: list[tuple], columns: str) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=[c.split()[0] for c in columns.split(", ")])


def repeated_starts(texts: DataFrame, length: int = 400) -> DataFrame:
    """(row, first, end): ranges of byte offsets where a string of ``length`` bytes starts that also starts elsewhere.

    ``texts`` is a stored table of (row, data). Each range of starts with one
    trigger is described by two hashes: ``key`` of the bytes that all its strings
    share with any other string of that trigger, and ``whole`` of everything
    that they cover. Ranges whose ``whole`` repeats are settled. Where a key is
    shared by different ranges, one of each kind is cut into cells and judged
    in the same way, and where cells differ too, each single string is counted.
    """
    columns = "row binary, first int, end int, trigger int, key long, whole long"

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield _frame(
                [
                    (row, a, b, t, _hash(data[t : t + length - REACH + 1]), _hash(data[a : b - 1 + length] + bytes((t - a & 255, b - a & 255))))
                    for row, data in zip(batch["row"], batch["data"])
                    for a, b, t in phrases(data, length)
                ],
                columns,
            )

    parsed = texts.mapInPandas(parse, columns)
    kinds = stored(
        parsed.groupBy("key", "whole").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("row", "first", "end", "trigger")).alias("at")),
        "phrases",
    )
    settled = parsed.join(kinds.where("n > 1").select("key", "whole"), ["key", "whole"], "left_semi").select("row", "first", "end")
    shared = kinds.groupBy("key").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1").select("key")
    wanted = kinds.join(shared, "key").groupBy("at.row").agg(F.collect_list(F.struct("at.first", "at.end", "at.trigger", "n")).alias("ranges"))

    cell_columns = "row binary, first int, end int, n long, core long, whole long, data binary"

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for row, data, ranges in zip(batch["row"], batch["data"], batch["ranges"]):
                for x in ranges:
                    first, end, trigger = x["first"], x["end"], x["trigger"]
                    while first < end:
                        # Cells are laid out from the trigger, so they fall alike in every copy.
                        edge = trigger - (trigger - first) // CELL * CELL + 1
                        last, low = min(edge, end), edge - CELL
                        core = data[edge - 1 : low + length]
                        held = data[first : last - 1 + length]
                        rows.append((row, first, last, x["n"], _hash(core), _hash(held + bytes((first - low, last - low))), held))
                        first = last
            yield _frame(rows, cell_columns)

    cells = stored(texts.join(wanted, "row").mapInPandas(cut, cell_columns), "cells")
    cell_kinds = cells.groupBy("core", "whole").agg(F.sum("n").alias("total"))
    cores = cell_kinds.groupBy("core").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1").select("core")
    repeated = cells.where("n = 1").join(cell_kinds.where("total > 1"), ["core", "whole"], "left_semi").select("row", "first", "end")

    def single(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield _frame(
                [
                    (row, first + k, n, _hash(data[k : k + length]), xxhash.xxh32_intdigest(data[k : k + length]))
                    for row, first, n, data in zip(batch["row"], batch["first"], batch["n"], batch["data"])
                    for k in range(len(data) - length + 1)
                ],
                "row binary, first int, n long, string long, check long",
            )

    mixed = cells.join(cores, "core", "left_semi").select("row", "first", "n", "data")
    strings = stored(mixed.mapInPandas(single, "row binary, first int, n long, string long, check long"), "strings")
    twice = strings.groupBy("string", "check").agg(F.sum("n").alias("total")).where("total > 1")
    alone = strings.where("n = 1").join(twice, ["string", "check"], "left_semi").select("row", "first", (F.col("first") + 1).alias("end"))
    return settled.unionByName(repeated).unionByName(alone)


def without_repeated_passages(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text of a stored table without the bytes that a repeated string of ``length`` bytes covers.

    A string is repeated if it also starts anywhere else, in the same text or
    another, overlaps included; it never runs from one text into the next. All
    copies go, the first as well. Returns ``row``, ``doc_id``, ``n_bytes``, the
    removed ``spans`` as an array of (first, end) byte offsets, and ``kept``, the
    remaining UTF-8 bytes, which may end within a character. Null texts are
    empty; texts shorter than ``length`` stay whole.
    """
    texts = key_rows(docs.select(docs[id_col].cast("string").alias("doc_id"), text_of(docs, text_col).cast("binary").alias("data")), "row")
    starts = repeated_starts(texts.select("row", "data"), length)
    found = starts.groupBy("row").agg(F.collect_list(F.struct("first", "end")).alias("starts"))
    result = "row binary, doc_id string, n_bytes long, spans array<struct<first:int,end:int>>, kept binary"

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for row, doc_id, data, ranges in zip(batch["row"], batch["doc_id"], batch["data"], batch["starts"]):
                spans: list[list[int]] = []
                for first, end in sorted((x["first"], x["end"] - 1 + length) for x in (ranges if ranges is not None else ())):
                    if spans and first <= spans[-1][1]:
                        spans[-1][1] = max(end, spans[-1][1])
                    else:
                        spans.append([first, end])
                edges = [0, *(x for span in spans for x in span), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((row, doc_id, len(data), [{"first": a, "end": b} for a, b in spans], kept))
            yield _frame(rows, "row, doc_id, n_bytes, spans, kept")

    cleaned = texts.join(found, "row", "left").mapInPandas(remove, result)
    return cleaned.withColumn("doc_id", F.col("doc_id").cast(docs.schema[id_col].dataType))
