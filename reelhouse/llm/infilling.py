"""Texts rearranged for fill-in-the-middle training: the middle goes last, to be written from what surrounds it."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.tables import key_rows, text_of

#: Signs before the prefix, the suffix and the middle of a text.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: The order of the parts in a rearranged text, by its form.
ORDERS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
#: Parts travel in pieces of up to so many characters.
PIECE_CHARS = 1 << 16

_ABOUT = "doc_id string, n long, form string, prefix_chars long, middle_chars long"
_PIECES = f"row binary, place long, data binary, {_ABOUT}"


def end_of_line(text: str, k: int) -> int:
    """Where the first ``k`` lines end, line break included, in a text that has as many."""
    parts = text.split("\n", k)
    return len(text) - len(parts[k]) if k < len(parts) else len(text)


def rearrangement(text: str, doc_id: str, seed: int = 7, percent: int = 100, suffix_first: int = 50) -> tuple[int, str, int, int]:
    """(lines, form, end of the prefix, end of the middle) of a text.

    Both ends fall between lines and come, like the form, from a hash of the
    seed and the id. ``percent`` of the texts are rearranged, ``suffix_first``
    percent of these as ``spm`` and the others as ``psm``. Empty texts and those
    that hold one of the signs stay ``plain``.
    """
    lines = text.count("\n") + (text[-1:] not in ("", "\n"))
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    one, two, chosen, order = (int(digest[k : k + 8], 16) for k in range(0, 32, 8))
    if not text or any(sign in text for sign in (PREFIX, SUFFIX, MIDDLE)) or chosen % 100 >= percent:
        return lines, "plain", 0, 0
    first, last = sorted((one % (lines + 1), two % (lines + 1)))
    return lines, "spm" if order % 100 < suffix_first else "psm", end_of_line(text, first), end_of_line(text, last)


def pieces(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 7, percent: int = 100, suffix_first: int = 50
) -> DataFrame:
    """The pieces of every rearranged text of a stored table, in order of ``row`` and ``place`` within each task.

    A text's pieces are all in one task, which can pass over them without ever
    holding the whole text. The first one also says what was done to the text.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for row, doc_id, text in zip(batch["row"], batch["doc_id"], batch["text"]):
                lines, form, first, last = rearrangement(text, doc_id or "", seed, percent, suffix_first)
                about = (doc_id, lines, form, *((None, None) if form == "plain" else (first, last - first)))
                parts = {PREFIX: (0, first), MIDDLE: (first, last), SUFFIX: (last, len(text))}
                place = 0
                for sign in ORDERS.get(form, ("",)):
                    start, end = parts.get(sign, (0, len(text)))
                    for at in range(start, max(end, start + 1), PIECE_CHARS):
                        data = (sign if at == start else "") + text[at : min(at + PIECE_CHARS, end)]
                        found.append((row, place, data.encode(), *(about if place == 0 else (None,) * 5)))
                        place += 1
            yield _frame(found, _PIECES)

    texts = key_rows(docs.select(docs[id_col].cast("string").alias("doc_id"), text_of(docs, text_col).alias("text")), "row")
    return texts.mapInPandas(cut, _PIECES).repartition("row").sortWithinPartitions("row", "place")


def _frame(rows: list[tuple], columns: str) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=[c.split()[0] for c in columns.split(", ")], dtype="object")


def rearranged_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options: int) -> DataFrame:
    """(row, doc_id, form, text): every text of a stored table, rearranged as ``rearrangement`` says."""

    def assemble(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: tuple = ()
        for batch in batches:
            done = []
            for row, data, doc_id, form in zip(batch["row"], batch["data"], batch["doc_id"], batch["form"]):
                if form is not None:
                    done.append(held)
                    held = (row, doc_id, form, [data])
                else:
                    held[3].append(data)
            yield texts(done)
        yield texts([held])

    def texts(done: list[tuple]) -> pd.DataFrame:
        return _frame([(*x[:3], b"".join(x[3]).decode()) for x in done if x], "row, doc_id, form, text")

    rows = pieces(docs, id_col, text_col, **options).mapInPandas(assemble, "row binary, doc_id string, form string, text string")
    return rows.withColumn("doc_id", F.col("doc_id").cast(docs.schema[id_col].dataType))


def restored_text(text: Column, form: Column) -> Column:
    """The text as it was before it was rearranged."""
    parts = F.split(text, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    prefix_first = F.concat(F.get(parts, 1), F.get(parts, 3), F.get(parts, 2))
    suffix_first = F.concat(F.get(parts, 2), F.get(parts, 3), F.get(parts, 1))
    return F.when(form == "psm", prefix_first).when(form == "spm", suffix_first).otherwise(text)


def rearrangement_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options: int) -> DataFrame:
    """What was done to every text of a stored table, with digests of the result and of the text restored from it.

    Returns ``row``, ``doc_id``, ``n`` (lines), ``form``, ``prefix_chars`` and
    ``middle_chars`` (null if plain), ``output_sha256`` and ``restored_sha256``. Null
    texts are empty. Ids may repeat; null ids count as an empty one.

    The first pass reads a text's pieces in their new order, which gives the
    first digest, and finds each piece's old place from the signs alone. Sorted
    by these within the task, the pieces give the second. Texts are moved
    between machines once and are never held whole.
    """
    order = {PREFIX.encode(): 1, MIDDLE.encode(): 2, SUFFIX.encode(): 3}
    about = [c.split()[0] for c in _ABOUT.split(", ")]
    passed = f"row binary, part int, place long, data binary, {_ABOUT}, output_sha256 string"
    result = f"row binary, {_ABOUT}, output_sha256 string, restored_sha256 string"

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, digest, part = (), hashlib.sha256(), 0
        for batch in batches:
            found = []
            for row, place, data, *what in zip(batch["row"], batch["place"], batch["data"], *(batch[c] for c in about)):
                if place == 0:
                    if held:
                        found.append((held[0], 0, 0, None, *held[1], digest.hexdigest()))
                    held, digest, part = (row, what), hashlib.sha256(), 1
                digest.update(data)
                if held[1][2] != "plain" and data[:3] in order:
                    part, data = order[data[:3]], data[3:]
                found.append((row, part, place, data, *(None,) * 6))
            yield _frame(found, passed)
        if held:
            yield _frame([(held[0], 0, 0, None, *held[1], digest.hexdigest())], passed)

    def restore(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, digest = (), hashlib.sha256()
        for batch in batches:
            done = []
            for row, part, data, *what in zip(batch["row"], batch["part"], batch["data"], *(batch[c] for c in [*about, "output_sha256"])):
                if part == 0:
                    if held:
                        done.append((*held, digest.hexdigest()))
                    held, digest = (row, *what), hashlib.sha256()
                else:
                    digest.update(data)
            yield _frame(done, result)
        if held:
            yield _frame([(*held, digest.hexdigest())], result)

    output = pieces(docs, id_col, text_col, **options).mapInPandas(read, passed)
    restored = output.sortWithinPartitions("row", "part", "place").mapInPandas(restore, result)
    return restored.withColumn("doc_id", F.col("doc_id").cast(docs.schema[id_col].dataType))
