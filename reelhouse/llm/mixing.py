"""Mixing documents to target shares of source, language and topic."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.tables import key_rows, spare_name, text_of
from reelhouse.sources.warehouse import stored

#: Stands for all values that the targets don't name.
REST = "(rest)"

#: What a text is about, by the first pattern that it holds; all else is prose.
TOPICS = {
    "licence": r"(?i)licen[cs]e|copyright|all rights reserved",
    "contact": r"\w@\w[\w-]*\.\w",
    "table": r"\S \| \S",
}

#: What documents are balanced by.
COLUMNS = ("source", "lang", "topic")
#: Without targets, each value's share of tokens is raised to this power: 1 keeps the natural shares, 0 makes all equal.
#: A value with a tenth of the tokens gets nearly a fifth beside one with the rest.
POWER = 0.7
#: So many of the largest values of a column are balanced one by one. Smaller ones are balanced together, to the sum
#: of their own targets, so values of equal size get equal chances on both sides of the line.
MOST_VALUES = 200

Targets = Mapping[str, Mapping[str, float]]


def topic_of(text: Column, topics: Mapping[str, str] = TOPICS) -> Column:
    """The first topic whose pattern occurs in the text, else ``prose``."""
    found = F.lit("prose")
    for topic, pattern in reversed(topics.items()):
        found = F.when(text.rlike(pattern), topic).otherwise(found)
    return found


def rake(tokens: np.ndarray, shares: list[np.ndarray], rounds: int = 200) -> np.ndarray:
    """Weights per cell that bring the cells' tokens to the given shares along every axis.

    Iterative proportional fitting: each axis in turn is scaled to its shares.
    Shares of values without tokens are spread over the others.
    """
    fitted = tokens / max(tokens.sum(), 1)
    for _ in range(rounds):
        before = fitted
        for axis, share in enumerate(shares):
            now = fitted.sum(axis=tuple(k for k in range(fitted.ndim) if k != axis))
            want = np.where(now > 0, share, 0)
            scale = np.divide(want / max(want.sum(), 1e-12), now, out=np.zeros_like(now), where=now > 0)
            fitted = fitted * scale.reshape([-1 if k == axis else 1 for k in range(fitted.ndim)])
        if np.abs(fitted - before).max() < 1e-12:
            break
    return np.divide(fitted * tokens.sum(), tokens, out=np.zeros_like(fitted), where=tokens > 0)


def tempered(rows: DataFrame, columns: Sequence[str], power: float = POWER) -> Targets:
    """Target shares from the natural ones: those of small values grow, those of large ones shrink.

    What the named values leave of the whole is the others' target.
    """
    targets = {}
    for column in columns:
        sums = rows.groupBy(column).agg(F.sum("tokens").alias("tokens"))
        total = max(sums.agg(F.sum("tokens")).first()[0] or 0, 1)
        want = F.pow(F.col("tokens") / total, F.lit(power))
        whole = max(sums.agg(F.sum(want)).first()[0] or 0.0, 1e-12)
        largest = sums.where(F.col(column).isNotNull()).orderBy(F.desc("tokens"), column).limit(MOST_VALUES)
        targets[column] = {x[column]: x["want"] / whole for x in largest.select(column, want.alias("want")).collect()}
    return targets


def mixture(
    docs: DataFrame,
    targets: Targets | None = None,
    seed: int = 5,
    text_col: str = "text",
    topics: Mapping[str, str] = TOPICS,
    id_col: str = "doc_id",
) -> DataFrame:
    """Chance of each row of a stored table to enter the mixture, and whether it does.

    Tokens are counted as white-space separated words over all rows and raked to
    ``targets``: for each column, shares of all tokens for some of its values,
    with the remainder for all other values together. ``topic`` is told from the
    text. Without targets, ``tempered`` shares of ``COLUMNS`` are used. A row's
    probability is its cell's weight over the largest one, so the mixture is as
    large as it can be without repeating a document. The draw depends on the seed
    and the row's id and text, so it can be repeated on a copy of the table.

    Returns ``row``, ``in_<column>`` for each target (the value, or ``(rest)``),
    ``tokens``, ``probability`` and ``sampled``. Nulls belong to the rest, and a
    column that the table lacks is all rest. Empty texts have no tokens and share
    the chance of their cell, or 1 where a cell has none.
    """
    text, columns = text_of(docs, text_col), list(targets or COLUMNS)
    values = {c: topic_of(text, topics) if c == "topic" else docs[c] if c in docs.columns else F.lit(None) for c in columns}
    words = F.size(F.split(F.trim(text), r"\s+")) - F.when(F.trim(text) == "", 1).otherwise(0)
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), docs[id_col], text), 11) / F.lit(float(1 << 53))
    rows = stored(
        key_rows(docs.select(*[v.cast("string").alias(c) for c, v in values.items()], words.cast("long").alias("tokens"), draw.alias("draw")), "row"),
        "tokens",
    )
    targets = targets or tempered(rows, columns)
    axes = [f"in_{c}" for c in columns]
    rows = rows.select(
        "row", "tokens", "draw", *[F.when(F.col(c).isin(*targets[c]), F.col(c)).otherwise(REST).alias(f"in_{c}") for c in columns]
    )
    levels = [[*targets[c], REST] for c in columns]
    cells = np.zeros([len(x) for x in levels])
    places = [{value: k for k, value in enumerate(level)} for level in levels]
    # At most as many rows as the targets have combinations, whatever the table's size.
    for cell in rows.groupBy(*axes).agg(F.sum("tokens").alias("tokens")).collect():
        cells[tuple(place[cell[a]] for place, a in zip(places, axes))] = cell["tokens"]
    weights = rake(cells, [np.array([*targets[c].values(), max(0.0, 1 - sum(targets[c].values()))]) for c in columns])
    chances = np.where(cells > 0, weights / max(weights.max(), 1e-12), 1.0)
    table = docs.sparkSession.createDataFrame(
        [(*cell, float(chances[at])) for cell, at in zip(product(*levels), np.ndindex(*cells.shape))],
        ", ".join(f"{a} string" for a in axes) + ", probability double",
    )
    return rows.join(F.broadcast(table), axes).select(
        "row", *axes, "tokens", "probability", (F.col("draw") < F.col("probability")).alias("sampled")
    )


def sample_mixture(docs: DataFrame, targets: Targets | None = None, seed: int = 5) -> DataFrame:
    """The rows of a stored table that the mixture takes, all columns unchanged."""
    row = spare_name(docs, "row")
    taken = mixture(docs, targets, seed).where("sampled").select(F.col("row").alias(row))
    return key_rows(docs, row).join(taken, row, "left_semi").drop(row)
