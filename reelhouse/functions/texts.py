"""Comparing texts that people typed."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf


def fold_text(text: str | None) -> str | None:
    """Lower case, accents composed, white space of any kind and length as one space, none outside; blank text is null."""
    return unicodedata.normalize("NFC", " ".join((text or "").split()).lower()) or None


def folded(text: Column | str) -> Column:
    """Column of folded texts. Spark has no function that composes accents; apply it to distinct texts."""

    @pandas_udf("string")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(fold_text).astype(object)

    return of(F.col(text) if isinstance(text, str) else text)
