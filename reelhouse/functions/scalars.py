"""Scalar column rules of the warehouse.

Spark 4 runs with ANSI mode on, where a bad cast raises. Every lenient
conversion here therefore goes through ``try_cast`` and friends, which return
null instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The genre list value that means "no genre at all".
NO_GENRES = "(no genres listed)"
# Genre assigned when a movie has no usable genre list.
UNKNOWN_GENRE = "Unknown"
# Missing-value marker of the title-database extracts.
NULL_SENTINEL = "\\N"

_SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (Unicode aware)."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def month_start(epoch_seconds: Column | str) -> Column:
    """First day of the UTC calendar month holding an epoch-second timestamp.

    Pure integer arithmetic on the day number, so the session time zone never
    matters and negative timestamps fall in earlier months.
    """
    ts = _col(epoch_seconds).cast("long")
    days = ((ts - F.pmod(ts, F.lit(_SECONDS_PER_DAY))) / F.lit(_SECONDS_PER_DAY)).cast("int")
    return F.trunc(F.date_from_unix_date(days), "month")


def month_key(month: Column | str) -> Column:
    """yyyyMM integer key of a month (2009-09-01 gives 200909)."""
    d = _col(month)
    return (F.year(d) * 100 + F.month(d)).cast("long")


def calendar_columns(month: Column | str) -> list[Column]:
    """month_key, year, month_number, month_name, quarter, year_month, decade."""
    d = _col(month)
    year = F.year(d).cast("long")
    return [
        month_key(d).alias("month_key"),
        year.alias("year"),
        F.month(d).cast("long").alias("month_number"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        (year - F.pmod(year, F.lit(10))).alias("decade"),
    ]


def primary_genre(genres: Column | str) -> Column:
    """First entry of a pipe-separated genre list, stripped; Unknown if none."""
    g = _col(genres)
    return F.when(g.isNull() | (g == F.lit(NO_GENRES)), F.lit(UNKNOWN_GENRE)).otherwise(
        strip(F.substring_index(g, "|", 1))
    )


def title_year(title: Column | str) -> Column:
    """Year written as ``(YYYY)`` at the very end of a title, else null.

    The title is not trimmed, so a trailing space or line end means no year.
    """
    found = F.regexp_extract(_col(title), r"\(([0-9]{4})\)\z", 1)
    return F.nullif(found, F.lit("")).try_cast("long")


def safe_int(value: Column | str) -> Column:
    """Nullable integer from text or numbers; anything else becomes null.

    Whole numbers written as decimals or in exponent form are accepted
    (``'862.0'``, ``'1e3'``); fractions, junk and values beyond 64 bits give null.
    """
    text = _col(value).cast("string")
    # Decimals keep 18 places, so a smaller fraction must show in the text, or in the double where there is an exponent.
    whole = text.rlike(r"^\s*[+-]?([0-9]+(\.0*)?|[0-9]*\.?[0-9]*[eE]\+?[0-9]+)\s*$")
    d = text.try_cast("decimal(38,18)")
    shifted = text.rlike(r"[eE]-[0-9]+\s*$") & (text.try_cast("double") == d.try_cast("double"))
    return F.when((whole | shifted) & (d == F.floor(d)), d.try_cast("long"))


def safe_double(value: Column | str) -> Column:
    """Nullable double from text or numbers; junk and NaN become null."""
    text = _col(value).cast("string")
    # Type suffixes and hexadecimal forms belong to program code, not to data.
    code = text.rlike(r"(?i)^\s*[+-]?0x|[0-9.][df]\s*$")
    return F.nanvl(F.when(~code, text.try_cast("double")), F.lit(None).cast("double"))


def imdb_tconst(number: Column | str) -> Column:
    """Title-database key: ``tt`` and the number padded to at least 7 digits."""
    n = _col(number)
    return F.when(n.isNotNull(), F.format_string("tt%07d", n.cast("long")))


def first_value(value: Column | str) -> Column:
    """First item of a comma- or pipe-separated list, stripped.

    Null, the missing marker and blank text give null. A comma anywhere wins
    over the pipe: ``'a|b,c'`` gives ``'a|b'``.
    """
    c = _col(value)
    head = F.when(c.contains(","), F.substring_index(c, ",", 1)).otherwise(
        F.substring_index(c, "|", 1)
    )
    missing = c.isNull() | (c == F.lit(NULL_SENTINEL)) | (strip(c) == F.lit(""))
    return F.when(~missing, strip(head))


def null_sentinel(value: Column | str) -> Column:
    """Null for a cell that is exactly the missing marker, else the cell."""
    return F.nullif(_col(value), F.lit(NULL_SENTINEL))


def release_date_year(text: Column | str) -> Column:
    """Year of a valid ``yyyy-MM-dd`` date text; empty or invalid gives null."""
    return F.year(F.try_to_date(_col(text), "yyyy-MM-dd")).cast("long")


def round_rating(mean: Column | str) -> Column:
    """Round to 4 decimal places, exact halves to the even neighbour."""
    return F.rint(_col(mean) * F.lit(10000.0)) / F.lit(10000.0)


def scaled_rating(mean: Column | str) -> Column:
    """A 4-place rating as an exact integer count of ten-thousandths.

    Averages of already rounded means are taken over these integers, so the
    result does not depend on the order in which partitions are summed.
    """
    return F.rint(_col(mean) * F.lit(10000.0)).cast("long")

