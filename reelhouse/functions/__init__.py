"""Column expressions used throughout the warehouse.

They are built-in Spark expressions, so they stay inside whole-stage code
generation and never call Python per row. Only ``functions.texts`` does.
"""

from reelhouse.functions.scalars import (
    calendar_columns,
    first_value,
    imdb_tconst,
    month_key,
    month_start,
    null_sentinel,
    primary_genre,
    release_date_year,
    round_rating,
    safe_double,
    safe_int,
    scaled_rating,
    strip,
    title_year,
)

__all__ = [
    "calendar_columns",
    "first_value",
    "imdb_tconst",
    "month_key",
    "month_start",
    "null_sentinel",
    "primary_genre",
    "release_date_year",
    "round_rating",
    "safe_double",
    "safe_int",
    "scaled_rating",
    "strip",
    "title_year",
]
