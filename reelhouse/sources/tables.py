"""Typed access to the warehouse's inputs stored as Parquet tables.

A folder holds one ``<name>.parquet`` per input. Reading selects only the
declared columns, so Parquet column pruning applies and any extra columns are
ignored; later filters reach the scan as pushed predicates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.sources.warehouse import exists

# Declared types of each input; columns are selected and cast by name.
INPUT_TYPES: dict[str, dict[str, str]] = {
    "ratings": {f.name: f.dataType.simpleString() for f in schemas.RATINGS.fields},
    "tags": {f.name: f.dataType.simpleString() for f in schemas.TAGS.fields},
    "movies": {f.name: f.dataType.simpleString() for f in schemas.MOVIES.fields},
    "links": {f.name: f.dataType.simpleString() for f in schemas.LINKS.fields},
    "title_basics": {c: "string" for c in [*schemas.TITLE_BASICS_COLUMNS, "endYear"]},
    "title_ratings": {c: "string" for c in schemas.TITLE_RATINGS_COLUMNS},
    "title_crew": {c: "string" for c in schemas.TITLE_CREW_COLUMNS},
    "name_basics": {c: "string" for c in schemas.NAME_BASICS_COLUMNS},
    "detail_cache": {"file_name": "string", "payload": "string", "modified_at": "timestamp"},
    "detail_fetches": {
        "tmdb_id": "long",
        "fetched_at": "timestamp",
        "http_status": "int",
        "body": "string",
    },
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _typed(name: str, c: str, typ: str):
    """A column cast to its declared type; a required field that is null raises.

    ``movieId`` also checks the table's other required fields, because every
    result uses it, while a check in a column that nobody reads would be pruned.
    """
    v = F.col(c).cast(typ)
    required = schemas.REQUIRED_LONGS.get(name, ())
    for field in required if c == "movieId" else [c] if c in required else []:
        v = F.when(F.col(field).try_cast("long").isNull(), F.raise_error(F.lit(f"{name}: missing {field}"))).otherwise(v)
    return v


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one input table with its declared column types.

    Columns are bound by name; a null id or timestamp in the activity logs,
    catalogue or links fails the read. ``columns`` narrows the selection
    further; unknown tables are returned as stored.
    """
    df = spark.read.parquet(table_path(root, name))
    types = INPUT_TYPES.get(name)
    if types is None:
        return df.select(*columns) if columns else df
    wanted = columns or list(types)
    return df.select(*[_typed(name, c, types[c]).alias(c) for c in wanted])


@dataclass(frozen=True)
class Inputs:
    """Lazily read inputs of one warehouse build, all from one folder."""

    spark: SparkSession
    root: str

    def table(self, name: str, columns: list[str] | None = None) -> DataFrame:
        return read_table(self.spark, self.root, name, columns)

    @property
    def ratings(self) -> DataFrame:
        return self.table("ratings")

    @property
    def tags(self) -> DataFrame:
        return self.table("tags")

    @property
    def movies(self) -> DataFrame:
        return self.table("movies")

    @property
    def links(self) -> DataFrame:
        return self.table("links")

    @property
    def title_basics(self) -> DataFrame:
        return self.table("title_basics", schemas.TITLE_BASICS_COLUMNS)

    @property
    def title_ratings(self) -> DataFrame:
        return self.table("title_ratings")

    @property
    def title_crew(self) -> DataFrame:
        return self.table("title_crew")

    @property
    def name_basics(self) -> DataFrame:
        return self.table("name_basics")

    @property
    def detail_cache(self) -> DataFrame:
        return self.table("detail_cache")

    @property
    def detail_fetches(self) -> DataFrame | None:
        """The lookup log, or None where no lookup was ever logged."""
        return self.table("detail_fetches") if exists(self.spark, table_path(self.root, "detail_fetches")) else None
