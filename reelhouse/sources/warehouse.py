"""Writing and reloading warehouse tables.

Between jobs tables are Parquet. Exports for BI tools are delimited text
with a header, no index column, null as an empty field, empty text as a
quoted empty field, quotes doubled and values untrimmed; reloading such an
export gives the same rows (a reader that does not tell the two empty forms
apart sees empty text as null).

Every write replaces earlier output at its target. A completed write leaves
a ``_SUCCESS`` marker, which is how a restarted job recognises finished
stages; a write interrupted half-way has no marker and is redone.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions import safe_double, safe_int
from reelhouse.session import fresh_dir

CSV_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "quote": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "dateFormat": "yyyy-MM-dd",
}
CSV_READ_OPTIONS = {"header": True, "escape": '"', "multiLine": True, "inferSchema": False}
# Reloading keeps empty text apart from null: with a null marker that never
# occurs in exports, only an empty unquoted field is null and a quoted ""
# stays an empty string.
_RELOAD_OPTIONS = {**CSV_READ_OPTIONS, "nullValue": "\u0001"}


def write_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a fresh table in the session's shared folder and read back.

    This cuts the lineage: if an executor is lost later, only the steps after
    the table run again.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Delimited-text export; ``single_file`` gathers it into one part file.

    One file means one writing task, which suits BI tools that want a single
    file but does not scale; leave it off for large tables.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def _typed(c: str, typ: str):
    if typ == "long":
        return safe_int(c)
    if typ == "double":
        return safe_double(c)
    if typ == "date":
        return F.try_to_date(F.col(c), "yyyy-MM-dd")
    return F.col(c)


def read_csv_table(spark: SparkSession, path: str, types: dict[str, str]) -> DataFrame:
    """Reload an export: columns bound by header name and given their types.

    Integers written as decimals (``1037.0``) read as integers; text comes
    back unchanged, empty text included. Columns of ``types`` absent from the
    file are skipped; extra file columns are ignored.
    """
    raw = spark.read.options(**_RELOAD_OPTIONS).csv(path)
    present = [c for c in types if c in raw.columns]
    return raw.select(*[_typed(c, types[c]).alias(c) for c in present])


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a completed write is present at ``path``."""
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_SUCCESS")
    fs = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(marker))


def complete_folders(spark: SparkSession, parent: str) -> list[str]:
    """The folders directly under ``parent`` that hold a completed write, in name order."""
    p, fs = _path(spark, parent)
    if not fs.exists(p):
        return []
    folders = [s.getPath().toString() for s in fs.listStatus(p) if s.isDirectory()]
    return sorted(f for f in folders if is_complete(spark, f))


def _path(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _path(spark, path)
    return bool(fs.exists(p))


#: Leaves of a plan that hold no rows of their own.
_ROWLESS = {"LogicalRelation", "Range", "OneRowRelation"}


def only_files(df: DataFrame) -> bool:
    """True when every row that ``df`` is made from comes from a file."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return all(leaves.apply(i).nodeName() in _ROWLESS for i in range(leaves.size()))


def content_digest(df: DataFrame) -> str:
    """A digest of the columns and rows of ``df``, whatever the order of the rows."""
    row = F.xxhash64(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}))
    found = df.agg(F.count(F.lit(1)), F.sum(row.cast("decimal(38,0)")), F.bit_xor(row)).first()
    return hashlib.sha256(f"{df.schema.simpleString()} {tuple(found)}".encode()).hexdigest()[:32]


def origin(df: DataFrame) -> str | None:
    """A digest of the steps behind ``df`` and of the files that it reads.

    It changes with a threshold, a switched-off step, any column or a replaced input file,
    and stays the same in another session. Files are told apart by path, size and
    time of change, from one listing per folder. Rows held in memory can't be told
    apart, so there is none for steps that use them.
    """
    if not only_files(df):
        return None
    # All columns of every step, however many there are.
    whole = df._jdf.queryExecution().analyzed().treeString(True, False, 2**31 - 1, False, False)
    found = [re.sub(r"(_\d+)?#\d+L?", "", whole)]
    files = {re.sub(r"^file:/+", "/", f) for f in df.inputFiles()}
    for folder in sorted({f.rsplit("/", 1)[0] for f in files}):
        p, fs = _path(df.sparkSession, folder)
        found += sorted(
            f"{s.getPath()} {s.getLen()} {s.getModificationTime()}"
            for s in fs.listStatus(p)
            if re.sub(r"^file:/+", "/", s.getPath().toUri().toString()) in files
        )
    return hashlib.sha256("\n".join(found).encode()).hexdigest()


#: File beside a stage table's data that holds the digest of its origin. Readers skip names with an underscore.
ORIGIN_FILE = "_origin-"


def is_current(spark: SparkSession, path: str, made_from: str) -> bool:
    """True when a completed write from the same origin is present at ``path``."""
    return is_complete(spark, path) and exists(spark, f"{path}/{ORIGIN_FILE}{made_from}")


def mark_origin(spark: SparkSession, path: str, made_from: str) -> None:
    p, fs = _path(spark, f"{path}/{ORIGIN_FILE}{made_from}")
    fs.create(p).close()
