"""Join helpers that keep null keys out of a single shuffle partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SALT = "_null_key_salt"


def left_join_skipping_null_keys(
    left: DataFrame, right: DataFrame | Sequence[DataFrame], key: str
) -> DataFrame:
    """``left`` left-joined to one or more tables on ``key``, null keys spread.

    A null key never matches, yet all null-key rows hash to the same shuffle
    partition and would form one oversized task. The join therefore also
    matches on a salt column: 0 on every right-hand row and on left rows with
    a key, and a hash of the whole row for left rows without one. Rows with a
    key join exactly as before; null-key rows are spread over all partitions
    and come out with null right-hand columns. The salt is deterministic, so a
    retried task routes every row the same way. Several right-hand tables are
    joined in sequence on the same (key, salt) pair, so the left side is
    shuffled once for all of them.
    """
    rights = [right] if isinstance(right, DataFrame) else list(right)
    salted = left.withColumn(
        _SALT, F.when(F.col(key).isNull(), F.xxhash64(*[F.col(c) for c in left.columns])).otherwise(F.lit(0).cast("long"))
    )
    extra: list[str] = []
    for r in rights:
        # Derived from the key rather than a literal, so the optimizer keeps
        # the salt in the join's partitioning instead of folding it away.
        right_salt = F.when(F.col(key).isNull(), F.lit(-1)).otherwise(F.lit(0)).cast("long")
        salted = salted.join(r.withColumn(_SALT, right_salt), [key, _SALT], "left")
        extra.extend(c for c in r.columns if c != key)
    return salted.select(*left.columns, *extra)


#: Number of tasks that the rows of one key are spread over.
KEY_BUCKETS = 8


def left_join_spreading_keys(left: DataFrame, right: DataFrame, key: str, buckets: int = KEY_BUCKETS) -> DataFrame:
    """``left`` left-joined to a narrow ``right`` on ``key``, every key's rows over several tasks.

    Left rows get a bucket from a hash of the row, and the right-hand table is
    repeated once per bucket, so a key that holds a large share of all rows is
    joined by ``buckets`` tasks. Null keys, which never match, are spread over
    all tasks. The repeated table is always shuffled: sent whole to every task
    it would take ``buckets`` times the memory that its size on disk suggests.
    """
    row_hash = F.xxhash64(*[F.col(c) for c in left.columns])
    salted_left = left.withColumn(_SALT, F.when(F.col(key).isNull(), row_hash).otherwise(F.pmod(row_hash, F.lit(buckets))))
    salts = F.sequence(F.lit(0).cast("long"), F.lit(buckets - 1).cast("long"))
    salted_right = right.where(F.col(key).isNotNull()).withColumn(_SALT, F.explode(salts))
    joined = salted_left.join(salted_right.hint("merge"), [key, _SALT], "left")
    return joined.select(*left.columns, *[c for c in right.columns if c != key])
