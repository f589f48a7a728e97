"""Near duplicates by SimHash: fingerprints, a Gray-order index over them, and groups of linked documents."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from reelhouse.llm.tables import key_rows, spare_name, text_of
from reelhouse.operators.groups import linked_groups
from reelhouse.sources.warehouse import stored

SEED = 42
LEAF = 16
FANOUT = 8
#: Pairs of index nodes, or of leaves, that are compared at a time.
PAIRS_AT_ONCE = 1 << 18


def fingerprint(text: str, words: int = 3) -> int:
    """SimHash of a text as an unsigned 64-bit number.

    A-Z become lower case, words are what stands between ASCII white space, and
    shingles of ``words`` words are hashed by XXH64, repeats included. A bit is
    set if it is set in more than half of the hashes. A text of fewer words is
    one shingle; one without words has fingerprint 0.
    """
    found = text.encode("utf-8").lower().split()
    if not found:
        return 0
    joined, ends = b" ".join(found), np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(words, len(found))
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts[: len(found) - width + 1].tolist(), ends[width - 1 :].tolist())),
        dtype="<u8",
        count=len(found) - width + 1,
    )
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(text: Column, words: int = 3) -> Column:
    """Column of fingerprints as signed longs."""

    @pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, words) for t in texts], dtype=np.uint64).view(np.int64))

    return of(text)


def gray_rank(value: Column) -> Column:
    """Position of a 64-bit pattern in the Gray code's order, as a signed long."""
    for shift in (1, 2, 4, 8, 16, 32):
        value = value.bitwiseXOR(F.shiftrightunsigned(value, shift))
    return value


def _roots(n: int, a: np.ndarray, b: np.ndarray, root: np.ndarray | None = None) -> np.ndarray:
    """The smallest member of each item's component, given links between items 0 to n - 1."""
    root = np.arange(n) if root is None else root
    while True:
        one, two = root[a], root[b]
        if (one == two).all():
            return root
        np.minimum.at(root, np.maximum(one, two), np.minimum(one, two))
        while (root != (up := root[root])).any():
            root = up


def link_sorted(values: np.ndarray, bits: int) -> np.ndarray:
    """Component of each of the patterns, which are in Gray order, when up to ``bits`` differing bits link two.

    Runs of the order are the leaves of a tree whose nodes know which bits all
    patterns below them share. Two nodes are compared on the bits that both
    have fixed; if these alone differ in more than ``bits`` places, no pair below
    them can be linked and both groups are passed over at once. So are nodes
    whose patterns are in one component already.
    """
    n = len(values)
    root = np.arange(n)
    for shift in range(1, min(LEAF, n)):
        near = np.flatnonzero(np.bitwise_count(values[shift:] ^ values[:-shift]) <= bits)
        root = _roots(n, near, near + shift, root)
    firsts = np.arange(0, n, LEAF)
    levels = [(np.bitwise_and.reduceat(values, firsts), np.bitwise_or.reduceat(values, firsts))]
    while len(levels[-1][0]) > FANOUT:
        ups = np.arange(0, len(levels[-1][0]), FANOUT)
        levels.append((np.bitwise_and.reduceat(levels[-1][0], ups), np.bitwise_or.reduceat(levels[-1][1], ups)))
    top = len(levels[-1][0])
    todo = [(len(levels) - 1, *np.triu_indices(top))]
    while todo:
        level, i, j = todo.pop()
        if len(i) > PAIRS_AT_ONCE:
            half = len(i) // 2
            todo += [(level, i[half:], j[half:]), (level, i[:half], j[:half])]
            continue
        every, some = levels[level]
        fixed = ~(every ^ some)
        near = np.bitwise_count((every[i] ^ every[j]) & fixed[i] & fixed[j]) <= bits
        span = np.arange(0, n, LEAF * FANOUT**level)
        low, high = np.minimum.reduceat(root, span), np.maximum.reduceat(root, span)
        near &= (low[i] != high[i]) | (low[j] != high[j]) | (low[i] != low[j])
        i, j = i[near], j[near]
        if level:
            step = np.arange(FANOUT)
            below_i = (i[:, None, None] * FANOUT + step[:, None] + 0 * step).ravel()
            below_j = (j[:, None, None] * FANOUT + 0 * step[:, None] + step).ravel()
            real = (below_i <= below_j) & (below_j < len(levels[level - 1][0]))
            todo.append((level - 1, below_i[real], below_j[real]))
            continue
        for at in range(0, len(i), PAIRS_AT_ONCE // LEAF**2):
            part = slice(at, at + PAIRS_AT_ONCE // LEAF**2)
            step = np.arange(LEAF)
            a = np.minimum(i[part, None, None] * LEAF + step[:, None] + 0 * step, n - 1).ravel()
            b = np.minimum(j[part, None, None] * LEAF + 0 * step[:, None] + step, n - 1).ravel()
            close = np.bitwise_count(values[a] ^ values[b]) <= bits
            root = _roots(n, a[close], b[close], root)
    return root


def _links(batches: Iterator[pd.DataFrame], bits: int) -> Iterator[pd.DataFrame]:
    """Links of each run of equal (table, part), as pairs of a fingerprint and its component's first one."""

    def of(table: np.ndarray, part: np.ndarray, value: np.ndarray) -> pd.DataFrame:
        run = np.concatenate(([0], np.cumsum((table[1:] != table[:-1]) | (part[1:] != part[:-1]))))
        firsts = np.flatnonzero(np.concatenate(([True], run[1:] != run[:-1])))
        sizes, root = np.diff(np.append(firsts, len(run))), np.arange(len(run))
        for shift in range(1, min(LEAF, sizes.max())):
            near = np.flatnonzero((run[shift:] == run[:-shift]) & (np.bitwise_count(value[shift:] ^ value[:-shift]) <= bits))
            root = _roots(len(run), near, near + shift, root)
        for k in np.flatnonzero(sizes > LEAF):
            at = slice(firsts[k], firsts[k] + sizes[k])
            root[at] = firsts[k] + link_sorted(value[at], bits)
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pd.DataFrame({"a": value[linked].view(np.int64), "b": value[root[linked]].view(np.int64)})

    held: list[tuple[np.ndarray, ...]] = []
    for batch in batches:
        new = (batch["table"].to_numpy(), batch["part"].to_numpy(), batch["fingerprint"].to_numpy().view(np.uint64))
        if not len(new[0]):
            continue
        ends = np.flatnonzero((new[0] != new[0][-1]) | (new[1] != new[1][-1]))
        last = ends[-1] + 1 if len(ends) else 0
        if last or held and (held[0][0][0], held[0][1][0]) != (new[0][0], new[1][0]):
            yield of(*(np.concatenate(x) for x in zip(*held, tuple(x[:last] for x in new))))
            held = []
        held.append(tuple(x[last:] for x in new))
    if held:
        yield of(*(np.concatenate(x) for x in zip(*held)))


def link_fingerprints(distinct: DataFrame, bits: int = 3) -> DataFrame:
    """(node, root) of each distinct ``fingerprint`` linked to another one by up to ``bits`` differing bits.

    The 64 bits are cut into ``bits + 2`` parts. Two linked fingerprints agree in
    at least two of them, so a table for every two parts, dealt out by their
    bits, brings each linked pair together, and none is missed. Within equal
    parts the rows arrive in Gray order and are searched as a tree.
    """
    edges = np.linspace(0, 64, bits + 3).astype(int)
    parts = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges[:-1], edges[1:])]
    masks = [int(np.uint64(a | b).astype(np.int64)) for a, b in combinations(parts, 2)]
    tables = distinct.select(
        "fingerprint", F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in masks])).alias("table", "part")
    )
    dealt = tables.repartition("table", "part").sortWithinPartitions("table", "part", gray_rank(F.col("fingerprint")))
    return linked_groups(dealt.mapInPandas(lambda batches: _links(batches, bits), "a long, b long"))


def near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 3, bits: int = 3
) -> DataFrame:
    """One row per row of a stored table: ``row``, ``doc_id``, ``fingerprint``, ``component_id`` and ``kept``.

    Documents whose fingerprints differ in at most ``bits`` bits are linked, and
    ``component_id`` is the smallest id reachable over links, the document's own
    included; that document's first row is ``kept``. Null texts count as empty,
    and texts without words are linked like others. Null ids are ignored for
    ``component_id`` unless a group has no other, and stay only then.
    """
    read = stored(
        key_rows(docs.select(docs[id_col].alias("doc_id"), text_of(docs, text_col).alias("text")), "row").select(
            "row", "doc_id", fingerprints(F.col("text"), words).alias("fingerprint")
        ),
        "fingerprints",
    )
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row")).alias("first")
    distinct = read.groupBy("fingerprint").agg(first)
    groups = link_fingerprints(distinct, bits)
    rooted = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    smallest = rooted.groupBy("root").agg(F.min("first").alias("smallest"))
    found = stored(rooted.join(smallest, "root").select("fingerprint", "smallest"), "groups")
    return read.join(found, "fingerprint").select(
        "row",
        "doc_id",
        "fingerprint",
        F.col("smallest.doc_id").alias("component_id"),
        (F.col("row") == F.col("smallest.row")).alias("kept"),
    )


def without_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of a stored table that stay when each group of near copies is reduced to one, columns unchanged."""
    row = spare_name(docs, "row")
    kept = near_copies(docs, id_col, text_col).where("kept").select(F.col("row").alias(row))
    return key_rows(docs, row).join(kept, row, "left_semi").drop(row)
