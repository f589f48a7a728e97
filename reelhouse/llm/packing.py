"""Tokenized documents packed into training sequences of fixed length."""

from __future__ import annotations

import re
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelhouse.llm.tables import key_rows, text_of
from reelhouse.sources.warehouse import stored

SEQUENCE_TOKENS = 4096
END_ID = 1
#: Pieces that are packed together; each such group leaves a few sequences partly filled.
GROUP_PIECES = 20_000
#: Words whose ids a worker remembers.
CACHED_WORDS = 1_000_000
LETTERS_AND_SIGNS = re.compile(r"([^\W\d_]+)([^\w\s]+)")


class WordIds(dict):
    """Token ids of words as little-endian 32-bit numbers, found when first asked for.

    For tokenizers that lower-case, drop white space, split letters from signs
    and merge bytes within a word whose end is marked. Ids within a text then
    depend on one word only. Words of letters go through a faster
    implementation of the same merges, all others through the tokenizer itself.
    """

    def __init__(self, model: str) -> None:
        self.tokenizer = Tokenizer.from_str(model)
        printable = [b for b in range(256) if 33 <= b <= 126 or b >= 161 and b != 173]
        others = [b for b in range(256) if b not in printable]
        byte = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}
        ranks = {}
        for token, rank in self.tokenizer.get_vocab(with_added_tokens=False).items():
            inner = token.removesuffix("</w>")
            ranks[bytes(byte[c] for c in inner) + b"\0" * (inner != token)] = rank
        self.merges = tiktoken.Encoding("words", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, word: str) -> bytes:
        plain = unicodedata.is_normalized("NFC", word) and word == word.lower()
        if plain and word.isalpha():
            ids = self.merges.encode_ordinary(word + "\0")
        elif plain and (parts := LETTERS_AND_SIGNS.fullmatch(word)):
            return self.setdefault(word, self[parts[1]] + self[parts[2]])
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return self.setdefault(word, np.array(ids, dtype="<u4").tobytes())

    def of_text(self, text: str) -> bytes:
        if len(self) > CACHED_WORDS:
            self.clear()
        if "\u03a3" not in text:  # capital sigma has two small forms, which the tokenizer chooses by itself
            text = text.lower()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


_word_ids: dict[int, WordIds] = {}


def token_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    limit: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
) -> DataFrame:
    """Every document's token ids, closed by ``end_id`` and cut into pieces of at most ``limit`` ids.

    Returns (row, doc_id, piece, start, length, ids), with ids as little-endian
    32-bit numbers. Null texts are empty and give one piece with the end id.
    The tokenizer comes in the tokenizers library's JSON format and is of the
    kind that ``WordIds`` describes.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        model = spark.sparkContext.broadcast(file.read())

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key = zlib.crc32(model.value.encode("utf-8"))
        if key not in _word_ids:
            _word_ids[key] = WordIds(model.value)
        for batch in batches:
            rows = []
            for row, doc_id, text in zip(batch["row"], batch["doc_id"], batch["text"]):
                ids = _word_ids[key].of_text(text) + end_id.to_bytes(4, "little")
                for piece, at in enumerate(range(0, len(ids), 4 * limit)):
                    part = ids[at : at + 4 * limit]
                    rows.append((row, doc_id, piece, at // 4, len(part) // 4, part))
            out = pd.DataFrame(rows, columns=["row", "doc_id", "piece", "start", "length", "ids"])
            yield out.assign(doc_id=out["doc_id"].astype(object).where(out["doc_id"].notna(), None))

    texts = key_rows(docs.select(docs[id_col].cast("string").alias("doc_id"), text_of(docs, text_col).alias("text")), "row")
    pieces = texts.mapInPandas(cut, "row binary, doc_id string, piece int, start long, length long, ids binary")
    return pieces.withColumn("doc_id", F.col("doc_id").cast(docs.schema[id_col].dataType))


def fill_bins(lengths: np.ndarray, limit: int = SEQUENCE_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each length, longest first, by the sum-of-squares rule.

    Open bins are counted by the gap that is left in them. Each item goes where
    the sum of the squared counts becomes smallest, so that no gap piles up and
    later items find all sorts of gaps; of equal choices the tightest is taken.
    """
    counts = np.zeros(limit + 1, dtype=np.int64)
    open_bins: list[list[int]] = [[] for _ in range(limit + 1)]
    bins, offsets, made = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    for k in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[k])
        # What each gap from size to limit would add; a full bin no longer counts, and a new one had no count.
        change = 2 * (counts[: limit - size + 1] - counts[size:]) + 2
        change[0] -= 1 + 2 * counts[0]
        change[-1] -= 1
        change[:-1][counts[size:limit] == 0] = np.iinfo(np.int64).max
        gap = size + int(np.argmin(change))
        if gap == limit:
            bins[k], made = made, made + 1
        else:
            bins[k] = open_bins[gap].pop()
            counts[gap] -= 1
        offsets[k] = limit - gap
        if gap > size:
            open_bins[gap - size].append(int(bins[k]))
            counts[gap - size] += 1
    return bins, offsets


def pack(pieces: DataFrame, limit: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """(row, piece, sequence_id, offset) of each piece, packed into sequences of at most ``limit`` tokens.

    Pieces are dealt by a hash to groups of about ``group_pieces``, which are
    packed independently. No piece is longer than ``limit``.
    """
    groups = -(-max(pieces.count(), 1) // group_pieces)
    dealt = pieces.select("row", "piece", F.col("length").cast("int").alias("length")).withColumn(
        "group", F.pmod(F.xxhash64("row", "piece"), F.lit(groups))
    )

    def fill(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "row", "piece"], ascending=[False, True, True])
        bins, offsets = fill_bins(group["length"].to_numpy(), limit)
        return pd.DataFrame(
            {"row": group["row"], "piece": group["piece"], "sequence_id": group["group"] * (1 << 32) + bins, "offset": offsets}
        )

    return dealt.groupBy("group").applyInPandas(fill, "row binary, piece int, sequence_id long, offset long")


def packed_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every piece of every document with its ids and its place: ``token_pieces`` plus ``sequence_id`` and ``offset``."""
    pieces = stored(token_pieces(docs, tokenizer_file, id_col, text_col), "pieces")
    return pieces.join(pack(pieces), ["row", "piece"])
