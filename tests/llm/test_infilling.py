"""Rearranged texts: exact round trips, digests and even use of both forms."""

from __future__ import annotations

import collections
import hashlib
import random
import re

from pyspark.sql import functions as F

from reelhouse.llm import infilling
from tests.llm.test_corpus import table

TEXTS = [None, "", "\n", "one line", "a\nb\n", "has <S> in it\nx", "é\n日本\n\n", "<", "long line " * 30_000, "many\nlines\n" * 40_000]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_round_trip(spark, tmp_path):
    rng = random.Random(9)
    texts = TEXTS + ["".join(rng.choices("ab<SPM>\n", k=rng.randrange(60))) for _ in range(300)]
    rows = [(None if k == 3 else k // 2, t, "x") for k, t in enumerate(texts)]
    docs = table(spark, tmp_path, rows, "doc_id int, text string, form string")
    made = infilling.rearranged_texts(docs, percent=80)
    back = made.select("doc_id", "form", "text", infilling.restored_text(F.col("text"), F.col("form")).alias("old")).collect()
    assert collections.Counter((x.doc_id, x.old) for x in back) == collections.Counter((i, t or "") for i, t, _ in rows)
    assert {x.form for x in back} == {"plain", "psm", "spm"}
    digests = infilling.rearrangement_digests(docs, percent=80).collect()
    assert collections.Counter((x.doc_id, x.form, x.output_sha256, x.restored_sha256) for x in digests) == collections.Counter(
        (x.doc_id, x.form, sha(x.text), sha(x.old)) for x in back
    )


def test_parts_end_between_lines():
    text = "a\nbb\n\nccc"
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    ends = {len("".join(lines[:k])) for k in range(5)}
    seen = set()
    for doc_id in range(200):
        n, form, first, last = infilling.rearrangement(text, str(doc_id))
        assert n == 4 and form in infilling.ORDERS and first <= last
        seen |= {first, last}
    assert seen == ends


def test_empty_table(spark, tmp_path):
    docs = table(spark, tmp_path, [], "doc_id long, text string")
    assert infilling.rearrangement_digests(docs).count() == infilling.rearranged_texts(docs).count() == 0
