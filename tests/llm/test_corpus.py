"""The corpus operators against plain versions of what they compute, on small made-up rows."""

from __future__ import annotations

import collections
import hashlib
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelhouse.llm import exact, fingerprints, mixing, packing, passages, shards, simhash, toxicity, webpages

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
LONG = "long words come and go " * 3000
TEXTS = ["one two three four five six", "one two three four five six", None, "", "a", "Ünï çödé 日本", LONG, LONG + "x", LONG]


def table(spark, tmp_path, rows, schema):
    path = str(tmp_path / f"t{random.random()}")
    spark.createDataFrame(rows, schema).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture
def docs(spark, tmp_path):
    """Odd rows: null and repeated ids, null, empty, repeated and long texts, and columns named like the library's own."""
    ids = [3, 7, 7, None, 1, 2, 4, 9, 8]
    rows = [(i, t, k, True, "en" if k % 2 else None) for k, (i, t) in enumerate(zip(ids, TEXTS))]
    return table(spark, tmp_path, rows, "doc_id long, text string, row int, kept boolean, lang string")


@pytest.fixture
def empty(spark, tmp_path):
    return table(spark, tmp_path, [], "doc_id long, text string, source string, lang string")


def test_exact_copies(docs):
    found = exact.exact_copies(docs, block_bytes=64).collect()
    groups = collections.defaultdict(list)
    for d in docs.collect():
        groups[d.text or ""].append(d.doc_id)
    expected = collections.Counter()
    for text, ids in groups.items():
        keep = max(ids, key=lambda i: -1 if i is None else i)
        expected.update((i, keep, len(ids), hashlib.sha256(text.encode()).hexdigest()) for i in ids)
    assert collections.Counter((x.doc_id, x.keep_id, x.group_size, x.text_sha256) for x in found) == expected
    assert sum(x.kept for x in found) == len(groups)
    kept = exact.without_exact_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def test_shards_hold_every_record_once(docs):
    rows = shards.shuffle_into_shards(docs, shards=4, bucket_bytes=1000).collect()
    assert collections.Counter(x.record for x in rows) == collections.Counter(docs.collect())
    slots = collections.defaultdict(list)
    for x in rows:
        slots[x.shard].append(x.slot)
        assert x.size == len((x.record.text or "").encode()) + 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_written_shards_are_in_slot_order(spark, docs, tmp_path):
    shards.write_shards(shards.shuffle_into_shards(docs, shards=2), str(tmp_path / "out"), files=2)
    assert spark.read.parquet(str(tmp_path / "out")).count() == len(TEXTS)


def test_fingerprints_follow_the_next_text(docs):
    rows = fingerprints.with_next(docs).collect()
    order = sorted(range(len(TEXTS)), key=lambda k: (docs_id := [3, 7, 7, None, 1, 2, 4, 9, 8][k]) is not None and docs_id or -1)
    after = {a: b for a, b in zip(order, order[1:] + order[:1])}
    pairs = collections.Counter((TEXTS[a] or "", TEXTS[b] or "") for a, b in after.items())
    assert collections.Counter((x.text, x.next_text) for x in rows) == pairs


def test_sketches_estimate_containment(spark, tmp_path):
    words = [f"w{k}" for k in range(4000)]
    rows = [(0, " ".join(words), " ".join(words[:1000])), (1, " ".join(words), " ".join(reversed(words))), (2, "", "")]
    pairs = table(spark, tmp_path, rows, "id int, one string, two string")
    pairs = fingerprints.with_sketch(fingerprints.with_sketch(pairs, "one", "a"), "two", "b")
    near = {x.id: x.near for x in pairs.select("id", fingerprints.containment(F.col("a"), F.col("b")).alias("near")).collect()}
    assert near == {0: 1.0, 1: 0.0, 2: 1.0}


@settings(max_examples=25, deadline=None)
@given(st.integers(2, 400), st.integers(1, 9), st.integers(0, 2**32 - 1))
def test_gray_index_finds_the_same_groups_as_all_pairs(n, flips, seed):
    rng = np.random.default_rng(seed)
    values = rng.integers(0, 2**63, 5, dtype=np.uint64)[rng.integers(0, 5, n)]
    for _ in range(flips):
        values = values ^ (np.uint64(1) << rng.integers(0, 64, n).astype(np.uint64))
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    values = values[np.argsort(rank)]
    a, b = np.nonzero(np.bitwise_count(values[:, None] ^ values) <= 3)
    assert (simhash.link_sorted(values, 3) == simhash._roots(n, a, b)).all()


def test_near_copies(spark, tmp_path, docs):
    rng = random.Random(4)
    text = [rng.choice("alpha beta gamma delta omega".split()) + str(rng.randrange(99)) for _ in range(2000)]
    near = [" ".join(text[:k] + ["changed"] + text[k:]) for k in range(0, 2000, 100)]
    rows = [(k, t) for k, t in enumerate([*near, "something else", None, " ", near[3]])]
    found = simhash.near_copies(table(spark, tmp_path, rows, "doc_id int, text string")).collect()
    prints = np.array([simhash.fingerprint(t or "") for _, t in rows], dtype=np.uint64)
    a, b = np.nonzero(np.bitwise_count(prints[:, None] ^ prints) <= 3)
    root = simhash._roots(len(rows), a, b)
    assert {x.doc_id: x.component_id for x in found} == dict(enumerate(root))
    assert sum(x.kept for x in found) == len(set(root)) < 10
    assert simhash.without_near_copies(docs).columns == docs.columns


def test_repeated_passages(spark, tmp_path):
    rng = random.Random(3)
    base = "".join(rng.choices("abcdefgh ", k=1500))
    texts = [base[a : a + rng.randrange(50, 400)] + "u" * rng.choice([0, 30]) for a in range(0, 1200, 40)]
    texts += ["a" * 900, "ab" * 350, "q" * 279, "r" * 280, "r" * 281, "é" * 200, "", None, base[:500] * 2]
    length = 280
    data = [(t or "").encode() for t in texts]
    counts = collections.Counter(t[i : i + length] for t in data for i in range(len(t) - length + 1))
    found = passages.without_repeated_passages(table(spark, tmp_path, list(enumerate(texts)), "doc_id int, text string"), length).collect()
    assert len(found) == len(texts)
    for x in found:
        covered = bytearray(len(data[x.doc_id]))
        for i in range(len(covered) - length + 1):
            if counts[data[x.doc_id][i : i + length]] > 1:
                covered[i : i + length] = b"\1" * length
        assert bytes(x.kept) == bytes(c for c, gone in zip(data[x.doc_id], covered) if not gone)


def test_packing_is_whole_and_tight(docs):
    tokenizer = Tokenizer.from_file(MODEL)
    rows = packing.packed_documents(docs, MODEL).collect()
    ids = collections.defaultdict(bytes)
    for x in sorted(rows, key=lambda x: x.piece):
        assert x.start * 4 == len(ids[x.row])
        ids[x.row] += bytes(x.ids)
    expected = [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4").tobytes() for t in TEXTS]
    assert collections.Counter(ids.values()) == collections.Counter(expected)
    bins = collections.defaultdict(list)
    for x in rows:
        bins[x.sequence_id].append((x.offset, x.length))
    for places in bins.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= packing.SEQUENCE_TOKENS


@settings(max_examples=400, deadline=None)
@given(st.text(alphabet=st.sampled_from("aAbIΣσİé́'’st.,$ \n\t \u0085\x00\x1c12²日ﬁ_-ß"), max_size=40))
def test_word_ids_are_the_tokenizers(text):
    words = packing.WordIds(open(MODEL, encoding="utf-8").read()) if not WORDS else WORDS[0]
    WORDS[:] = [words]
    assert words.of_text(text) == np.array(words.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


WORDS: list[packing.WordIds] = []


def test_mixture_reaches_its_targets(spark, tmp_path, docs):
    rng = random.Random(1)
    rows = [(k, "w " * rng.randrange(1, 40), "big" if k % 3 else "small", rng.choice(["en", "fr", None])) for k in range(9000)]
    mixed = table(spark, tmp_path, rows, "doc_id int, text string, source string, lang string")
    targets = {"source": {"big": 0.5}, "lang": {"en": 0.4, "xx": 0.1}}
    taken = mixing.mixture(mixed, targets).where("sampled")
    total = taken.agg(F.sum("tokens")).first()[0]
    share = {(x[0], x[1]): x[2] / total for x in taken.groupBy("in_source", "in_lang").agg(F.sum("tokens")).collect()}
    assert sum(v for (s, _), v in share.items() if s == "big") == pytest.approx(0.5, abs=0.03)
    assert sum(v for (_, lang), v in share.items() if lang == "en") == pytest.approx(0.4 / 0.9, abs=0.03)
    assert mixing.sample_mixture(docs).columns == docs.columns


def test_small_languages_grow_without_targets(spark, tmp_path):
    rows = [(k, "three short words", "site", "fr" if k % 10 == 0 else "en") for k in range(9000)]
    mixed = mixing.mixture(table(spark, tmp_path, rows, "doc_id int, text string, source string, lang string"))
    taken = {x[0]: x[1] for x in mixed.where("sampled").groupBy("in_lang").count().collect()}
    assert taken["fr"] == 900 and taken["fr"] / (taken["fr"] + taken["en"]) == pytest.approx(0.177, abs=0.015)


def test_equally_large_sources_get_equal_chances(spark, tmp_path):
    rows = [(k, "same words here", f"site{k % 300}", "en") for k in range(900)]
    mixed = mixing.mixture(table(spark, tmp_path, rows, "doc_id int, text string, source string, lang string"))
    chances = [x.probability for x in mixed.collect()]
    assert len(chances) == 900 and max(chances) - min(chances) < 1e-9


def test_topics_are_told_from_the_text(spark, tmp_path):
    """The address is invented for this test."""
    texts = {"Write to jo.doe@mail.example.org today": "contact", "name | age | town": "table", "All rights reserved.": "licence"}
    texts |= {"she w@s late | ": "prose", "": "prose", "a\\S b": "prose"}
    rows = table(spark, tmp_path, [(t,) for t in texts], "text string").select("text", mixing.topic_of(F.col("text")))
    assert dict(map(tuple, rows.collect())) == texts


def test_toxicity_learns_hidden_words(spark, tmp_path, docs):
    """The insults are invented for this test."""
    rng = random.Random(2)
    plain = [f"{a}{b}{c}" for a in "bdfg" for b in "aeou" for c in ("nd", "rt", "mp")]
    text = lambda bad: " ".join(rng.sample(plain, 20) + ["snorfel"] * bad + ["quizzit"] * bad)
    rows = [(k, text(k % 5 == 0)) for k in range(600)]
    labels = table(spark, tmp_path, [(k, int(k % 5 == 0)) for k in range(400)] + [(None, 1), (5, None)], "doc_id int, toxic int")
    lexicon = toxicity.learn_lexicon(table(spark, tmp_path, rows, "doc_id int, text string"), labels, exceptions=["snorfel tower"])
    assert all((lexicon.score(t) >= toxicity.CUT) == (k % 5 == 0) for k, t in rows)
    assert lexicon.score("such a 5n0rfe1 !") > toxicity.CUT
    assert lexicon.score("ѕnоrfеl") > toxicity.CUT
    assert lexicon.score("the snorfel tower is high") == lexicon.score("") == 0
    assert toxicity.without_toxic(docs, lexicon).count() == len(TEXTS)


PAGE = """<html><head><title>T</title><script>var a="<p>no</p>";</script></head><body class="main"><nav><ul><li>Menu</li></ul></nav>
<div class="cookie-notice">We use cookies</div>{open}<h1>Fish &amp; chips {k}</h1><p>One  <b>bo</b>ld&nbsp;word {k}<br>next</p><p>Last {k}
{close}<section id="comments"><p>First! {k}</p></section><aside>Related {k}</aside><footer>(c) {k}</footer></body></html>"""


@pytest.mark.parametrize("tags", [("<article>", "</article>"), ("<div>", "</div>")])
def test_main_text(spark, tmp_path, tags):
    pages = [(k, f"https://a.example/{k}", PAGE.format(k=k, open=tags[0], close=tags[1]), "x") for k in range(12)]
    pages += [(90, None, None, "x"), (91, "https://b.example", "", None), (91, "nonsense", "just < text", None)]
    found = webpages.extract(table(spark, tmp_path, pages, "page_id int, url string, html string, host string")).collect()
    assert collections.Counter((x.page_id, x.main_text) for x in found) == collections.Counter(
        [(k, f"Fish & chips {k}\nOne bold word {k} next\nLast {k}") for k in range(12)] + [(90, ""), (91, ""), (91, "just < text")]
    )


def test_empty_tables(empty):
    assert exact.exact_copies(empty).count() == shards.shuffle_into_shards(empty).count() == fingerprints.with_next(empty).count() == 0
    assert simhash.near_copies(empty).count() == passages.without_repeated_passages(empty).count() == 0
    assert packing.packed_documents(empty, MODEL).count() == mixing.mixture(empty).count() == 0
    assert toxicity.learn_lexicon(empty, empty.withColumn("toxic", F.lit(1))).weights == {}
    assert webpages.extract(empty.withColumnsRenamed({"source": "url", "text": "html"})).count() == 0
