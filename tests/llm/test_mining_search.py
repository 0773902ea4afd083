"""Phrases, keyword search and toxicity against plain Python versions, on made-up rows and on the sample tables."""

import math
import os
import re
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from parlake.llm import jobs, lexical_search, phrases, toxicity
from parlake.model import Tables

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

# Made-up texts: null, empty, without terms, repeated, very long, and with odd characters.
ODD = [None, "", " ;,. \t", "One two", "one TWO one two. one two", "one two", "a\x1cb c\xa0d É é", "x" * 5000, "one two three four five six " * 3000,
       "one\ttwo  one;two", "日本語 テキスト one two", "one\rtwo\x0bone\x0ctwo"]


@pytest.fixture(scope="module")
def odd(spark):
    """Rows with a repeated one, one without an id, and a column that clashes with the operators' own names."""
    rows = [(i, t, ["en", None, "und", "fr"][i % 4], "clash") for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows + [rows[4], (None, "one two nine", "en", "clash")], "doc_id long, text string, lang string, n string").cache()


def plain_collocations(docs, least, k):
    counts = defaultdict(Counter)
    for lang, text in docs:
        for piece in re.split("[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            w = re.findall("[^\x20\x09]+", piece)
            counts[lang or "und"].update(tuple(w[i:i + n]) for n in range(1, 6) for i in range(len(w) - n + 1))
    out = set()
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        kept = {p: c for p, c in f.items() if c >= least and len(p) > 1}
        inner = {p[i:j] for p, c in kept.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and c >= f[p[i:j]]}
        rows = []
        for p, a in kept.items():
            if p not in inner:
                score, cut = min((1000 * a * n // (f[p[:c]] * f[p[c:]]), c) for c in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        out |= {(lang, rank, p.decode(), -a, left, right, n, -score) for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:k], 1)}
    return out


@pytest.mark.parametrize("least,k", [(1, 2000), (2, 5), (3, 2000)])
def test_collocations_of_odd_rows(odd, least, k):
    got = [tuple(r) for r in phrases.collocations(odd, least, k).collect()]
    assert len(got) == len(set(got))
    assert set(got) == plain_collocations([(r.lang, r.text) for r in odd.collect()], least, k)


@pytest.mark.parametrize("share,times", [(1 / 2, 1), (1 / 64, 10**9)])
def test_collocations_do_not_depend_on_the_sample(spark, sf0001, monkeypatch, share, times):
    """A generous sample leaves little to the second pass, one that proposes nothing leaves it everything."""
    monkeypatch.setattr(phrases, "SAMPLE", share)
    monkeypatch.setattr(phrases, "SAMPLE_COUNT", times)
    docs = Tables(spark, sf0001).documents
    got = {tuple(r) for r in phrases.collocations(docs, 20).collect()}
    assert got and got == plain_collocations([(r.lang, r.text) for r in docs.collect()], 20, 2000)


def test_words_that_share_a_checksum(spark):
    """Made-up texts: both names have the same CRC-32."""
    docs = spark.createDataFrame([("plumless tea",)] * 3 + [("buckeroo tea",)] * 2, "text string").selectExpr("text", "'en' AS lang")
    assert {(r.phrase, r.a, r.l, r.r) for r in phrases.collocations(docs, 2).collect()} == {("plumless tea", 3, 3, 5), ("buckeroo tea", 2, 2, 5)}


def test_phrases_are_not_named_by_every_task(spark, monkeypatch):
    """Made-up texts: each of 64 tasks reads all 15 frequent phrases, in texts of its own."""
    made, in_chunks = [], phrases._in_chunks

    def counted(docs, handle, columns, *bitmaps):
        rows = in_chunks(docs, handle, columns, *bitmaps)
        if "phrase" in columns:
            made.append(rows.count())
        return rows

    monkeypatch.setattr(phrases, "_in_chunks", counted)
    docs = spark.range(0, 640, 1, 64).selectExpr("'en' AS lang", "concat('one two three four five. ', id) AS text")
    found = {(r.phrase, r.n) for r in phrases.frequent_phrases(docs).collect()}
    words = "one two three four five".split()
    assert found == {("", 3840)} | {(" ".join(words[i:j]), 640) for i in range(5) for j in range(i + 1, 6)}
    assert 16 <= sum(made) < 16 * 64 / 2


def plain_search(docs, items, k=20):
    held = [(i, Counter(TERM.findall((t or "").translate(LOWER)))) for i, t in docs]
    held = [(i, c) for i, c in held if c]
    total, holding = sum(c.total() for _, c in held), Counter(t for _, c in held for t in c)
    weight = lambda t: math.floor(1000 * math.log((2 * len(held) + 2) / (2 * holding[t] + 1)))
    out = []
    for item, text in items:
        scores = []
        for i, c in held:
            m = 75 + 25 * c.total() * len(held) // total
            score = sum(weight(t) * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m)) for t in TERM.findall((text or "").translate(LOWER)) if t in c)
            if score > 0 and i is not None:
                scores.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_search_of_odd_rows(spark, odd):
    items = [(1, "one TWO"), (2, "six six é nine"), (3, None), (4, "unknown"), (5, ""), (6, "b\x1cx")]
    found = lexical_search.search(odd, spark.createDataFrame(items, "item_id int, text string"), 3)
    assert sorted(map(tuple, found.collect())) == plain_search([(r.doc_id, r.text) for r in odd.collect()], items, 3)


def test_search_in_blocks_with_a_stored_index(spark, sf0001, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK", 15)
    t = Tables(spark, sf0001)
    found = lexical_search.search(t.documents, t.benchmark, index=lexical_search.build_index(t.documents))
    want = plain_search([(r.doc_id, r.text) for r in t.documents.collect()], [(r.item_id, r.text) for r in t.benchmark.collect()])
    assert sorted(map(tuple, found.collect())) == want


def test_bounds_are_never_below_the_scores():
    """Documents of made-up words with repeats from 1 to 100."""
    random = np.random.default_rng(1)
    docs = [Counter({b"w%d" % w: int(n) for w, n in zip(random.integers(0, 300, 60), random.integers(1, 100, 60) ** random.integers(0, 2, 60))})
            for _ in range(50)]
    group = [(i, c.total(), np.array([crc32(t) for t in c], np.uint32), np.array(list(c.values()))) for i, c in enumerate(docs)]
    _, lengths, slots, bits = lexical_search._signed(group, 4096)
    queries = lexical_search.Queries([{b"w%d" % w: 1 + w % 2 for w in random.integers(0, 400, 30)} for _ in range(20)], len(docs), sum(c.total() for c in docs))
    queries.weigh(Counter(t for c in docs for t in c))
    bounds = queries.bounds()(np.array(lengths), slots, bits)
    scores = np.array([[queries.score(i, c, c.total()) for c in docs] for i in range(20)])
    assert (bounds >= scores).all() and np.median(bounds / np.maximum(scores, 1)) < 1.3


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert phrases.collocations(docs).count() == 0
    assert lexical_search.search(docs, spark.createDataFrame([(1, "one")], "item_id long, text string")).count() == 0
    assert toxicity.score_documents(docs, toxicity.learn(docs, labels)).count() == 0


def test_toxic_sentences_are_learned_from_document_labels(spark):
    """Made-up texts: the mild insults stand in one sentence of each toxic document."""
    random = np.random.default_rng(2)
    words = lambda n: " ".join(f"{a}{b}" for a, b in zip(random.choice(["ka", "lo", "mi", "tu"], n), random.choice(["ren", "sol", "dim"], n)))
    rows = []
    for i in range(600):
        sentences = [words(6) for _ in range(random.integers(1, 8))]
        if i % 5 == 0:
            sentences[0] += random.choice([" blockhead", " BLOCKHEADS", " nitwit"])
        rows.append((i, ". ".join(sentences), int(i % 5 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    new = spark.createDataFrame([(1, f"{words(5)}. {words(4)} nitwit {words(2)}! {words(5)}"), (2, words(50)), (3, None), (4, "blockheaded"), (4, "")],
                                "doc_id long, text string")
    first, clean, null, form, empty = toxicity.score_documents(new, model).collect()
    assert first.score > 0.5 and len(first.sentences) == 1 and "nitwit" in first.sentences[0].text
    assert clean.score < 0.2 and not clean.sentences and null.score == empty.score == 0 and form.score > 0.3


def test_toxicity_on_held_out_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    rows = jobs.toxic_documents(spark, folder).where("held_out").join(Tables(spark, folder).labels, "doc_id").select("score", "predicted", "toxic").collect()
    score, predicted, toxic = (np.array(c) for c in zip(*rows))
    better = (score[toxic == 1][:, None] > score[toxic == 0]).mean()
    assert better > 0.9 and predicted[toxic == 1].mean() > 0.6 and predicted[toxic == 0].mean() < 0.02
