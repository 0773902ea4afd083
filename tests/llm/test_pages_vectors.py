"""Page and vector operators against plain Python versions."""

import base64
import hashlib
import html
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from parlake.llm import jobs, main_text, url_rules, vector_search, warc
from parlake.model import Tables
from parlake.session import scratch_path


@pytest.fixture(scope="module")
def pages(spark, sf001):
    # Made-up pages: repeated payloads, a null payload, line ends and record headers inside a page.
    odd = [(9001, "http://a.net/x y", "<p>same</p>"), (9003, None, "<p>same</p>"), (9002, "https://b.org/fr/1", "<p>same</p>"),
           (9004, "nothing", None), (9005, "http://c.com", ""), (9006, "HTTP://Up.Example.COM/de/a?b#c", "a\r\n\r\nWARC/1.1\r\nContent-Length: 9\r\n\r\nb")]
    made = spark.createDataFrame(odd, "page_id long, url string, html string")
    return made.union(Tables(spark, sf001).pages.select(made.columns)).cache()


def test_archives_return_every_page(spark, pages):
    folder = scratch_path(spark, "archives")
    warc.write_warc(pages, folder, "2026-01-01T00:00:00Z")
    captures = warc.assemble_captures(warc.read_records(spark, folder)).collect()
    rows = {r.page_id: r for r in pages.collect()}
    last = {}
    for r in rows.values():
        last[r.html or ""] = max(last.get(r.html or "", r.page_id), r.page_id)
    assert len(captures) == len(rows)
    for c in captures:
        row = rows[int(c.metadata.fields["page-id"])]
        payload = (row.html or "").encode()
        assert c.response.digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert int(c.metadata.fields["payload-length"]) == len(payload) and c.request.uri == c.response.uri
        first = last[row.html or ""]
        if first == row.page_id:
            assert c.response.type == "response" and bytes(c.response.payload) == payload
        else:
            assert c.response.type == "revisit" and int(c.metadata.fields["refers-to-page"]) == first


def test_records_can_be_told_apart_and_resolved(spark, pages):
    """Every record has an id of its own, and revisits say where and when their payload was stored."""
    folder = scratch_path(spark, "archives")
    warc.write_warc(pages, folder, "2026-01-01T00:00:00Z")
    headers = [h for f in spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).collect() for h, _ in warc.parse_records(f.content)]
    assert len({h["warc-record-id"] for h in headers}) == len(headers) == 3 * pages.count()
    revisits = [h for h in headers if h["warc-type"] == "revisit"]
    assert {"http://a.net/x%20y", "https://b.org/fr/1"} & {h["warc-target-uri"] for h in revisits}
    stored = {h["warc-payload-digest"]: h["warc-target-uri"] for h in headers if h["warc-type"] == "response"}
    for h in revisits:
        assert h["warc-refers-to-target-uri"] == stored[h["warc-payload-digest"]] and h["warc-refers-to-date"] == "2026-01-01T00:00:00Z"


def test_large_pages_get_smaller_files(spark, monkeypatch):
    monkeypatch.setattr(warc, "FILE_BYTES", 3000)
    folder = scratch_path(spark, "archives")
    table = spark.createDataFrame([(i, "http://a.net", "x" * 1000 + str(i)) for i in range(10)], "page_id long, url string, html string")
    warc.write_warc(table.coalesce(1), folder, "2026-01-01T00:00:00Z")
    assert len(spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).inputFiles()) == 5


def plain_article(page):
    """The texts of the sample pages' article element, block by block."""
    inside = re.search(r"(?s)<article>(.*)</article>", page).group(1)
    blocks = re.split(r"</?(?:p|h1)>", inside)
    texts = (" ".join(html.unescape(re.sub(r"<[^>]*>", " " if "<br" in b else "", b)).split()) for b in blocks)
    return "\n".join(t for t in texts if t)


@pytest.fixture(scope="module")
def trees(spark):
    return main_text.fit_elements(spark)


def test_articles_of_sample_pages(spark, sf001, trees):
    table = Tables(spark, sf001).pages
    rows = {r.page_id: r.html for r in table.collect()}
    got = main_text.extract_main_text(table, trees).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r.text == plain_article(rows[r.page_id]) and r.n_chars == len(r.text)


def test_article_elements_on_unseen_layouts(trees):
    right = total = 0
    for seed in range(5000, 5100):
        page, labels = main_text.sample_page(seed)
        parsed = main_text.Page(page)
        chosen = main_text.decode(parsed.parents, main_text.odds(trees, main_text.describe(parsed)))
        right += sum(a == b for a, b in zip(chosen, labels, strict=True))
        total += len(labels)
        for i, parent in enumerate(parsed.parents):
            assert i == 0 or not chosen[i] or chosen[parent] or not any(
                chosen[a] for a in above(parsed.parents, parent))
    assert right / total > 0.97


def above(parents, i):
    while i >= 0:
        yield i
        i = parents[i]


def test_odd_pages(trees):
    assert main_text.article(None, trees) == "" == main_text.article("", trees)
    main_text.article("<b>" * 3000 + "deep" + "</div>" * 10, trees)
    assert main_text.article("<article><h1>Title</h1><p>one two three four five</p>six seven<hr>eight a<img src='x'>b nine</article>", trees) == (
        "Title\none two three four five\nsix seven\neight ab nine")
    main_text.article("<p>unclosed <!-- comment <a href='x", trees)
    assert main_text.article("<article><h1>A &amp; B</h1><p>one\n  two<p>three &eacute;</article><script>x</script>", trees) == "A & B\none two\nthree é"


BEES = ["Bees in the city", "Many people keep bees on roofs, where there are fewer poisons than in the fields around the towns.",
        "A hive gives up to thirty kilos of honey in good years, and almost none in wet ones."]


@pytest.mark.parametrize("layout", [
    "<table><tr><td><a href='/'>Home</a> <a href='/n'>News</a> <a href='/c'>Contact us</a></td><td>{}</td></tr>"
    "<tr><td colspan=2>Copyright 2020 Bee Press. All rights reserved.</td></tr></table>",
    "<table width='100%'><tr><td><a href='/'>Home</a> | <a href='/n'>News</a> | <a href='/a'>Archive</a></td></tr>"
    "<tr><td>{}</td></tr><tr><td>Copyright 2020 Bee Press</td></tr></table>",
    "<nav><a href='/'>Home</a></nav><main><section class='search-intro'>{}</section></main><form class='search-box'><label>Search</label></form>",
])
def test_layouts_written_by_hand(trees, layout):
    """Made-up pages whose layouts differ from those learned from."""
    title, *paragraphs = BEES
    inside = f"<h1>{title}</h1>" + "".join(f"<p>{p}</p>" for p in paragraphs)
    assert main_text.article(f"<html><body>{layout.format(inside)}</body></html>", trees) == "\n".join(BEES)


def test_introduction_named_like_a_form(trees):
    title, first, second = BEES
    page = f"<main><h1>{title}</h1><section class='search-intro'><p>{first}</p></section><p>{second}</p></main>"
    assert main_text.article(page, trees) == "\n".join(BEES)


def plain_verdict(url, rules, default="allow"):
    rest = (url or "").partition("://")[2] if "://" in (url or "") else ""
    host = re.match(r"[^/?#]*", rest).group()
    path = re.match(r"[^?#]*", rest[len(host):]).group()
    host = re.sub("[A-Z]", lambda m: m.group().lower(), host)
    fits = [(len(h + p), v, h + p) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, max(fits)[2] if fits else None, max(fits)[1] if fits else default)


def test_url_rules_equal_plain_search(spark, pages):
    rules = [*jobs.URL_RULES, ("a.net", "/x", "allow"), ("example.com", "/d", "allow")]
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    urls = pages.withColumn("verdict", F.lit("clash")).withColumn("best", F.lit("clash")).withColumn("digest", F.lit("clash"))
    got = url_rules.judge_urls(urls, table).collect()
    assert len(got) == pages.count()
    for r in got:
        assert (r.host, r.path, r.rule, r.verdict) == plain_verdict(r.url, rules)
    assert {r.verdict for r in url_rules.judge_urls(pages, table.limit(0)).collect()} == {"allow"}


def test_rules_that_share_a_short_hash(spark, pages, monkeypatch):
    """With one hex digit, most of these rules share theirs with another; only the full digest tells them apart."""
    monkeypatch.setattr(url_rules, "SHORT_HASH", 1)
    rules = [*jobs.URL_RULES, *[(f"{c}.example.net", "/", "block") for c in "abcdefghijklmnopqrst"]]
    got = url_rules.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"))
    for r in got.collect():
        assert (r.host, r.path, r.rule, r.verdict) == plain_verdict(r.url, rules)


def brute(vectors, k):
    ids = np.array(sorted(vectors))
    x = np.array([vectors[i] for i in ids.tolist()], float)
    out = {}
    for q in ids[ids % 20 == 0].tolist():
        score = (x * np.array(vectors[q], float)).sum(axis=1)
        order = [i for i in np.lexsort((ids, -np.round(score, 12))) if ids[i] != q][:k]
        out[q] = [(int(ids[i]), score[i]) for i in order]
    return out


def searched(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def test_search_with_factor_one_is_exact(spark, monkeypatch):
    rnd = np.random.RandomState(0)
    vectors = {i: rnd.randn(8).round(2).tolist() for i in range(3000)}
    vectors |= {i: vectors[5] for i in range(3000, 3400)}  # many equal vectors
    odd = [(4000, None), (4020, [0.0] * 8), (4040, [1.0, None] + [0.0] * 6), (4060, [float("nan")] * 8), (0, vectors[0])]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>").withColumn("rank", F.lit(0))
    monkeypatch.setattr(vector_search, "SHARD", 1000)
    monkeypatch.setattr(vector_search, "BLOCK", 50)
    got, want = searched(vector_search.nearest(table, F.col("vec_id") % 20 == 0, 20, relax=1.0)), brute(vectors, 20)
    assert got.keys() == want.keys()
    for q in want:
        assert [i for i, _ in got[q]] == [i for i, _ in want[q]]
        assert np.allclose([s for _, s in got[q]], [s for _, s in want[q]])


def test_search_recall(spark, data_dir):
    import os
    folder = os.path.join(data_dir, "sf0.1")
    vectors = {r.vec_id: r.embedding for r in Tables(spark, folder).embeddings.collect()}
    got, want = searched(jobs.nearest_vectors(spark, folder)), brute(vectors, 20)
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in want[q]}) for q in want)
    assert hits >= 0.95 * 20 * len(want)


def test_search_of_few_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 2.0]), (1, [1.0, 1.0]), (2, [1.0])], "vec_id long, embedding array<double>")
    assert searched(vector_search.nearest(table, F.col("vec_id") % 20 == 0)) == {0: [(1, 3.0)]}
    assert vector_search.nearest(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0
