"""Text operators against plain Python versions, on made-up rows and on the sample tables."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from parlake.llm import jobs, mixing, near_dedup, packing, pii, quality, token_count
from parlake.llm.components import connected_components
from parlake.model import Tables

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile("[^\\x20\\x09-\\x0D]+")

# Made-up documents: odd, empty, null, repeated and clashing ones.
ODD = [None, "", " \n\t ", "one", "one two three", "a b c d", "A B c d", "é É é ß İ", "x" * 5000, "word " * 3000,
       "1 " * 4000, "a" + " " * 30000 + "b", "line\nline\n\nline \nother", "日本語 テキスト", "a\x1cb c\xa0d", "<|endoftext|> end<|endoftext|>", "a  b \n c  ",
       "mail a@b.cd.@x.yz _e@f.gh a@b@c.com x@y", "1.2.3.4 256.1.1.1 1.2.3.4.5 001.02.3.04 1.2.3", "4111 1111 1111 1111 and 4111111111111112",
       "+1 (076) 555-8046 or +12 3 or +1234567890123456", 'token = "254a3ed195c502ef96b5857aa82e5fbcfb6b6856" here',
       "𝒳 me@mail.example.com 𝒳 10.0.0.1"]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, "en", f"src{i % 3}" if i % 5 else None, len(t or "")) for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows + [rows[6], (None, "null id words in here", None, None, None)], SCHEMA).cache()


@pytest.fixture(scope="module")
def documents(spark, sf001):
    return Tables(spark, sf001).documents


def both(odd, documents):
    return odd.union(documents.withColumn("doc_id", F.col("doc_id") + 1000).select(odd.columns))


def base_spans(text):
    """Spans by plain patterns, with the checks spelled out."""
    def luhn(n):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(n))) % 10 == 0

    rules = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(re.sub("[ -]", "", m)) <= 19 and luhn(re.sub("[ -]", "", m))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(re.sub("[^0-9]", "", m)) <= 15)]
    return [(kind, m.start(), m.end()) for kind, rule, ok in rules for m in re.finditer(rule, text or "") if ok(m.group())]


def test_fixed_patterns_equal_plain_search(odd, documents):
    texts = {r.doc_id: r.text for r in both(odd, documents).collect()}
    rows = pii.find_personal_data(both(odd, documents)).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        assert [tuple(s) for s in row.base] == base_spans(texts[row.doc_id])


def test_text_with_very_many_matches(spark):
    text = "x@y.z and " + "10.0.0.1 é 300.1.1.1 " * 50_000
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    row = pii.find_personal_data(docs, pii.SpanModel(-9.0, {}, {})).first()
    assert [tuple(s) for s in row.base] == base_spans(text)
    assert len(row.base) == 50_001 and not row.weak


def test_keys_are_learned_from_votes(odd, documents):
    model = pii.fit_spans(documents)
    assert model.reliability["context"][1][0] > model.reliability["context"][1][1]
    rows = {r.doc_id: r.weak for r in pii.find_personal_data(odd, model).collect()}
    assert [s.kind for s in rows[21]] == ["key"]
    # A made-up checksum and a plain long word are not personal data.
    clean = odd.sparkSession.createDataFrame([(1, "sha256 checksum 254a3ed195c502ef96b5857aa82e5fbcfb6b6856"), (2, "a" * 40)], "doc_id long, text string")
    assert all(not r.weak for r in pii.find_personal_data(clean, model).collect())


def test_accounts_without_spaces_and_assigned_keys(spark, documents):
    """Account numbers of banks' public examples, and a key made up for the test."""
    key = "254a3ed195c502ef96b5857aa82e5fbcfb6b6856"
    accounts = ["DE89370400440532013000", "GB82WEST12345698765432", "FR1420041010050500013M02606", "ES9121000418450200051332",
                "IT60X0542811101000000123456", "AT611904300234573201", "CH9300762011623852957", "DE89 3704 0044 0532 0130 00"]
    cases = [(f"IBAN {a} BIC", a, "account") for a in accounts] + [
        (f"{name}={key}&x=1", key, "key") for name in ("token", "access_token", "SERVICE_SECRET_ACCESS_KEY")]
    table = spark.createDataFrame([(i, text) for i, (text, *_) in enumerate(cases)], "doc_id long, text string")
    model = pii.fit_spans(documents)
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.weak] for r in pii.find_personal_data(table, model).collect()}
    masked = {r.doc_id: r.text for r in pii.mask_personal_data(table, model).collect()}
    for i, (text, secret, kind) in enumerate(cases):
        at = text.index(secret)
        assert found[i] == [(kind, at, at + len(secret))]
        assert masked[i] == text.replace(secret, f"[{kind.upper()}]")


def test_masking_leaves_clean_texts_alone(odd, documents):
    model = pii.fit_spans(documents)
    whole = both(odd, documents).withColumn("kept", F.lit(1))
    masked = pii.mask_personal_data(whole, model)
    assert masked.columns == whole.columns and masked.count() == whole.count()
    spans = {(r.doc_id): (r.base, r.weak) for r in pii.find_personal_data(whole, model).collect()}
    before = {r.doc_id: r for r in whole.collect()}
    for row in masked.collect():
        assert not base_spans(row.text)
        if not any(spans[row.doc_id]):
            assert row == before[row.doc_id]
    assert {r.doc_id: r.text for r in masked.collect()}[22] == "𝒳 [EMAIL] 𝒳 [IP]"


def plain_quality(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


def test_quality_measures_equal_plain_count(odd, documents):
    judged = quality.judge_quality(both(odd, documents), carry=("text", "source")).collect()
    assert len(judged) == 1025
    for row in judged:
        want = plain_quality(row.row.text)
        assert tuple(row[m] for m in quality.MEASURES) == want
        assert row.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert not (row.base_failed and row.kept)


def test_bad_hosts_lose_their_weak_documents(spark):
    good, weak, bad = "plain words that make a sentence " * 1, " ".join(f"w{i} ***" for i in range(30)), "short"
    fine = " ".join(f"word{i}" for i in range(30))
    rows = [(i, bad, "bad") for i in range(50)] + [(100, weak, "bad"), (101, fine, "bad"), (102, weak, "good")] + [
        (200 + i, fine, "good") for i in range(50)]
    kept = {r.doc_id for r in quality.keep_good(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert kept == {101, 102} | {200 + i for i in range(50)} and good


def plain_groups(rows, width, percent):
    """Components by comparing all pairs that share a shingle."""
    sets = []
    for _, text in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        sets.append({tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    having, root = defaultdict(list), list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, s in enumerate(sets):
        for other, n in Counter(j for x in s for j in having[x]).items():
            if 100 * n >= percent * (len(s) + len(sets[other]) - n):
                root[find(i)] = find(other)
        for x in s:
            having[x].append(i)
    lowest = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            lowest[find(i)] = min(lowest.get(find(i), doc_id), doc_id)
    return sorted(((rows[i][0], len(s), lowest.get(find(i)) if s else rows[i][0]) for i, s in enumerate(sets)), key=repr)


@pytest.mark.parametrize("width", [4, 5])
def test_near_duplicates_equal_all_pairs(odd, documents, width):
    rows = [(r.doc_id, r.text) for r in both(odd, documents).select(F.col("doc_id") * 1000 + F.length("text") % 7, "text").toDF("doc_id", "text").collect()]
    table = odd.sparkSession.createDataFrame(rows, "doc_id long, text string")
    got = near_dedup.near_duplicates(table, width).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in got), key=repr) == plain_groups(rows, width, 80)


def test_large_group_of_near_copies(spark):
    """Many copies, each with its own changes, so that some reach others only through a third."""
    rnd = np.random.RandomState(1)
    base = [f"w{i}" for i in range(120)]
    rows = []
    for i in range(400):
        words = list(base)
        for at in rnd.choice(120, rnd.randint(1, 5), replace=False):
            words[at] = f"c{i}-{at}"
        rows.append((i, " ".join(words)))
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_dedup.near_duplicates(table).collect()
    assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in got), key=repr) == plain_groups(rows, 5, 80)


def test_copies_without_an_id_join_their_group(spark):
    words = [f"w{i}" for i in range(100)]
    text, near = " ".join(words), " ".join([*words[:-1], "other"])
    lone, lone_near = text.replace("w", "v"), near.replace("w", "v")
    rows = [(None, text), (7, text), (5, text), (3, near), (None, "a text of its own"), (None, lone), (None, lone_near)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = Counter((r.doc_id, r.component_id, r.kept) for r in near_dedup.near_duplicates(table).collect())
    assert got == {(None, 3, False): 1, (7, 3, False): 1, (5, 3, False): 1, (3, 3, True): 1, (None, None, True): 2, (None, None, False): 1}
    left = [r.text for r in near_dedup.drop_near_duplicates(table).collect()]
    assert len(left) == 3 and {near, "a text of its own"} < set(left)


def test_dedup_keeps_one_of_each_group(odd):
    kept = near_dedup.drop_near_duplicates(odd.withColumn("kept", F.lit("x")))
    assert kept.columns[-1] == "kept"
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len(set(ids)) and {0, 1, 2, 5} <= set(ids) and 6 not in ids and None in ids


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100)] + [(200, 300 + i) for i in range(50)] + [(7, 7), (300, 200)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(101)} | {200: 200} | {300 + i: 200 for i in range(50)}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for run in (pii.find_personal_data, pii.mask_personal_data, quality.keep_good, quality.judge_quality, near_dedup.near_duplicates,
                near_dedup.drop_near_duplicates, mixing.mix_sources):
        assert run(empty).count() == 0
    assert packing.pack_documents(empty, jobs.tokenizer_path("byte_bpe_50k"), 1).count() == 0
    assert token_count.count_tokens(empty, jobs.tokenizer_path("word_bpe_49k.json")).count() == 0


def test_poisson_counts_follow_the_rate(spark):
    table = spark.range(20000).select(mixing.uniform(F.col("id")).alias("u"))
    for rate in (0.0, 0.3, 2.5, 900.0):
        count = F.size(F.filter(mixing.poisson_table(F.lit(rate)), lambda c: c < F.col("u")))
        mean, variance = table.agg(F.avg(count), F.var_pop(count)).first()
        assert abs(mean - rate) <= 5 * (rate / 20000) ** 0.5 and abs(variance - rate) <= 0.05 * rate


def test_mix_reaches_target_weights(documents, odd):
    mixed = mixing.mix_sources(documents, weights={"src0": 3.0, "src1": 1.0})
    assert mixed.columns == documents.columns
    size = {r.source: r.size for r in mixed.groupBy("source").agg(F.sum(F.octet_length("text")).alias("size")).collect()}
    assert set(size) == {"src0", "src1"} and 1.5 < size["src0"] / size["src1"] < 6
    again = mixing.mix_sources(documents.repartition(7), weights={"src0": 3.0, "src1": 1.0})
    assert sorted(map(repr, again.collect())) == sorted(map(repr, mixed.collect()))
    assert mixing.mix_sources(odd.withColumn("rate", F.lit(1))).columns == [*odd.columns, "rate"]


def test_packed_pieces_rebuild_the_documents(odd, documents):
    path = jobs.tokenizer_path("byte_bpe_50k")
    tokenizer = Tokenizer.from_file(jobs.tokenizer_path("byte_bpe_50k.json"))  # the same vocabulary
    table = both(odd, documents).withColumn("doc_id", F.monotonically_increasing_id()).cache()
    ids = {r.doc_id: np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4") for r in table.collect()}
    pieces = packing.pack_documents(table, path, 1).collect()
    windows, found = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert p.ids_crc32 == zlib.crc32(ids[p.doc_id][p.start:p.start + p.length].tobytes()) and p.doc_tokens == len(ids[p.doc_id])
        windows[p.sequence_id].append((p.offset, p.length))
        found[p.doc_id].append((p.start, p.length))
    for spans in [*windows.values(), *found.values()]:
        at = 0
        for start, length in sorted(spans):
            assert start == at and length > 0
            at += length
    assert all(sum(n for _, n in found[i]) == len(x) for i, x in ids.items())
    assert all(sum(n for _, n in w) <= 2048 for w in windows.values())
    assert sum(map(len, ids.values())) > 0.95 * 2048 * len(windows)


def test_token_counts_equal_the_tokenizer(odd, documents):
    path = jobs.tokenizer_path("word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    table = both(odd, documents).withColumn("doc_id", F.monotonically_increasing_id()).cache()
    texts = {r.doc_id: r.text or "" for r in table.collect()}
    for r in token_count.count_tokens(table, path).collect():
        want = len(tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids)
        assert (r.n_tokens, r.n_bytes, r.over_limit) == (want, len(texts[r.doc_id].encode()), want > 2048)


def test_very_long_words_equal_the_tokenizer():
    file = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    rnd = np.random.default_rng(5)
    words = ["".join(rnd.choice(list(letters), size)) for letters, size in (
        ("abcdefghijklmnopqrstuvwxyz", 1500), ("ab", 3001), ("aaab", 20_000), ("etaoinéß", 50_000), ("a", 4097), ("日本語", 2000), ("abcdefghijklmnopqrstuvwxyz", 300_000))]
    store = token_count.segment_counts(file)
    counted = [sum(store.values[c] for c in store.add([w])[0]) for w in words]
    assert counted == [len(Tokenizer.from_file(file).encode(w, add_special_tokens=False).ids) for w in words]


def test_personal_data_report(spark, sf001):
    documents = {r.doc_id: r.text for r in Tables(spark, sf001).documents.collect()}
    for r in jobs.personal_data(spark, sf001).collect():
        want = base_spans(documents[r.doc_id])
        joined = ",".join(f"{k}:{a}:{b}" for k, a, b in want)
        assert r.base_sha256 == hashlib.sha256(joined.encode()).hexdigest() and r.spans.startswith(joined)
        assert (r.n_email, r.n_ip, r.n_card, r.n_phone) == tuple(sum(k == x for k, _, _ in want) for x in ("email", "ip", "card", "phone"))
