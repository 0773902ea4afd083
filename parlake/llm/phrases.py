"""Frequent phrases of two to five words whose words belong together, mined with few counts.

A small sample of the documents proposes phrases. One pass over all documents then counts, exactly,
the proposed phrases and their negative border: phrases that were not proposed although both phrases
one word shorter within them were. A border phrase that proves frequent may have frequent extensions
that were not counted. In that case another pass counts every phrase whose parts are frequent or not
known yet, which leaves nothing open. So the counts do not depend on the sample, only the effort does.

Phrases are counted by a key of 80 bits, which keeps the shuffle small: among a billion phrases, the chance
that one of ten million frequent ones shares its key is about one in a hundred million. The words of frequent
phrases are then read from the texts, first from a small share of them. Most phrases are found there, and larger
shares only give the words still missing, so a phrase is not handed over by every task that meets it. Between
passes, phrases are looked up in a bitmap of hashes, whose size does not grow with the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parlake.llm.common import cut
from parlake.llm.words import END, numbered_words

LONGEST = 5
# The share of documents that proposes phrases, and how often it must hold one.
SAMPLE, SAMPLE_COUNT = 1 / 64, 3
BITS = 26  # the bitmaps take 8 MB
CHUNK = 6 << 20  # bytes of text counted at once
SHARES = 64  # in which a language's phrases are ranked first
# The texts, in 64 shares, that are searched one range after the other for the words of frequent phrases.
SEARCHED = [(0, 1), (1, 8), (8, 64)]

# A to Z in lower case; the ends of pieces.
PIECES = bytes(END[0] if chr(b) in ".,;:!?\n\x0b\x0c\r" else b + 32 if chr(b) in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" else b for b in range(256))

# A phrase's key is its hash and further bits of another one.
KEY = ["hash", "more"]
COUNTED = pa.schema([("hash", pa.int64()), ("more", pa.int16()), ("n", pa.int64())])
NAMED = pa.schema([("hash", pa.int64()), ("more", pa.int16()), ("lang", pa.string()), ("words", pa.int32()), ("phrase", pa.binary())])


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def _in(bitmap: np.ndarray | None, slots: np.ndarray) -> np.ndarray:
    if bitmap is None:
        return np.ones(len(slots), bool)
    return (bitmap[slots >> 3] >> (slots & 7).astype(np.uint8)) & 1 == 1


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BITS)).astype(np.int64)


def phrases_in(lang: str, words: pa.Array, text: np.ndarray, likely: np.ndarray | None, counted: np.ndarray | None) -> Iterator[tuple]:
    """The phrases to count in a text of word numbers: their length, a place where each occurs, how often, and both parts of their keys.

    Without ``counted``: the phrase of no words, which counts all words, then words, and phrases whose two
    parts are ``likely``. With it, the bitmap by which an earlier pass chose what to count: phrases it left
    out whose two parts are likely or were left out too.
    """
    names = np.array([lang.encode(), *words.to_pylist()], object)
    first, second = (hash_array(names, hash_key=key, categorize=False) for key in ("phrases by hash.", "and further bits"))
    word_hash, word_more = _mix(first[1:] ^ _mix(first[:1])), (second[1:] ^ _mix(second[:1])) >> np.uint64(32)
    word_more = word_more.astype(np.uint32)
    if counted is None:
        yield 0, np.zeros(1, np.int64), np.array([np.count_nonzero(text)]), first[:1], (second[:1] >> np.uint64(48)).astype(np.uint16)
    hashes, more, codes, reached = word_hash[text], word_more[text], text, text > 0
    # What the earlier pass counted: all words, then phrases by its own bitmap.
    before = reached if counted is not None else None
    for n in range(1, LONGEST + 1):
        at = np.flatnonzero(reached)
        if not len(at):
            return
        number = pa.array(codes[at]).dictionary_encode().indices.to_numpy()
        times = np.bincount(number)
        places = np.zeros(len(times), np.int64)
        places[number] = at
        new = places if before is None else places[~before[places]]
        yield n, new, times if before is None else times[~before[places]], hashes[new], (more[new] >> np.uint32(16)).astype(np.uint16)
        slots = _slots(hashes)
        is_open = reached & (_in(likely, slots) if before is None else _in(likely, slots) | ~before)
        if before is not None:
            chosen = before & _in(counted, slots)
            before = chosen[:-1] & chosen[1:]
        reached = is_open[:-1] & is_open[1:]
        # The number of the phrase without its last word, and that word, identify a phrase.
        known = np.zeros(len(codes), np.int64)
        known[at] = number
        codes = known[:-1] * len(words) + text[n:]
        hashes = _mix(hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + word_hash[text[n:]])
        more = more[:-1] * np.uint32(0x9E3779B1) + word_more[text[n:]]


def count_phrases(lang: str, text: bytes, likely, counted) -> Iterator[pa.RecordBatch]:
    """Counts of a text's phrases by key."""
    words, text = numbered_words(text.translate(PIECES))
    for _, _, times, hashes, more in phrases_in(lang, words, text, likely, counted):
        yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(more.view(np.int16)), pa.array(times)], schema=COUNTED)


def name_phrases(lang: str, text: bytes, frequent, missing) -> Iterator[pa.RecordBatch]:
    """The words of those of a text's ``frequent`` phrases that are ``missing``, once each."""
    words, text = numbered_words(text.translate(PIECES))
    for n, places, _, hashes, more in phrases_in(lang, words, text, frequent, None):
        own = _in(missing, _slots(hashes))
        places = places[own]
        if len(places):
            phrase = pc.binary_join_element_wise(*[words.take(pa.array(text[places + i])) for i in range(n)], b" ") if n else pa.array([b""])
            yield pa.RecordBatch.from_arrays([pa.array(hashes[own].view(np.int64)), pa.array(more[own].view(np.int16)), pa.array([lang] * len(places)),
                                              pa.array(np.full(len(places), n, np.int32)), phrase], schema=NAMED)


def _in_chunks(docs: DataFrame, handle, columns: str, *bitmaps) -> DataFrame:
    """The rows that ``handle`` makes of all texts of ``docs`` (lang, text as UTF-8), a chunk of a language at a time."""
    shared = docs.sparkSession.sparkContext.broadcast(bitmaps)

    def chunks(batches):
        waiting: dict[str, list[bytes]] = {}
        held = 0

        def flush():
            for lang, texts in waiting.items():
                yield from handle(lang, END.join(texts), *shared.value)
            waiting.clear()

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py()
                waiting.setdefault(lang, []).append(text)
                held += len(text)
                if held >= CHUNK:
                    yield from flush()
                    held = 0
        yield from flush()

    return docs.mapInArrow(chunks, columns)


def _counts(docs: DataFrame, least: int, *bitmaps) -> DataFrame:
    """The keys of phrases counted at least so often, and their counts."""
    counts = _in_chunks(docs, count_phrases, "hash long, more short, n long", *bitmaps)
    return counts.groupBy(*KEY).agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _bitmap(counts: DataFrame) -> np.ndarray:
    """The slots of the hashes as a bitmap, put together from pieces of 4 kB."""
    slot = F.shiftrightunsigned("hash", 64 - BITS) + 1
    pieces = counts.groupBy(F.bitmap_bucket_number(slot).alias("piece")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    bitmap = np.zeros(1 << (BITS - 3), np.uint8)
    for row in pieces.toLocalIterator():
        bits = np.frombuffer(row.bits, np.uint8)
        bitmap[(row.piece - 1) * 4096:][:len(bits)] = bits
    return bitmap


def _named(texts: DataFrame, counts: DataFrame, frequent: np.ndarray) -> DataFrame:
    """The counted phrases with their language and words, which are read from the texts."""
    share = F.pmod(F.xxhash64("text"), F.lit(SEARCHED[-1][1]))
    named = []
    for start, end in SEARCHED:
        missing = _bitmap(counts)
        if named and not missing.any():
            break
        found = _in_chunks(texts.where((share >= start) & (share < end)), name_phrases, "hash long, more short, lang string, words int, phrase binary", frequent, missing)
        named.append(cut(counts.join(found.dropDuplicates(KEY), KEY)))
        counts = counts.join(named[-1], KEY, "left_anti")
    return reduce(DataFrame.unionByName, named)


def frequent_phrases(docs: DataFrame, least: int = 100) -> DataFrame:
    """Words and phrases of up to five words that occur at least ``least`` times in a language.

    Returns lang, words (how many), phrase and n. The phrase of no words counts all words of the language.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text")).where("text is not null")
    sampled = F.pmod(F.xxhash64("text"), F.lit(round(1 / SAMPLE))) == 0
    proposed = _bitmap(_counts(texts.where(sampled), SAMPLE_COUNT, None, None))
    counts = cut(_counts(texts, least, proposed, None))
    frequent = _bitmap(counts)
    if (frequent & ~proposed).any():
        others = cut(_counts(texts, least, frequent, proposed))
        counts, frequent = counts.unionByName(others), frequent | _bitmap(others)
    return _named(texts, counts, frequent).select("lang", "words", F.col("phrase").cast("string").alias("phrase"), "n")


def collocations(docs: DataFrame, least: int = 100, k: int = 2000) -> DataFrame:
    """The ``k`` phrases of each language whose parts occur together most beyond chance.

    ``docs`` has ``lang`` (null: ``und``) and ``text`` (null: empty). A phrase is cut in two where that
    makes it least surprising: with a = its count, l and r = those of the parts and n = the language's words,
    its score is 1000 * a * n / (l * r), rounded down, at the cut where that is lowest. A phrase that only
    occurs within one longer phrase is left out. Returns lang, rank, phrase, a, l, r, n and score. Repeated
    rows count each time; other columns are ignored.
    """
    frequent = frequent_phrases(docs, least)
    totals = frequent.where("words = 0").select("lang", F.col("n").alias("total"))
    phrases = frequent.where("words > 1").withColumn("w", F.split("phrase", " "))
    part = lambda start, length: F.array_join(F.slice("w", start, length), " ")
    # A longer phrase as frequent as one within it; some phrase one word longer is then as frequent too.
    within = phrases.where("words > 2").select("lang", "n", F.explode(F.array(part(F.lit(1), F.col("words") - 1), part(F.lit(2), F.col("words") - 1))).alias("phrase"))
    whole = phrases.join(within.distinct(), ["lang", "phrase", "n"], "left_anti")
    cuts = whole.select("lang", "phrase", F.col("n").alias("a"), "w", "words", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("words") - F.col("k")).alias("right"))
    side = lambda name, count: frequent.select("lang", F.col("phrase").alias(name), F.col("n").alias(count))
    score = F.expr("(1000BD * cast(a as decimal(15,0)) * cast(total as decimal(18,0))) div (cast(l as decimal(18,0)) * cast(r as decimal(18,0)))")
    best = (
        cuts.join(side("left", "l"), ["lang", "left"]).join(side("right", "r"), ["lang", "right"]).join(totals, "lang")
        .groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "k", "a", "l", "r", F.col("total").alias("n"))).alias("best"))
        .select("lang", "phrase", "best.*"))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The first of each share of a language's phrases, then the first of those: no task ranks a whole language.
    share = F.pmod(F.xxhash64("phrase"), F.lit(SHARES))
    first = best.withColumn("place", F.row_number().over(Window.partitionBy("lang", share).orderBy(*order))).where(F.col("place") <= k)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= k).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
