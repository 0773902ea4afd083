"""Ranked keyword search over documents by bit-sliced Bloom signatures.

The index holds documents in groups of similar size. A group has a few thousand slots, and for
each slot a bitmap over its documents. Every term of a document sets the document's bit in a few
slots chosen by hashing; a term that occurs often does so again for each count that it reaches.
Reading a term's slots and intersecting their bitmaps therefore gives every document that holds
it, and a few that do not. Summing the bitmaps of a query's terms, weighted by the most that each
could add, bounds every document's score from above.

A search scores the documents with the highest bounds exactly, which gives each query a score to
beat, and then every document whose bound reaches it. So results are those of scoring all documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parlake.llm.common import broadcast_if_small, cut

# Letters A to Z in lower case, digits, and all bytes of other scripts; anything else separates terms.
TERM_BYTES = bytes(b + 32 if chr(b) in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))

# A term is entered once for each of these counts that it reaches in a document.
COUNTS = np.array([1, 2, 3, 5, 9, 17, 33])
SLOTS_PER_ENTRY = 16
SLOTS_PER_TERM = 6
SMALLEST_GROUP = 1024  # slots
GROUP_DOCUMENTS = 1024
GROUP_CELLS = 1 << 25
# Queries searched in one pass over the index.
BLOCK = 256

INDEX = "doc_ids array<long>, lengths array<long>, slots int, bits binary"


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text: runs of letters, digits and non-ASCII characters; A to Z lower-cased."""
    return text.translate(TERM_BYTES).split() if text else []


def slots_of(hashes: np.ndarray, level, slots: int) -> np.ndarray:
    """The slots of terms with the given hashes at a level of count, one row per term."""
    mixed = (hashes.astype(np.uint64) + np.uint64(1) + np.asarray(level, np.uint64) * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xD6E8FEB86659FD93)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    first, step = mixed >> np.uint64(32), (mixed & np.uint64(0xFFFFFFFF)) | np.uint64(1)
    return (first[:, None] + np.arange(SLOTS_PER_TERM, dtype=np.uint64) * step[:, None]).astype(np.int64) & (slots - 1)


def _signed(group: list[tuple], slots: int) -> tuple:
    """An index row for documents given as (id, length, hashes, counts)."""
    cells = np.zeros((slots, len(group)), bool)
    for i, (_, _, hashes, counts) in enumerate(group):
        for level, least in enumerate(COUNTS):
            reached = hashes[counts >= least]
            if not len(reached):
                break
            cells[slots_of(reached, level, slots), i] = True
    return [d[0] for d in group], [d[1] for d in group], slots, np.packbits(cells, axis=1).tobytes()


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("slots", pa.int32()), ("bits", pa.binary())])
    waiting: dict[int, list] = {}

    def row(slots):
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(_signed(waiting.pop(slots), slots), schema.types)], schema=schema)

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            found = Counter(terms(text.as_py()))
            if not found:
                continue
            counts = np.fromiter(found.values(), np.int64, len(found))
            entries = int(np.searchsorted(COUNTS, counts, "right").sum())
            slots = max(SMALLEST_GROUP, 1 << (SLOTS_PER_ENTRY * entries - 1).bit_length())
            group = waiting.setdefault(slots, [])
            group.append((doc_id, int(counts.sum()), np.fromiter(map(crc32, found), np.uint32, len(found)), counts))
            if len(group) >= min(GROUP_DOCUMENTS, max(1, GROUP_CELLS // slots)):
                yield row(slots)
    for slots in list(waiting):
        yield row(slots)


def build_index(docs: DataFrame) -> DataFrame:
    """The signatures of all documents (``doc_id``, ``text``) that have a term, stored in the shared folder."""
    return cut(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(_index, INDEX))


@dataclass
class Queries:
    """A block of queries with what scoring needs to know about the corpus."""

    items: list[dict[bytes, int]]  # terms and their repeats
    n_docs: int = 0
    n_terms: int = 0
    weights: dict[bytes, int] | None = None

    def vocabulary(self) -> set[bytes]:
        return set().union(*self.items)

    def weigh(self, holding: dict[bytes, int]) -> None:
        """Set each term's weight from the number of documents holding it."""
        self.weights = {t: math.floor(1000 * math.log((2 * self.n_docs + 2) / (2 * holding.get(t, 0) + 1))) for t in self.vocabulary()}

    def length_part(self, length):
        return 75 + 25 * length * self.n_docs // self.n_terms

    def score(self, item: int, found: Counter, length: int) -> int:
        m = self.length_part(length)
        return sum(repeats * self.weights[t] * (1_000_000_000 * found[t] // (1000 * found[t] + 12 * m))
                   for t, repeats in self.items[item].items() if t in found)

    def bounds(self) -> callable:
        """A function that gives, for an index row, no less than the score of each item and document."""
        vocabulary = sorted(self.vocabulary())
        hashes = np.fromiter(map(crc32, vocabulary), np.uint32, len(vocabulary))
        place = {t: i for i, t in enumerate(vocabulary)}
        weights = np.zeros((len(self.items), len(vocabulary)), np.float32)
        for i, item in enumerate(self.items):
            for t, repeats in item.items():
                weights[i, place[t]] = repeats * self.weights[t]

        def of(lengths: np.ndarray, slots: int, bits: bytes) -> np.ndarray:
            n = len(lengths)
            maps = np.frombuffer(bits, np.uint8).reshape(slots, -1)
            m = np.array([self.length_part(int(x)) for x in lengths], np.float64)
            total, before, held = np.zeros((len(self.items), n)), 0.0, np.arange(len(vocabulary))
            for level in range(len(COUNTS)):
                at = slots_of(hashes[held], level, slots)
                rows = maps[at[:, 0]]
                for other in at.T[1:]:
                    rows &= maps[other]
                some = rows.any(axis=1)
                held, rows = held[some], rows[some]
                if not len(held):
                    break
                sums = weights[:, held] @ np.unpackbits(rows, axis=1, count=n).astype(np.float32)
                most = COUNTS[level + 1] - 1 if level + 1 < len(COUNTS) else np.maximum(lengths, COUNTS[level])
                part = 1e9 * most / (1000.0 * most + 12 * m)
                total += sums * (part - before)
                before = part
            return total * 1.001 + 1  # above all rounding

        return of


PAIR = "item int, doc_id long, score double"


def _pairs(item, doc_id, score) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(item, pa.int32()), pa.array(doc_id, pa.int64()), pa.array(score, pa.float64())], ["item", "doc_id", "score"])


def _bounds(batches: Iterator[pa.RecordBatch], queries: Queries) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Document ids and the bounds of all items for them, group by group; documents without an id are left out."""
    of = queries.bounds()
    for batch in batches:
        for ids, lengths, slots, bits in zip(*batch.columns):
            named = ids.values.is_valid().to_numpy(zero_copy_only=False)
            bound = of(lengths.values.to_numpy(), slots.as_py(), bits.as_py())
            yield ids.values.drop_null().to_numpy(), bound[:, named]


def _highest(index: DataFrame, queries: Queries, k: int) -> DataFrame:
    """For each item, the documents with the ``k`` highest bounds."""

    def search(batches):
        ids = np.zeros((len(queries.items), 0), np.int64)
        best = np.zeros(ids.shape)
        for docs, bound in _bounds(batches, queries):
            ids, best = np.hstack([ids, np.broadcast_to(docs, bound.shape)]), np.hstack([best, bound])
            if best.shape[1] > k:
                top = np.argpartition(-best, k, axis=1)[:, :k]
                ids, best = np.take_along_axis(ids, top, 1), np.take_along_axis(best, top, 1)
        yield _pairs(np.repeat(np.arange(len(ids)), ids.shape[1]), ids.ravel(), best.ravel())

    return _ranked(index.select("doc_ids", "lengths", "slots", "bits").mapInArrow(search, PAIR), k)


def _reaching(index: DataFrame, queries: Queries, least: np.ndarray) -> DataFrame:
    """All items and documents whose bound reaches the item's least score."""

    def search(batches):
        for docs, bound in _bounds(batches, queries):
            item, doc = np.nonzero(bound >= least[:, None])
            yield _pairs(item, docs[doc], bound[item, doc])

    return index.select("doc_ids", "lengths", "slots", "bits").mapInArrow(search, PAIR)


def _ranked(scored: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _exact(docs: DataFrame, pairs: DataFrame, queries: Queries) -> DataFrame:
    """The exact scores above 0 of the given items and documents."""
    wanted = broadcast_if_small(cut(pairs.groupBy("doc_id").agg(F.collect_set("item").alias("items"))))

    def score(batches):
        for batch in batches:
            out = []
            for doc_id, text, items in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
                found = Counter(terms(text.as_py()))
                length = found.total()
                out += [(i, doc_id, s) for i in items if (s := queries.score(i, found, length)) > 0]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[c] for r in out], t) for c, t in enumerate((pa.int32(), pa.int64(), pa.int64()))], ["item", "doc_id", "score"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return texts.join(wanted, "doc_id").select("doc_id", "text", "items").mapInArrow(score, "item int, doc_id long, score long")


def _holding(docs: DataFrame, vocabulary: set[bytes]) -> dict[bytes, int]:
    """How many documents hold each term of the queries."""

    def count(batches):
        found = Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update(vocabulary.intersection(terms(text.as_py())))
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], ["term", "n"])

    counts = docs.select(F.col("text").cast("binary")).mapInArrow(count, "term binary, n long").groupBy("term").agg(F.sum("n").alias("n"))
    return {bytes(r.term): r.n for r in counts.collect()}


def search(docs: DataFrame, items: DataFrame, k: int = 20, index: DataFrame | None = None) -> DataFrame:
    """The ``k`` highest-scoring documents (``doc_id``, ``text``) of each item (``item_id``, ``text``).

    Returns item_id, rank (from 1), doc_id and score (above 0; equal scores by ascending doc_id).
    ``index`` may hold the documents' stored signatures. Items are searched in blocks of 256, so any
    number of them takes bounded memory. Null and empty texts have no terms. A document without an id
    counts towards the corpus but is not returned; a repeated document is returned once for each row.
    Of items with one id, the smallest text counts. Other columns are ignored.
    """
    spark = docs.sparkSession
    index = build_index(docs) if index is None else index
    corpus = index.agg(F.sum(F.size("lengths")), F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n))).first()
    kind = items.schema["item_id"].dataType.simpleString()
    found = spark.createDataFrame([], f"item_id {kind}, rank int, doc_id long, score long")
    texts = items.groupBy("item_id").agg(F.min("text").alias("text")).where("text is not null").toLocalIterator()
    while corpus[0] and (block := list(islice(texts, BLOCK))):
        queries = Queries([dict(Counter(terms(r.text.encode()))) for r in block], corpus[0], corpus[1])
        queries.weigh(_holding(docs, queries.vocabulary()))
        least = np.ones(len(block))
        first = _ranked(_exact(docs, _highest(index, queries, k), queries), k)
        for r in first.where(F.col("rank") == k).collect():
            least[r["item"]] = r.score
        ranked = _ranked(_exact(docs, _reaching(index, queries, least), queries), k)
        ids = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(block)], f"item int, item_id {kind}")
        found = found.unionByName(ranked.join(F.broadcast(ids), "item").select("item_id", "rank", "doc_id", "score"))
    return found
