"""Near-duplicate documents by circulant MinHash, confirmed on whole shingle sets.

A document is the set of its runs of ``width`` words. One permutation scatters the shingles
over a ring of 2**32 places; a second one, shifted by one place more for each coordinate,
ranks them. The lowest rank under each shift is a signature coordinate. Coordinates are
banded, and documents that agree on a band are compared.

Documents with equal sets form a class, and only one of each class is compared. Within a
band's bucket, members first meet the bucket's centre only: the one that shares buckets with
the most others. Those that stay apart meet other members of the largest component there, and
in the end every member of another component. So a large group of near copies costs a few
comparisons a member, and no link between two candidates is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parlake.llm.common import broadcast_if_small, cut
from parlake.llm.components import connected_components

# 32 bands of 4 coordinates: two documents with a similarity of 0.8 share no band with a
# probability of 5e-8.
COORDINATES, BANDS = 128, 32
# Of 128 one-bit coordinates, unequal ones beyond which a similarity of 0.8 is ruled out: 13
# are expected, and 33 lie six deviations above.
SKETCH_DISTANCE = 33
# Rounds in which members meet only their bucket's centre, before all that are left meet.
CENTRES = 1
# Shingles whose coordinates are worked out together, so that arrays stay in the CPU's cache.
CHUNK = 1 << 15


def shingles(text: str | None, width: int) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes.

    Words are runs of characters other than ASCII white space, with A-Z in lower case. A
    text with fewer than ``width`` words is one shingle; one without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    count = max(1, len(words) - width + 1)
    mixed = np.full(count, min(width, len(words)), np.uint64)
    for i in range(min(width, len(words))):
        mixed = (mixed ^ hashes[i:i + count]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def permute(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 32-bit numbers (each step can be undone)."""
    x = x ^ (x >> np.uint32(16))
    x *= np.uint32(0x85EBCA6B)
    x ^= x >> np.uint32(13)
    x *= np.uint32(0xC2B2AE35)
    x ^= x >> np.uint32(16)
    return x


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``COORDINATES`` lowest ranks for each non-empty set."""
    out = np.full((len(sets), COORDINATES), 0xFFFFFFFF, np.uint32)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    ring = permute(np.concatenate(sets).astype(np.uint32) ^ np.uint32(0x2545F491))
    for at in range(0, len(ring), CHUNK):
        places, owners = ring[at:at + CHUNK], owner[at:at + CHUNK]
        starts = np.flatnonzero(np.append(True, owners[1:] != owners[:-1]))
        rows = owners[starts]
        for k in range(COORDINATES):
            lowest = np.minimum.reduceat(permute(places + np.uint32(k)), starts)
            out[rows, k] = np.minimum(out[rows, k], lowest)
    return out


def band_hashes(signature: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each band of each row; equal bands at different places differ."""
    width = COORDINATES // BANDS
    mixed = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(signature), 1))
    for i in range(width):
        mixed = (mixed ^ signature[:, i::width].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed.view(np.int64)


def describe(docs: DataFrame, width: int) -> DataFrame:
    """Each document's text hash, set size, set digest, band hashes and one-bit sketch, without its text."""
    schema = "doc_id long, text_hash long, n_shingles long, digest binary, bands array<long>, sketch array<long>"

    def batch_of(ids: pa.Array, texts: list, hashes: pa.Array) -> pa.RecordBatch:
        sets = [shingles(t, width) for t in texts]
        full = [i for i, s in enumerate(sets) if len(s)]
        bands, sketches = [None] * len(sets), [None] * len(sets)
        if full:
            signature = signatures([sets[i] for i in full])
            bits = np.packbits((signature & 1).astype(np.uint8), axis=1).view(np.int64)
            for i, band, sketch in zip(full, band_hashes(signature), bits):
                bands[i], sketches[i] = band, sketch
        return pa.RecordBatch.from_arrays([
            ids, hashes, pa.array([len(s) for s in sets], pa.int64()),
            pa.array([hashlib.blake2b(s, digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
            pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.list_(pa.int64()))],
            ["doc_id", "text_hash", "n_shingles", "digest", "bands", "sketch"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                some = batch.slice(at, 256)
                yield batch_of(some.column(0), some.column(1).to_pylist(), some.column(2))

    return docs.select(docs["doc_id"].cast("long"), "text", F.xxhash64("text").alias("text_hash")).mapInArrow(run, schema)


def whole_sets(docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """``node`` and its whole shingle ``set`` for the nodes of ``wanted`` (node, doc_id, text_hash, digest)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                nodes, sets = [], []
                for row in batch.slice(at, 256).to_pylist():
                    found = shingles(row["text"], width)
                    # Two texts may have one hash.
                    if hashlib.blake2b(found, digest_size=16).digest() == row["digest"]:
                        nodes.append(row["node"])
                        sets.append(found.view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes, pa.int64()), pa.array(sets, pa.list_(pa.int64()))], ["node", "set"])

    # A doc_id may be null, or repeated with another text.
    wanted = wanted.select("node", "digest", F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    texts = docs.select(docs["doc_id"].cast("long"), "text", F.xxhash64("text").alias("text_hash")).join(
        broadcast_if_small(wanted), F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash"))
    ).select("node", "digest", "text")
    return texts.mapInArrow(run, "node long, set array<long>")


def alike(a: str, b: str, percent: int) -> Column:
    """Whether sizes, unshared shingles and sketches leave a similarity of ``percent`` possible."""
    size_a, size_b = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    # Shingles that no other candidate has count for the union only.
    own = F.col(f"{a}.own") + F.col(f"{b}.own")
    most, least = (f(size_a - F.col(f"{a}.own"), size_b - F.col(f"{b}.own")) for f in (F.greatest, F.least))
    apart = sum((F.bit_count(F.col(f"{a}.sketch_{i}").bitwiseXOR(F.col(f"{b}.sketch_{i}"))) for i in range(2)), F.lit(0))
    return (100 * least >= percent * (own + most)) & (apart <= SKETCH_DISTANCE)


def reaches(a: str, b: str, percent: int) -> Column:
    """Whether two whole sets reach the similarity."""
    shared = F.size(F.array_intersect(a, b))
    return 100 * shared >= percent * (F.size(a) + F.size(b) - shared)


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets reach the similarity."""
    a = sets.select(F.col("node").alias("a"), F.col("set").alias("set_a"))
    b = sets.select(F.col("node").alias("b"), F.col("set").alias("set_b"))
    return pairs.join(a, "a").join(b, "b").where(reaches("set_a", "set_b", percent)).select("a", "b")


def class_links(docs: DataFrame, classes: DataFrame, width: int, percent: int) -> DataFrame:
    """``node`` and ``component`` of all classes that are linked with another one."""
    rows = classes.select(F.explode("bands").alias("bucket"), "node")
    shared = rows.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1").select("bucket")
    members = cut(rows.join(shared, "bucket"))
    in_bucket = cut(members.select("node").distinct().join(classes.drop("bands"), "node"))
    sets = cut(whole_sets(docs, in_bucket.select("node", "doc_id", "text_hash", "digest"), width).dropDuplicates(["node"]))
    facts = in_bucket.select("node", "n_shingles", F.col("sketch")[0].alias("sketch_0"), F.col("sketch")[1].alias("sketch_1"))
    # A group's original meets more others than its copies do, which makes it the best centre.
    met = cut(members.join(members.groupBy("bucket").count(), "bucket").groupBy("node").agg(F.sum("count").alias("met")))
    lone = (sets.select("node", F.explode("set").alias("shingle")).groupBy("shingle")
            .agg(F.count("*").alias("n"), F.min("node").alias("node")).where("n = 1").groupBy("node").agg(F.count("*").alias("own")))
    facts = cut(facts.join(met, "node").join(lone, "node", "left").fillna(0, ["own"]))
    links = None
    components = facts.select("node", F.col("node").alias("component"), F.lit(1).alias("size"))
    for step in range(CENTRES + 1):
        known = members.join(facts.join(components, "node"), "node")
        order = [F.col("met")] if step == 0 else [F.xxhash64("node", "bucket", F.lit(step))]
        torn = known.groupBy("bucket").agg(
            F.min("component").alias("first"), F.max("component").alias("last"),
            F.max(F.struct("size", *order, *[F.col(c).alias(f"centre_{c}") for c in (*facts.columns, "component")])).alias("centre"),
        ).where("first <> last")
        if step == CENTRES:
            # Whole sets are compared inside the join, so that pairs without a link are never rows.
            left = known.join(torn.select("bucket"), "bucket").join(sets, "node")
            found = left.alias("x").join(left.alias("y"), (F.col("x.bucket") == F.col("y.bucket")) & (
                F.col("x.component") < F.col("y.component")) & alike("x", "y", percent) & reaches("x.set", "y.set", percent)
            ).select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct()
        else:
            centres = torn.select("bucket", *[F.col(f"centre.centre_{c}").alias(c) for c in (*facts.columns, "component")])
            pairs = known.alias("x").join(centres.alias("y"), (F.col("x.bucket") == F.col("y.bucket")) & (
                F.col("x.component") != F.col("y.component")) & alike("x", "y", percent)).select(
                F.col("x.node").alias("a"), F.col("y.node").alias("b"))
            found = confirmed(pairs.distinct(), sets, percent)
        links = cut(found if links is None else links.union(found))
        linked = cut(connected_components(links))
        sizes = linked.groupBy("component").agg(F.count("*").cast("int").alias("size"))
        components = facts.select("node").join(linked.join(sizes, "component"), "node", "left").select(
            "node", F.coalesce("component", "node").alias("component"), F.coalesce("size", F.lit(1)).alias("size"))
    return linked


def first_document() -> Column:
    """The smallest ``doc_id`` with its text's hash; a null ``doc_id`` comes last."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")


def grouped(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The columns of :func:`near_duplicates` and the ``text_hash`` of every row."""
    described = cut(describe(docs, width))
    classes = cut(
        described.where("digest is not null").groupBy("digest")
        .agg(F.min(F.struct(first_document().alias("first"), "n_shingles", "bands", "sketch")).alias("of"))
        .select("digest", "of.first.doc_id", "of.first.text_hash", "of.n_shingles", "of.bands", "of.sketch")
        .withColumn("node", F.monotonically_increasing_id()))
    linked = class_links(docs, classes, width, percent)
    groups = (classes.select("digest", "doc_id", "text_hash", "node").join(linked, "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    smallest = groups.groupBy("component").agg(F.min(first_document()).alias("first"))
    named = groups.join(smallest, "component").select(
        "digest", F.col("first.doc_id").alias("component_id"), F.col("first.text_hash").alias("kept_hash"))
    wordless = F.col("digest").isNull()
    return described.select("doc_id", "text_hash", "n_shingles", "digest").join(named, "digest", "left").select(
        "doc_id", "text_hash", "n_shingles", F.when(wordless, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        (wordless | F.col("doc_id").eqNullSafe(F.col("component_id")) & (F.col("text_hash") == F.col("kept_hash"))).alias("kept"))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    Two documents are linked when their shingle sets share at least ``percent`` percent of
    their union. ``component_id`` is the smallest ``doc_id`` that links reach, and ``kept``
    marks the document that has it (one text, where several have it). Documents without
    words, and null texts, are linked with nothing. Rows may repeat a ``doc_id``: each gives
    a row. A null ``doc_id`` never stands for a group that has another one. Columns besides
    ``doc_id`` and ``text`` are ignored.
    """
    return grouped(docs, width, percent).drop("text_hash")


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without near duplicates: one document of each group stays.

    All columns are returned unchanged. Rows that repeat a ``doc_id`` and its text count as
    one document.
    """
    kept = cut(grouped(docs, width, percent).where("kept").select(
        F.col("doc_id").alias("_kept"), F.col("text_hash").alias("_kept_text")).distinct())
    rows = docs.select(F.struct(*docs.columns).alias("_row"), F.col("doc_id").cast("long").alias("_id"),
                       F.xxhash64("text").alias("_text"))
    chosen = rows.join(broadcast_if_small(kept), F.col("_id").eqNullSafe(F.col("_kept")) & (
        F.col("_text") == F.col("_kept_text")), "left_semi")
    repeated = cut(rows.groupBy("_id", "_text").count().where("count > 1").select(
        F.col("_id").alias("_same_id"), F.col("_text").alias("_same_text")))
    if repeated.isEmpty():
        return chosen.select("_row.*")
    # Only repeated rows are shuffled with their texts.
    repeated = broadcast_if_small(repeated)
    same = F.col("_id").eqNullSafe(F.col("_same_id")) & F.col("_text").eqNullSafe(F.col("_same_text"))
    return chosen.join(repeated, same, "left_anti").union(
        chosen.join(repeated, same, "left_semi").dropDuplicates(["_id", "_text"])).select("_row.*")
