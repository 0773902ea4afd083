"""Packing tokenized documents into windows of near-equal length.

Documents longer than a window fill whole windows first. The rest of each document is
balanced over a batch of windows by Karmarkar-Karp multiway differencing: of the partial
partitions, the two with the largest imbalance are merged, the fullest window of one with
the emptiest of the other, until one partition is left. When a window exceeds the
capacity, the batch is balanced anew over one window more.
"""

from __future__ import annotations

import base64
import heapq
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Windows balanced together. More give less padding and take more time.
WINDOWS = 64
# Share of a batch's capacity that is filled before it is balanced.
FILL = 0.97
# How byte-pair vocabularies of this kind split a text before merging, and their end-of-text string.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
LONG_SPACE = re.compile(r"\s{10000}")
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


def balance(sizes: list[int], windows: int) -> list[list[int]]:
    """Split the positions of ``sizes`` into ``windows`` groups with near-equal sums."""
    heap = []
    for i, size in enumerate(sizes):
        sums = np.zeros(windows, np.int64)
        sums[0] = size
        heap.append((-size, i, sums, [[i]] + [[] for _ in range(windows - 1)]))
    heapq.heapify(heap)
    merged = len(sizes)
    while len(heap) > 1:
        _, _, sums, groups = heapq.heappop(heap)
        _, _, more, others = heapq.heappop(heap)
        sums = sums + more[::-1]
        order = np.argsort(-sums, kind="stable")
        sums, both = sums[order], [a + b for a, b in zip(groups, others[::-1])]
        merged += 1
        heapq.heappush(heap, (int(sums[-1] - sums[0]), merged, sums, [both[i] for i in order]))
    return heap[0][3] if heap else []


def fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Balance ``sizes``, each at most ``capacity``, over as few windows as hold them."""
    windows = -(-sum(sizes) // capacity)
    while True:
        groups = balance(sizes, windows)
        if all(sum(sizes[i] for i in group) <= capacity for group in groups):
            return [group for group in groups if group]
        windows += 1


def byte_pair_encoder(vocabulary: str):
    """A function from a text to its token ids.

    ``vocabulary`` is the path, without its ending, of a file of byte-pair ranks
    (``.tiktoken``) and of the same vocabulary for the slower tokenizer (``.json``), which
    takes texts with runs of white space too long for the faster one. An end-of-text string
    inside a text becomes the token after the last rank.
    """
    import tiktoken
    from tokenizers import Tokenizer

    with open(f"{vocabulary}.tiktoken", "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})
    slower = Tokenizer.from_file(f"{vocabulary}.json")

    def encode(text: str) -> list[int]:
        if LONG_SPACE.search(text):
            return slower.encode(text, add_special_tokens=False).ids
        return encoding.encode(text, allowed_special="all")

    return encode


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int, capacity: int = 2048) -> DataFrame:
    """One row per piece of a document, with its window and its place there.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A document is its
    token ids followed by ``end_id``, so a null or empty text is one token. Each token lies
    in exactly one piece. Repeated rows are packed as documents of their own. Pieces lie in
    their window without gaps from offset 0. Each partition packs its own rows without a
    shuffle; only its last batch may leave a window part-empty. Window ids are unique over
    all partitions and the same when a lost task is run again.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        window = TaskContext.get().partitionId() << 33
        encode = byte_pair_encoder(vocabulary)
        names = [part.split()[0] for part in PIECES.split(", ")]
        waiting, total = [], 0

        def rows(pieces: list[tuple], groups: list[list[int]]) -> pa.RecordBatch:
            nonlocal window
            out = []
            for group in groups:
                offset = 0
                for i in group:
                    out.append((*pieces[i], window, offset))
                    offset += pieces[i][2]
                window += 1
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], names)

        for batch in batches:
            doc_ids, texts = (batch.column(i) for i in range(2))
            for at in range(0, len(texts), 64):
                for doc_id, text in zip(doc_ids.slice(at, 64).to_pylist(), texts.slice(at, 64).to_pylist()):
                    ids = np.array([*encode(text or ""), end_id], "<u4")
                    whole = []
                    for start in range(0, len(ids), capacity):
                        part = ids[start:start + capacity]
                        piece = (doc_id, start, len(part), zlib.crc32(part.tobytes()), len(ids))
                        if len(part) == capacity:
                            whole.append(piece)
                        else:
                            waiting.append(piece)
                            total += len(part)
                    if whole:
                        yield rows(whole, [[i] for i in range(len(whole))])
                    if total >= FILL * WINDOWS * capacity:
                        yield rows(waiting, fit([p[2] for p in waiting], capacity))
                        waiting, total = [], 0
        if waiting:
            yield rows(waiting, fit([p[2] for p in waiting], capacity))

    return docs.select(docs["doc_id"].cast("long"), "text").mapInArrow(pack, PIECES)
