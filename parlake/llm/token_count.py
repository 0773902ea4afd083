"""Token counts by merging byte pairs of many words at once.

The distinct words of a batch lie one after another in one array of symbols. In each round,
every word finds its pair of lowest rank and joins all places where that pair stands, from
left to right. What survives when no word has a known pair left is its number of tokens.
Very long words would take many rounds. They keep lists of where each rank stands, so that a
round only touches the places it joins and their neighbours.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlake.llm.segments import Segments

NO_RANK = np.iinfo(np.int64).max
LONG_WORD = 1000  # symbols


def every_other(follows: np.ndarray) -> np.ndarray:
    """Which places to join, if a pair cannot be joined that overlaps a joined one on its left.

    ``follows`` says of each place whether it overlaps the one before it, as pairs do in "aaaa".
    """
    run = np.flatnonzero(~follows)
    place = np.arange(len(follows)) - np.repeat(run, np.diff(np.append(run, len(follows))))
    return place % 2 == 0


class MergeTable:
    """The merges of a byte-pair vocabulary as sorted arrays."""

    def __init__(self, vocab: dict[str, int], merges: list, word_end: str):
        self.vocab, self.word_end = vocab, word_end
        pairs = np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in (
            m.split(" ") if isinstance(m, str) else m for m in merges)], np.int64).reshape(-1, 3)
        keys = pairs[:, 0] << 32 | pairs[:, 1]
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.joined = keys[order], order, pairs[order, 2]

    def symbols(self, word: str) -> list[int]:
        """The word's characters as ids, the last one marked as a word's end."""
        ends = [*word[:-1], word[-1] + self.word_end]
        return [self.vocab[c] for c in ends if c in self.vocab]

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each pair stands in the table, and its rank (``NO_RANK``: not in the table)."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return at, np.where(self.keys[at] == key, self.ranks[at], NO_RANK)

    def count_long(self, word: list[int]) -> int:
        """The number of tokens of one long word."""
        n = len(word)
        ids = np.array([*word, -1], np.int64)  # the last symbol has no pair
        before, after = np.arange(-1, n), np.arange(1, n + 2)
        rank, joined = np.full(n + 1, NO_RANK), np.zeros(n + 1, np.int64)
        places: dict[int, list[np.ndarray]] = {}
        waiting: list[int] = []

        def look_up(changed: np.ndarray) -> None:
            at, rank[changed] = self.find(ids[changed], ids[after[changed]])
            joined[changed] = self.joined[at]
            changed = changed[rank[changed] != NO_RANK]
            changed = changed[np.argsort(rank[changed], kind="stable")]
            ranks, firsts = np.unique(rank[changed], return_index=True)
            for r, some in zip(ranks.tolist(), np.split(changed, firsts[1:])):
                if r not in places:
                    places[r] = []
                    heappush(waiting, r)
                places[r].append(some)

        look_up(np.arange(n))
        while waiting:
            lowest = heappop(waiting)
            where = np.unique(np.concatenate(places.pop(lowest)))
            where = where[rank[where] == lowest]
            if not len(where):
                continue
            where = where[every_other(np.append(False, after[where[:-1]] == where[1:]))]
            gone = after[where]
            ids[where] = joined[where]
            rank[gone] = NO_RANK
            after[where] = after[gone]
            before[after[where]] = where
            n -= len(where)
            left = before[where]
            look_up(np.union1d(where, left[left >= 0]))
        return n

    def count(self, words: list[str]) -> np.ndarray:
        """The number of tokens of each word."""
        counts = np.zeros(len(words), np.int64)
        split = [self.symbols(w) if w else [] for w in words]
        for i, word in enumerate(split):
            if len(word) > LONG_WORD:
                counts[i], split[i] = self.count_long(word), []
        ids = np.array([s for word in split for s in word], np.int64)
        owner = np.repeat(np.arange(len(words)), [len(word) for word in split])
        while len(ids):
            # Rank of each symbol's pair with the next one of the same word.
            at, rank = self.find(ids[:-1], ids[1:])
            rank = np.append(np.where(owner[:-1] == owner[1:], rank, NO_RANK), NO_RANK)
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lengths = np.diff(np.append(starts, len(ids)))
            lowest = np.minimum.reduceat(rank, starts)
            done = lowest == NO_RANK
            counts[owner[starts[done]]] = lengths[done]
            chosen = (rank == np.repeat(lowest, lengths)) & (rank != NO_RANK)
            where = np.flatnonzero(chosen)
            if len(where):
                where = where[every_other(np.append(False, np.diff(where) == 1))]
            ids[where] = self.joined[at[where]]
            keep = ~np.repeat(done, lengths)
            keep[where + 1] = False
            ids, owner = ids[keep], owner[keep]
        return counts


def segment_counts(tokenizer_file: str) -> Segments:
    """Segments whose values are their numbers of tokens under a byte-pair tokenizer file."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    with open(tokenizer_file, encoding="utf-8") as file:
        parts = json.load(file)
    model = parts["model"]
    table = MergeTable(model["vocab"], model["merges"], model.get("end_of_word_suffix") or "")
    special = [t["content"] for t in parts["added_tokens"]]
    normalizer, splitter = tokenizer.normalizer, tokenizer.pre_tokenizer

    def encode(new: list[str]) -> np.ndarray:
        words: dict[str, int] = {}
        owner, which, counts = [], [], np.zeros(len(new), np.int64)
        for i, text in enumerate(new):
            if any(s in text for s in special):
                # The tokenizer itself decides how special strings in a text are read.
                counts[i] = len(tokenizer.encode(text, add_special_tokens=False).ids)
                continue
            for word, _ in splitter.pre_tokenize_str(normalizer.normalize_str(text) if normalizer else text):
                owner.append(i)
                which.append(words.setdefault(word, len(words)))
        if words:
            np.add.at(counts, owner, table.count(list(words))[which])
        return counts

    return Segments(encode)


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 2048) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` for each row of ``docs``.

    Tokens are those of the whole text without begin, end or padding tokens. A null text
    counts as empty. Repeated rows each give a row; columns besides ``doc_id`` and ``text``
    are ignored.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = segment_counts(tokenizer_file)
        for batch in batches:
            n_tokens = []
            texts = batch.column(2)
            for at in range(0, len(texts), 256):
                codes = store.add([t or "" for t in texts.slice(at, 256).to_pylist()])
                values = np.array(store.values, np.int64)
                n_tokens.extend(int(values[c].sum()) for c in codes)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(n_tokens, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    return docs.select(
        docs["doc_id"], F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text",
    ).mapInArrow(count, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long").withColumn(
        "over_limit", F.col("n_tokens") > limit)
