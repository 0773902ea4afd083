"""Toxic documents, and the sentences that make them so, learned from labels of whole documents.

Labels say that a document is toxic, not where. So the model scores sentences, and a document's
score is the chance that at least one of its sentences is toxic (noisy-or). Fitting that chance to
the labels teaches the sentence scores: a clean document speaks against all of its sentences, a
toxic one only for those that already look worst.

A sentence's score adds weights of its distinct words, and a word's weight those of the word and
its beginnings, so that inflected forms share what was learned.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parlake.llm.common import broadcast_if_small, cut
from parlake.llm.words import END, TEXT_END, numbered_words

# Letters stay, with A to Z in lower case; .!? and line ends close a sentence; the rest separates words.
SENTENCES = bytes(END[0] if chr(b) in ".!?\n\r" else b + 32 if chr(b) in "ABCDEFGHIJKLMNOPQRSTUVWXYZ" else b if b > 127 or chr(b).isalpha() else 32
                  for b in range(256))
BEGINNINGS = (3, 4, 5, 6)
WEIGHTS = 1 << 18
# The model is fitted to at most so many labelled documents and bytes of text, drawn by a hash of the id.
FITTED, FITTED_BYTES = 10_000, 64 << 20
LEAST = 0.3  # documents and sentences from this score on count as toxic
STEPS, BATCH, RATE, DECAY = 1500, 128, 0.6, 1e-5
CHUNK = 16 << 20  # bytes of text scored at once


def parts_of(words: pa.Array) -> np.ndarray:
    """The weights that each word adds up: its own and those of its beginnings, 0 standing for none."""
    parts = np.zeros((len(words), 1 + len(BEGINNINGS)), np.int32)
    for i, word in enumerate(words.to_pylist()):
        word = word.decode("utf-8", "replace").lower()
        parts[i, 0] = crc32(word.encode()) % (WEIGHTS - 1) + 1
        for j, n in enumerate(BEGINNINGS, 1):
            if len(word) > n:
                parts[i, j] = crc32(f"{word[:n]}-".encode()) % (WEIGHTS - 1) + 1
    return parts


def sentences_of(texts: list[bytes]) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words; each sentence's distinct words as (sentence, word) numbers; and each sentence's text."""
    words, codes = numbered_words(b"".join(t.translate(SENTENCES) + TEXT_END for t in texts))
    text_end = words.index(pa.scalar(TEXT_END, pa.binary())).as_py()
    ends = (codes == 0) | (codes == text_end)
    sentence, text = np.cumsum(ends), np.cumsum(codes == text_end)
    pairs = np.unique(sentence[~ends] * len(words) + codes[~ends])
    numbers, at = np.unique(pairs // len(words), return_inverse=True)
    owner = np.zeros(int(sentence[-1]) + 1, np.int64)
    owner[sentence[~ends]] = text[~ends]
    return words, at, pairs % len(words), owner[numbers]


def softplus(z: np.ndarray) -> np.ndarray:
    return np.logaddexp(0, z)


def fit(texts: list[bytes], toxic: np.ndarray) -> np.ndarray:
    """Weights, the first being that of every sentence, by stochastic gradient descent on the documents' labels."""
    order = np.random.default_rng(0).permutation(len(texts))
    toxic = toxic[order]
    words, sentence, word, owner = sentences_of([texts[i] for i in order])
    parts = parts_of(words)[word]
    weights, squares = np.zeros(WEIGHTS), np.full(WEIGHTS, 1e-6)
    weights[0] = -6
    starts = np.arange(0, len(texts), BATCH)
    sentences = np.searchsorted(owner, np.append(starts, len(texts)))
    pairs = np.searchsorted(sentence, sentences)
    for step in range(STEPS):
        i = step % len(starts)
        labels = toxic[starts[i]:starts[i] + BATCH]
        document = owner[sentences[i]:sentences[i + 1]] - starts[i]
        used, place = parts[pairs[i]:pairs[i + 1]], sentence[pairs[i]:pairs[i + 1]] - sentences[i]
        known = weights[used].sum(1) - weights[0] * (used == 0).sum(1)
        z = weights[0] + np.bincount(place, known, len(document))
        clean = np.bincount(document, softplus(z), len(labels))  # minus the log of the chance of no toxic sentence
        pull = np.where(labels == 1, -1 / np.maximum(np.expm1(np.minimum(clean, 50)), 1e-3), 1)
        slope = pull[document] / (1 + np.exp(-z)) / len(labels)
        gradient = np.bincount(used.ravel(), np.repeat(slope[place], used.shape[1]), WEIGHTS) + DECAY * weights
        gradient[0] = slope.sum()
        squares += gradient ** 2
        weights -= RATE * gradient / np.sqrt(squares)
    return weights


def sentence_scores(texts: list[bytes], weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The log-odds of every sentence with a word, and the number of its text."""
    words, sentence, word, owner = sentences_of(texts)
    parts = parts_of(words)
    known = np.where(parts > 0, weights[parts], 0).sum(1)
    return weights[0] + np.bincount(sentence, known[word], len(owner)), owner


def score_texts(texts: list[bytes], weights: np.ndarray) -> np.ndarray:
    """The chance that a text has a toxic sentence; 0 without words."""
    z, owner = sentence_scores(texts, weights)
    return -np.expm1(-np.bincount(owner, softplus(z), len(texts)))


def toxic_sentences(text: bytes, weights: np.ndarray) -> list[dict]:
    """The sentences of a text that are toxic by themselves, with their scores."""
    parts, at = [], 0
    for part in text.translate(SENTENCES).split(END):
        parts.append(text[at:at + len(part)])
        at += len(part) + 1
    z, owner = sentence_scores(parts, weights)
    return [{"text": parts[i].decode("utf-8", "replace").strip(), "score": float(p)}
            for i, p in zip(owner, 1 / (1 + np.exp(-z))) if p >= LEAST]


def learn(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Fit the model to ``labels`` (doc_id, toxic 0 or 1) of ``docs`` (doc_id, text).

    Rows without an id or a label are left out; of repeated labels the higher counts. Without any, no text is toxic.
    """
    known = cut(labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")))
    share = FITTED / max(known.count(), 1)
    draw = F.xxhash64("doc_id")
    drawn = broadcast_if_small(known.where(F.pmod(draw, F.lit(1_000_000)) < int(share * 1_000_000)))
    texts = docs.where("text is not null").select("doc_id", F.col("text").cast("binary")).join(drawn, "doc_id")

    def fit_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents, toxic, held = [], [], 0
        for batch in batches:
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                held += len(text)
                if held <= FITTED_BYTES:
                    documents.append(text)
                    toxic.append(label)
        if documents:
            yield pa.RecordBatch.from_arrays([pa.array([fit(documents, np.array(toxic))])], ["weights"])

    # The sample is bounded, so one task fits the model.
    fitted = texts.repartition(1).sortWithinPartitions(draw, "text").select("text", "toxic").mapInArrow(fit_all, "weights array<double>").first()
    if fitted is None:
        return np.append(-50.0, np.zeros(WEIGHTS - 1))
    return np.array(fitted.weights)


def score_documents(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and the toxic ``sentences`` (text, score) of each row of ``docs``.

    The whole text counts. Null and empty texts have score 0; repeated rows each give a row; other columns are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))
    sentences = pa.list_(pa.struct([("text", pa.string()), ("score", pa.float64())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch.column(1).to_pylist()]
            ends = np.cumsum([len(t) for t in texts]) // CHUNK
            for chunk in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(ends)) + 1):
                own = [texts[i] for i in chunk]
                scores = score_texts(own, model.value)
                found = [toxic_sentences(t, model.value) if s >= LEAST else [] for t, s in zip(own, scores)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(int(chunk[0]), len(chunk)), pa.array(scores), pa.array(found, sentences)], ["doc_id", "score", "sentences"])

    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        score, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double, sentences array<struct<text: string, score: double>>")
