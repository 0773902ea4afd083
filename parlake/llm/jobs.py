"""The text operators applied to a folder of tables, with the settings used in production.

Each job takes a session and a folder that holds ``documents.parquet``, ``pages.parquet`` and
``embeddings.parquet``, and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parlake.llm import (lexical_search, main_text, mixing, near_dedup, packing, phrases, pii, quality, token_count,
                         toxicity, url_rules, vector_search, warc)
from parlake.model import Tables
from parlake.session import scratch_path

# Host and path start with the verdict for URLs below them.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
CAPTURED_AT = "2026-01-01T00:00:00Z"
# The end-of-text token of packed documents.
END_OF_TEXT = 1


def tokenizer_path(name: str) -> str:
    """A tokenizer file, or the name that several share, in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts, spans, and a digest of the pattern-based spans."""
    found = pii.find_personal_data(Tables(spark, folder).documents)
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(pii.of_kind("base", kind)).cast("long").alias(f"n_{kind}")
    spans = F.concat("base", "weak")
    return found.select("doc_id", *[count(k) for k in pii.BASE], F.sha2(joined(F.col("base")), 256).alias("base_sha256"),
                        joined(spans).alias("spans"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to web archives, read back and assembled into one row per capture."""
    archives = scratch_path(spark, "warc")
    warc.write_warc(Tables(spark, folder).pages, archives, CAPTURED_AT)
    captures = warc.assemble_captures(warc.read_records(spark, archives, payloads=False))
    field = lambda name: F.col("metadata.fields")[name].cast("long")
    return captures.select(
        field("page-id").alias("page_id"), F.coalesce("response.payload_length", field("payload-length")).alias("payload_bytes"),
        F.col("response.digest").alias("payload_digest"), F.col("response.type").alias("record_type"),
        field("refers-to-page").alias("refers_to"), F.col("response.uri").alias("uri"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    return main_text.extract_main_text(Tables(spark, folder).pages)


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of documents by runs of four words."""
    return near_dedup.near_duplicates(Tables(spark, folder).documents, width=4, percent=80)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(Tables(spark, folder).pages.select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in a mix that lifts small sources and lowers large ones."""
    return mixing.mix_sources(Tables(spark, folder).documents)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents' tokens in windows of 2048."""
    return packing.pack_documents(Tables(spark, folder).documents, tokenizer_path("byte_bpe_50k"), END_OF_TEXT)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of each document and whether it is kept."""
    return quality.judge_quality(Tables(spark, folder).documents).select(
        "row.doc_id", *quality.MEASURES, "base_failed", "kept", "host_rate")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The number of tokens of each document."""
    return token_count.count_tokens(Tables(spark, folder).documents, tokenizer_path("word_bpe_49k.json"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return vector_search.nearest(Tables(spark, folder).embeddings, F.col("vec_id") % 20 == 0)


def matching_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item's words best."""
    t = Tables(spark, folder)
    return lexical_search.search(t.documents, t.benchmark)


def distinctive_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return phrases.collocations(Tables(spark, folder).documents)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, and its toxic sentences.

    A quarter of the documents, by a checksum of their id, is held out: their labels are not learned from.
    """
    t = Tables(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = toxicity.learn(t.documents, t.labels.where(~held_out))
    return toxicity.score_documents(t.documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= toxicity.LEAST).cast("int").alias("predicted"), "sentences")
