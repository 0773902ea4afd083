"""A training corpus from raw documents, in stages that each store their result.

Documents that fail the quality rules go, one document of each near-duplicate group stays,
personal data is masked, sources are mixed to their target weights, and the mix is packed
into token windows. Every stage but the last returns the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parlake.llm import mixing, near_dedup, packing, pii, quality
from parlake.llm.jobs import END_OF_TEXT, tokenizer_path
from parlake.model import Tables
from parlake.session import scratch_path


def reject_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality.keep_good(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def mask_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    return pii.mask_personal_data(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    return mixing.mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into windows of 2048."""
    return packing.pack_documents(docs, tokenizer_path("byte_bpe_50k"), END_OF_TEXT)


STAGES = [
    ("quality rules", reject_poor),
    ("near duplicates", drop_copies),
    ("personal data", mask_private),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written before the next stage reads it."""
    docs = Tables(spark, sf_dir).documents
    folder = scratch_path(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
