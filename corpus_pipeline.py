"""A corpus made ready for training: cleaned, deduplicated, mixed and packed.

Each stage takes ``(spark, docs, source_dir)`` and returns a DataFrame, which is
written and read again as the next stage's documents. All but the last return
the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import exact_dedup, mixing, packing, quality, simhash_dedup
from tidemark.llm.text import documents, written


def quality_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leave out documents that the learned quality rules reject."""
    return quality.good_documents(docs, spark.read.parquet(f"{source_dir.rstrip('/')}/labels.parquet"))


def exact_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of every text."""
    return exact_dedup.deduplicate(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return simhash_dedup.deduplicate(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat or leave out documents until the sources have their target sizes."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut and pack the documents' tokens into training sequences."""
    return packing.packed(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("exact duplicates", exact_duplicates),
    ("near duplicates", near_duplicates),
    ("source mix", mix_sources),
    ("packed sequences", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``source_dir``."""
    docs = documents(spark, source_dir)
    for _, stage in STAGES:
        docs = written(stage(spark, docs, source_dir))
    return docs
