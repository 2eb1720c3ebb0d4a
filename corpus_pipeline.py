"""Prepares a document corpus for training: filter, deduplicate, mix, encode.

Each stage takes (spark, docs, data_dir), works on everything the previous one kept, and returns a
DataFrame that is stored as Parquet before the next stage reads it. All stages but the last return
the columns of ``documents``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcraft.llm import byte_bpe, line_dedup, mixing, quality_rules, simhash
from cohortcraft.llm.queries import MIX_SHARE, MOST_BITS, MOST_REPEATS, SHINGLE_WORDS, SOURCE_WEIGHTS
from cohortcraft.plans.store import shared_dir


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    rules = quality_rules.labelled_rules(_read(spark, data_dir, "documents"), _read(spark, data_dir, "labels"))
    return quality_rules.keep_good(docs, rules)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that repeat an earlier line of the corpus, nearly or exactly."""
    return line_dedup.drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_one(docs, SHINGLE_WORDS, MOST_BITS)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and order documents so that sources meet their target weights along the curriculum."""
    return mixing.curriculum(docs, SOURCE_WEIGHTS, MIX_SHARE, MOST_REPEATS)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return byte_bpe.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; each result is stored in the shared folder."""
    folder = f"{shared_dir(spark)}/corpus_pipeline/{uuid.uuid4().hex}"
    docs = _read(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
