"""Jobs over a folder of corpus tables: each applies one operator to its whole table.

Every function takes (spark, data_dir) and returns a DataFrame. ``data_dir`` holds ``documents``,
``embeddings`` and ``labels`` as ``<name>.parquet``. Tokenizer files are looked up in the folder
that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcraft.llm import (
    byte_bpe,
    collocations,
    line_dedup,
    mixing,
    packing,
    quality_rules,
    repeated_spans,
    resampling,
    simhash,
    token_counts,
    vector_search,
)
from cohortcraft.plans.store import shared_dir

SHINGLE_WORDS, MOST_BITS = 4, 4
SOURCE_WEIGHTS, MIX_SHARE, MOST_REPEATS = (3, 1, 2), 1.5, 2.0
TOKEN_LIMIT = 1024
SEQUENCE_TOKENS, END_OF_DOCUMENT = 4096, 1


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw half of all documents by likeness to those labelled good."""
    return resampling.resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"), keep_share=0.5)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every twentieth vector."""
    found = vector_search.whole_vectors(_table(spark, data_dir, "embeddings"), "vec_id", "embedding", 64)
    return vector_search.top_k(found, found.where("vec_id % 20 = 0"), 20)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and the quality verdict of every document."""
    docs = _table(spark, data_dir, "documents")
    rules = quality_rules.labelled_rules(docs, _table(spark, data_dir, "labels"))
    return quality_rules.judge(docs, rules).drop(*[f for f in quality_rules.FEATURES if f != "n_words"])


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"), SHINGLE_WORDS, MOST_BITS)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes of every document and when, in the order of training."""
    mixed = mixing.schedule(_table(spark, data_dir, "documents"), SOURCE_WEIGHTS, MIX_SHARE, MOST_REPEATS)
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).cast("long").alias("taken"), "positions")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, from the shared digest cache where known."""
    counted = token_counts.count_tokens(_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"),
                                        f"{shared_dir(spark)}/token_counts")
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document to byte-level BPE ids and decode them again, as digests."""
    return byte_bpe.round_trip(_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_multi_50k.tiktoken"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which lines of every document repeat an earlier line, nearly or exactly."""
    docs = _table(spark, data_dir, "documents")
    gone = line_dedup.repeated_lines(docs)
    named = docs.select("doc_id", F.xxhash64("text").alias("text_id"), F.size(F.split("text", "\n")).alias("n_lines"))
    return named.join(gone, (named["doc_id"].eqNullSafe(gone["doc"])) & (named["text_id"] == gone["text_id"]), "left").select(
        "doc_id", F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"), "removed")


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats 400 bytes found elsewhere, and a digest of the rest."""
    return repeated_spans.remove_repeats(_table(spark, data_dir, "documents"), 400, with_text=False)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces and their places in training sequences of 4096 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"),
                                  END_OF_DOCUMENT, SEQUENCE_TOKENS, with_ids=False)


def language_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two to four words in each language."""
    return collocations.collocations(_table(spark, data_dir, "documents"))
