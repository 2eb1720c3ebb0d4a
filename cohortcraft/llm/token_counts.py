"""Token counts with a digest cache.

Counts are stored in the shared folder under the digest of the text and a version digest of the
tokenizer. A run joins its texts' digests to the stored counts, encodes each distinct text that has
none, appends those counts to the cache and answers every document from it. Parts of the cache are
written whole and seen only when complete, so a stopped run adds nothing and a rerun goes on from
what is stored. Two runs may store the same text twice; reading takes one of the equal counts.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcraft.plans import store

#: Characters encoded at once; token details of a batch take some hundred bytes a token.
BATCH_CHARS = 1 << 20


@lru_cache(maxsize=4)
def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
    if path.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)]
    import tokenizers

    found = tokenizers.Tokenizer.from_file(path)
    found.no_truncation()
    found.no_padding()
    return lambda texts: [len(e) for e in found.encode_batch_fast(texts, add_special_tokens=False)]


def tokenizer_version(path: str) -> str:
    """Digest of the tokenizer's file and of the library version that reads it."""
    import sentencepiece
    import tokenizers

    library = sentencepiece.__version__ if path.endswith(".model") else tokenizers.__version__
    with open(path, "rb") as file:
        return hashlib.sha256(file.read() + library.encode()).hexdigest()[:32]


def encode_counts(texts: DataFrame, tokenizer_path: str) -> DataFrame:
    """(digest, n_tokens) for (digest, text), encoded in batches of bounded size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _tokenizer(tokenizer_path)
        for batch in batches:
            out: list[int] = []
            held: list[str] = []
            chars = 0
            for value in batch["text"]:
                held.append(value.as_py())
                chars += len(held[-1])
                if chars >= BATCH_CHARS:
                    out += count(held)
                    held, chars = [], 0
            out += count(held) if held else []
            yield pa.RecordBatch.from_arrays([batch["digest"], pa.array(out, pa.int64())], ["digest", "n_tokens"])

    return texts.select("digest", "text").mapInArrow(run, "digest binary, n_tokens long")


def _stored(spark: SparkSession, folder: str) -> DataFrame:
    parts = [p.rsplit("/", 1)[0] for p in store.glob_paths(spark, f"{folder}/v-*/{store.SUCCESS}")]
    schema = "digest binary, n_tokens long"
    if not parts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*parts)


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_dir: str) -> DataFrame:
    """Token count of every document: doc_id, n_bytes (UTF-8) and n_tokens, one row per input row.

    Reads doc_id and text; other columns are ignored and a null text counts as empty. The file's
    suffix picks the library: ``.json`` for tokenizers, ``.model`` for sentencepiece. No tokens are
    added, nothing is cut, and special strings within a text are read as the library reads them by
    default. ``cache_dir`` is a folder that every executor can reach.
    """
    spark = docs.sparkSession
    folder = f"{cache_dir.rstrip('/')}/{tokenizer_version(tokenizer_path)}"
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    keyed = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"),
        F.unhex(F.sha2(text, 256)).alias("digest"), text.alias("text"),
    )
    misses = keyed.select("digest", "text").join(_stored(spark, folder), "digest", "left_anti").dropDuplicates(["digest"])
    encode_counts(misses, tokenizer_path).write.parquet(f"{folder}/{store.new_version_name()}")
    counts = _stored(spark, folder).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    return keyed.drop("text").join(counts, "digest").select("doc_id", "n_bytes", "n_tokens")
