"""Quality selection by importance resampling over hashed n-grams.

Two generative models over hashed unigrams and bigrams are counted: one of the target text, one of
all raw text. A document's importance weight is the ratio of the probabilities that the two models give
its n-grams, so its log weight is the sum of their log ratios. With ``sharpness`` it is their mean times
that number instead, which leaves the length of a document out of account. Adding independent Gumbel noise to the log weights and keeping the top k draws k documents
without replacement in proportion to their weights. The noise comes from doc_id and a seed, so
reruns agree.

The raw model counts every document. Model tables have ``BUCKETS`` entries whatever the input.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 14
#: Labelled rows used at most to fit the target model, in the order of a hash of doc_id.
TARGET_ROWS = 50_000
_PIECE = 1 << 16


def ngram_buckets(text: str | None) -> Iterator[np.ndarray]:
    """Hashed unigrams and bigrams of the lower-cased text, in arrays of bounded length."""
    found = (text or "").lower().encode("utf-8", "surrogatepass").split()
    for at in range(0, len(found), _PIECE):
        part = found[at : at + _PIECE + 1]  # one word more, for the bigram across the cut
        one = np.fromiter(map(zlib.crc32, part), dtype=np.uint64, count=len(part))
        two = (one[:-1] * np.uint64(0x9E3779B97F4A7C15) + one[1:]) * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(40)
        yield np.concatenate((one[:_PIECE] % BUCKETS, two % BUCKETS)).astype(np.int64)


def ngram_counts(texts: DataFrame) -> np.ndarray:
    """Occurrences of each bucket over all texts; each task sends one row per bucket at most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                for found in ngram_buckets(text.as_py()):
                    total += np.bincount(found, minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    out = np.zeros(BUCKETS)
    for row in texts.select(F.col("text").cast("string").alias("text")).mapInArrow(
            run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def log_ratio(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Per bucket the log of target over raw frequency, each smoothed by one count."""
    return np.log((target + 1) / (target + 1).sum()) - np.log((raw + 1) / (raw + 1).sum())


def log_weights(docs: DataFrame, ratio: np.ndarray, sharpness: float | None = None) -> DataFrame:
    """(doc_id, log_weight); a document without words has weight zero, a log weight of -infinity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text in batch["text"]:
                total, n = 0.0, 0
                for found in ngram_buckets(text.as_py()):
                    total += ratio[found].sum()
                    n += len(found)
                out.append(-np.inf if not n else total if sharpness is None else sharpness * total / n)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(out, pa.float64())], ["doc_id", "log_weight"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")
                       ).mapInArrow(run, "doc_id long, log_weight double")


def gumbel(key: Column, seed: int) -> Column:
    """Standard Gumbel noise fixed by ``key`` and ``seed``."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11).cast("double") + 0.5) / F.lit(float(1 << 53))
    return -F.log(-F.log(uniform))


def target_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts labelled good (quality 1, not toxic), at most ``TARGET_ROWS`` of them."""
    good = labels.where("quality = 1 and coalesce(toxic, 0) = 0 and doc_id is not null").select("doc_id").distinct()
    sample = good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TARGET_ROWS)
    return docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id", "left_semi").select("text")


def resample(docs: DataFrame, labels: DataFrame, keep_share: float, sharpness: float | None = None, seed: int = 0) -> DataFrame:
    """Draw ``keep_share`` of the documents in proportion to their importance weights.

    Reads doc_id and text of ``docs``, and doc_id, quality and toxic of ``labels``; other columns
    are ignored. Returns doc_id, log_weight, score (log weight plus noise) and kept, one row per
    input row. The draw keeps round(share * documents with words) rows; equal scores, which only
    rows of one doc_id and text have, are kept or left together.
    """
    ratio = log_ratio(ngram_counts(target_texts(docs, labels)), ngram_counts(docs))
    scored = log_weights(docs, ratio, sharpness).withColumn(
        "score", F.col("log_weight") + gumbel(F.col("doc_id"), seed)
    ).checkpoint()
    able = scored.where(F.col("log_weight") > float("-inf"))
    floor = _kth_highest(able, round(keep_share * able.count()))
    return scored.withColumn("kept", (F.col("log_weight") > float("-inf")) & (F.col("score") >= F.lit(floor)))


def _kth_highest(scored: DataFrame, k: int) -> float:
    """The k-th highest score, exactly: counts per range narrow it down, no row is sorted."""
    if k <= 0:
        return float("inf")
    low, high = scored.agg(F.min("score"), F.max("score")).first()
    above = 0  # scores over ``high``
    while True:
        width = (high - low) / 1000
        if width <= 0 or low + width == low:
            return low
        part = F.least(F.floor((F.col("score") - low) / width), F.lit(999)).cast("int")
        rows = scored.where(F.col("score").between(low, high)).groupBy(part.alias("part")).agg(
            F.count(F.lit(1)).alias("n"), F.min("score").alias("low"), F.max("score").alias("high")
        ).orderBy(F.desc("part")).collect()
        for row in rows:
            if above + row["n"] >= k:
                low, high = row["low"], row["high"]
                break
            above += row["n"]
        if low == high or above + row["n"] == k:
            return low
