"""Mixing sources to target weights along a curriculum whose weights change over training.

1. Targets. Sources share a total by weight; a source whose share exceeds its cap stops there and
   the excess is shared again among the others, until no source is above its cap.
2. Demand. Over training time t in [0, 1] a source's weight follows a straight line that starts at
   ``1 - ramp`` and ends at ``1 + ramp`` times its mean. Its integral gives the words demanded up
   to t: ``target * (t + ramp * (t * t - t))``.
3. Positions. A source's documents form a queue in a fixed shuffled order, repeated when the target
   exceeds the source. The document at a queue offset is needed when cumulative demand reaches that
   offset, so inverting the integral gives its training position. Sorting all documents by position
   mixes the sources at their changing weights.

Queue offsets are running sums. To spare any one task a whole source, documents are dealt into
``QUEUE_PARTS`` consecutive parts of the queue; part totals are summed first, and only documents
within one part are summed one by one.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cohortcraft.llm.words import word_count

QUEUE_PARTS = 1024
#: Slopes of the weight schedules, repeating over the sources in order: late, early, even.
RAMPS = (0.5, -0.5, 0.0)


def capped_shares(sizes: Sequence[int], weights: Sequence[float], total: float, max_repeats: float) -> list[float]:
    """Share ``total`` by weight, no share above ``max_repeats`` times its size."""
    caps = [max_repeats * size for size in sizes]
    shares, open_, left = [0.0] * len(sizes), set(range(len(sizes))), total
    while open_:
        per_weight = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if per_weight * weights[i] >= caps[i]}
        for i in full or open_:
            shares[i] = caps[i] if full else per_weight * weights[i]
        if not full:
            break
        left -= sum(caps[i] for i in full)
        open_ -= full
    return shares


def source_targets(sized: DataFrame, weights: Sequence[float], share: float, max_repeats: float,
                   ramps: Sequence[float] = RAMPS) -> DataFrame:
    """(source, source_size, target, ramp) for every source of (source, size).

    Sources are ordered by code point, null last, and take ``weights`` and ``ramps`` in turn. Only
    one total per source reaches the driver.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("size")).collect()
    totals.sort(key=lambda r: (r["source"] is None, (r["source"] or "").encode("utf-8", "surrogatepass")))
    sizes = [r["size"] for r in totals]
    targets = capped_shares(sizes, [weights[i % len(weights)] for i in range(len(sizes))],
                            share * sum(sizes), max_repeats)
    rows = [(r["source"], r["size"], float(t), float(ramps[i % len(ramps)]))
            for i, (r, t) in enumerate(zip(totals, targets))]
    return sized.sparkSession.createDataFrame(rows, "source string, source_size long, target double, ramp double")


def queue(docs: DataFrame, weights: Sequence[float], share: float, max_repeats: float, seed: int = 0) -> DataFrame:
    """Every document's place in its source's queue and how often the mix takes it.

    Reads doc_id, source and text; size is the number of words. Returns doc_id, source, text_id (the
    text's hash), size, source_size, target, ramp, start (words queued before it) and copies. A document is taken as often as its
    middle falls within the target, so a source ends within half a document of its target. The
    order depends on doc_id, or the text where that is null, and ``seed`` alone. Rows that repeat a doc_id are documents of their
    own. Documents without words take no space in the mix.
    """
    sized = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
        F.xxhash64(F.col("text").cast("string")).alias("text_id"), word_count(F.col("text").cast("string")).alias("size"),
    )
    place = F.xxhash64(F.coalesce("doc_id", "text_id"), F.lit(seed))
    dealt = sized.withColumn("place", place).withColumn(
        "part", F.shiftrightunsigned("place", 64 - (QUEUE_PARTS - 1).bit_length()).cast("int")
    )
    before = W.partitionBy("source").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    parts = dealt.groupBy("source", "part").agg(F.sum("size").alias("_size")).select(
        "source", "part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("before_part")
    )
    targets = source_targets(sized, weights, share, max_repeats)
    parts = parts.join(targets, parts["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    within = W.partitionBy("source", "part").orderBy("place", "doc_id", "size", "text_id").rowsBetween(W.unboundedPreceding, -1)
    queued = dealt.withColumn("in_part", F.coalesce(F.sum("size").over(within), F.lit(0)))
    placed = queued.join(
        parts, queued["source"].eqNullSafe(parts["source"]) & (queued["part"] == parts["part"])
    ).withColumn("start", F.col("before_part") + F.col("in_part"))
    rounds = F.ceil((F.col("target") - F.col("start") - F.col("size") / 2) / F.col("source_size"))
    return placed.select(
        "doc_id", queued["source"], "text_id", "size", "source_size", "target", "ramp", "start",
        F.when(F.col("source_size") > 0, F.greatest(rounds, F.lit(0))).otherwise(0).cast("int").alias("copies"),
    )


def position(offset: Column, target: Column, ramp: Column) -> Column:
    """Training time in [0, 1] at which a source's cumulative demand reaches ``offset`` words."""
    u = F.least(offset / target, F.lit(1.0))
    return 2 * u / (1 - ramp + F.sqrt((1 - ramp) * (1 - ramp) + 4 * ramp * u))


def _with_positions(queued: DataFrame) -> DataFrame:
    """``queue`` with positions, the training times of a document's copies; empty when the mix leaves it out."""
    times = F.transform(F.sequence(F.lit(0), F.col("copies") - 1), lambda n: position(
        n * F.col("source_size") + F.col("start") + F.col("size") / 2, F.col("target"), F.col("ramp")))
    return queued.withColumn("positions", F.when((F.col("copies") > 0) & (F.col("size") > 0), times).otherwise(
        F.array().cast("array<double>")))


def schedule(docs: DataFrame, weights: Sequence[float], share: float, max_repeats: float, seed: int = 0) -> DataFrame:
    """The rows of ``queue`` with their training positions, range-sorted by the first one.

    Documents that the mix leaves out have no positions and come last.
    """
    order = [F.get("positions", F.lit(0)).asc_nulls_last(), F.col("doc_id").asc()]
    return _with_positions(queue(docs, weights, share, max_repeats, seed)).repartitionByRange(*order).sortWithinPartitions(*order)


def curriculum(docs: DataFrame, weights: Sequence[float], share: float, max_repeats: float, seed: int = 0) -> DataFrame:
    """The mixed documents, range-sorted by training position, each as often as the mix takes it.

    All columns of ``docs`` are kept, none added. Documents without words are left out. Of rows that
    repeat doc_id, source and text, each is taken as often as its first one.
    """
    key = ["doc_id", "source", "text_id"]
    places = _with_positions(queue(docs, weights, share, max_repeats, seed)).where(F.size("positions") > 0).groupBy(
        *key).agg(F.min_by("positions", "start").alias("positions"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                       F.xxhash64(F.col("text").cast("string")).alias("text_id"), F.struct("*").alias("_row"))
    same = reduce(Column.__and__, [rows[k].eqNullSafe(places[k]) for k in key])
    return rows.join(places, same).select("_row", F.explode("positions").alias("_at")).repartitionByRange(
        "_at").sortWithinPartitions("_at").select("_row.*")
