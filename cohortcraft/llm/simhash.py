"""Near-duplicate documents by SimHash, with links found through pigeonring filtering.

A document's 64-bit fingerprint has a bit set where more than half of its shingle hashes have it.
Two fingerprints link when they differ in at most ``max_bits`` bits.

Cut the 64 bits into ``max_bits + 1`` segments on a ring. If two fingerprints differ in at most
``max_bits`` bits, the pigeonring principle gives a segment from which every chain of following
segments stays within its proportional share of the budget: the first segment is equal, and it
and its successor together differ in at most one bit. So each fingerprint is filed under every
pair of consecutive segments with one bit of the second one blanked, and only fingerprints filed
together are compared in full. Random fingerprints hardly ever meet, as about 24 bits must agree.

A bucket of near copies is searched from one fingerprint to the next among those not yet reached,
which returns a spanning tree instead of all pairs. Buckets above ``BUCKET_ROWS`` are cut into
blocks and every pair of blocks is searched on its own, so no task holds a hot bucket whole and no
link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortcraft.operators.graph import connected_components

SEED = 42
BUCKET_ROWS = 4096
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
_BREAKS = bytes.maketrans(b"\t\n\x0b\x0c\r", b"     ")
_HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of the lower-cased (A-Z) text's word shingles, repeats included; 0 without words.

    A text of fewer words than a shingle counts as one shingle of all its words.
    """
    found = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).translate(_BREAKS).split(b" ")
    found = [w for w in found if w]
    if not found:
        return 0
    line = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(found) - shingle_words + 1)
    spans = list(zip(starts[:n].tolist(), ends[-n:].tolist()))
    digest, counts = xxhash.xxh64_digest, np.zeros(64, dtype=np.int64)
    for at in range(0, n, _HASHES_AT_ONCE):
        raw = b"".join([digest(line[a:b], SEED) for a, b in spans[at : at + _HASHES_AT_ONCE]])
        bits = np.unpackbits(np.frombuffer(raw, dtype=np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, text_id, fp) with text hash and fingerprint as signed longs, one row per input row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.array([fingerprint(t.as_py(), shingle_words) for t in batch["text"]], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_id"], pa.array(fps.view(np.int64))], ["doc_id", "text_id", "fp"])

    text = F.col("text").cast("string")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_id"), text.alias("text")
                       ).mapInArrow(run, "doc_id long, text_id long, fp long")


def chain_masks(max_bits: int) -> list[tuple[int, int]]:
    """(bits that must agree, tag) for each segment chain and blanked bit, as signed longs."""
    parts = max_bits + 1
    edges = [round(i * 64 / parts) for i in range(parts + 1)]
    segment = [sum(1 << b for b in range(edges[i], edges[i + 1])) for i in range(parts)]
    masks = []
    for i in range(parts):
        after = (i + 1) % parts
        for bit in range(edges[after], edges[after + 1]):
            mask = (segment[i] | segment[after]) & ~(1 << bit)
            masks.append((mask - (1 << 64) if mask >> 63 else mask, len(masks)))
    return masks


def _tree(fps: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join every two fingerprints reachable from each other within the bucket."""
    links, rest = [], fps
    while len(rest):
        frontier, rest = [rest[0]], rest[1:]
        while frontier and len(rest):
            at = frontier.pop()
            near = np.bitwise_count(rest ^ at) <= max_bits
            if near.any():
                reached = rest[near]
                links += [(int(at), int(x)) for x in reached]
                frontier.extend(reached)
                rest = rest[~near]
    return links


def _links_of_sorted(max_bits: int):
    """Search buckets as they stream by in sorted order; only one bucket is held across batches."""

    def search(keys: np.ndarray, fps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        size = np.diff(np.concatenate((first, [len(keys)])))
        two = first[size == 2]
        two = two[np.bitwise_count(fps[two] ^ fps[two + 1]) <= max_bits] if len(two) else two
        more = [x for a, n in zip(first[size > 2], size[size > 2]) for x in _tree(fps[a : a + n], max_bits)]
        pairs = np.array(more, dtype=np.uint64).reshape(-1, 2)
        return np.concatenate((fps[two], pairs[:, 0])), np.concatenate((fps[two + 1] if len(two) else fps[:0], pairs[:, 1]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_keys, held_fps = np.empty(0, np.int64), np.empty(0, np.uint64)

        def out(keys, fps):
            a, b = search(keys, fps)
            links = np.unique(np.stack((np.minimum(a, b), np.maximum(a, b))), axis=1).view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(links[0]), pa.array(links[1])], ["src", "dst"])

        for batch in batches:
            keys = np.concatenate((held_keys, batch["bucket"].to_numpy()))
            fps = np.concatenate((held_fps, batch["fp"].to_numpy().view(np.uint64)))
            if not len(keys):
                continue
            last = int(np.argmax(keys == keys[-1])) if keys[0] != keys[-1] else 0
            if last:
                yield out(keys[:last], fps[:last])
            held_keys, held_fps = keys[last:], fps[last:]
        if len(held_keys):
            yield out(held_keys, held_fps)

    return run


def near_links(fps: DataFrame, max_bits: int) -> DataFrame:
    """Links (src, dst) that connect all distinct ``fp`` values within ``max_bits`` bits.

    Not every pair is returned, but any two linked fingerprints are connected.
    """
    filed = fps.select("fp", F.explode(F.array(*[
        F.xxhash64(F.col("fp").bitwiseAND(F.lit(mask)), F.lit(tag)) for mask, tag in chain_masks(max_bits)
    ])).alias("bucket"))
    hot = filed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > BUCKET_ROWS).select(
        "bucket", F.ceil(F.col("n") / (BUCKET_ROWS // 2)).cast("int").alias("blocks")
    )
    own = F.pmod(F.xxhash64("fp", F.lit(1)), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda other: F.xxhash64("bucket", F.least(own, other), F.greatest(own, other)))
    # A block meets itself within its pair with any other block, so blocks >= 2 lose no pair.
    dealt = filed.join(hot, "bucket", "left").select(
        "fp", F.explode(F.when(F.col("blocks").isNull(), F.array("bucket")).otherwise(pairs)).alias("bucket")
    )
    return dealt.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(
        _links_of_sorted(max_bits), "src long, dst long"
    ).distinct()


def _grouped(found: DataFrame, max_bits: int) -> DataFrame:
    """(fp, low, first, component) of each fingerprint: smallest doc_id, smallest (doc_id, text_id), its group."""
    distinct = found.groupBy("fp").agg(F.min("doc_id").alias("low"), F.min(F.struct("doc_id", "text_id")).alias("first"))
    links = near_links(distinct.select("fp"), max_bits).checkpoint()
    return distinct.join(connected_components(links).withColumnRenamed("vertex", "fp"), "fp", "left").select(
        "fp", "low", "first", F.coalesce("component", "fp").alias("component")
    )


def near_duplicates(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Reads doc_id and text; other columns are ignored. Returns doc_id, fingerprint (16 hex digits)
    and component_id, the smallest doc_id reachable over links, one row per input row. Null and
    empty texts have fingerprint zero and link like any other. Rows without a doc_id are grouped
    too but never name a group, so a group of only such rows has a null component_id.
    """
    found = fingerprints(docs, shingle_words).checkpoint()
    joined = _grouped(found, max_bits)
    names = joined.groupBy("component").agg(F.min("low").alias("component_id"))
    named = joined.join(names, "component").select("fp", "component_id")
    return found.join(named, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def keep_one(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """The documents without near duplicates: of each group, the one with the smallest doc_id.

    All columns are kept. Of rows that repeat both doc_id and text one stays; rows that share only the
    doc_id are documents of their own. Rows without a doc_id cannot be told apart and all stay.
    """
    known = docs.where(F.col("doc_id").isNotNull())
    kept = _grouped(fingerprints(known, shingle_words).checkpoint(), max_bits).groupBy("component").agg(
        F.min("first").alias("first")).select("first.*")
    rows = known.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(F.col("text").cast("string")).alias("text_id"),
                        F.struct("*").alias("_row"))
    return rows.join(kept, ["doc_id", "text_id"], "left_semi").dropDuplicates(["doc_id", "text_id"]).select(
        "_row.*").unionByName(docs.where(F.col("doc_id").isNull()))
