"""Phrases whose words occur together more often than apart, mined shard by shard.

A phrase that occurs ``min_count`` times in all occurs at least its share of that in one of ``SHARDS`` shards of the
corpus. So each shard is mined completely at that lower support, the phrases frequent in some shard are united,
and only those are counted exactly over the whole corpus.

1. Mining goes level by level, as a phrase is frequent only if its parts are: words, then pairs of frequent words,
   then longer phrases of frequent pairs. Phrases travel as 64-bit hashes, already summed per task. The union of a
   level is kept as a bitmap of fixed size. A hash too many in it costs time and never changes the result.
2. The exact count writes out the phrases whose hash is in the bitmaps, summed per task, and adds them up by
   language and text.
3. Scores and containment are joins over the frequent phrases.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cohortcraft.plans.store import shuffle_files_removed

#: Parts of the corpus that are mined on their own.
SHARDS = 4
#: Bits of a level's bitmap, and how many slices of it are built side by side.
FILTER_BITS, SLICE_BITS = 26, 20
#: Bytes of text cut to words at once, and words counted at once.
CUT_BYTES, CHUNK_WORDS = 1 << 21, 5 << 18

_TO_LOWER_AND_BREAKS = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + b"\xff" * 10)
_BREAK = b"\xff"  # never part of UTF-8 text
_MIX = np.uint64(0x9E3779B97F4A7C15)


class Chunk:
    """Many texts as one array of word numbers, where 0 is a break that no phrase crosses."""

    def __init__(self):
        self.numbers: dict[str, defaultdict[bytes, int]] = {}
        self.next_number = count(1).__next__
        self.parts: list[np.ndarray] = []
        self.size = 0

    def add(self, lang: str, texts: list[bytes]) -> None:
        """Texts of one language."""
        numbers = self.numbers.get(lang)
        if numbers is None:
            numbers = self.numbers[lang] = defaultdict(self.next_number, {_BREAK: 0})
        data = _BREAK.join([b"", *texts, b""]).translate(_TO_LOWER_AND_BREAKS).replace(_BREAK, b" \xff ")
        self.parts.append(np.fromiter(map(numbers.__getitem__, _words(data)), dtype=np.int32))
        self.size += len(self.parts[-1])

    def words(self) -> tuple[np.ndarray, list[tuple[str, bytes]]]:
        """Word numbers in order, and the (language, word) behind each number."""
        names = [("", b"")] * self.next_number()
        for lang, numbers in self.numbers.items():
            for word, number in numbers.items():
                if number:
                    names[number] = lang, word
        return np.concatenate([*self.parts, np.zeros(1, dtype=np.int32)]), names


def _words(data: bytes) -> Iterator[bytes]:
    """Words between spaces. Only the space separates, unlike in ``bytes.split()``."""
    return filter(None, data.split(b" "))


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
    chunk = Chunk()
    for batch in batches:
        held, size = defaultdict(list), 0
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
            held[lang].append(text.as_buffer().to_pybytes())
            size += len(held[lang][-1])
            if size >= CUT_BYTES:
                for lang_of, texts in held.items():
                    chunk.add(lang_of, texts)
                held, size = defaultdict(list), 0
                if chunk.size >= CHUNK_WORDS:
                    yield chunk
                    chunk = Chunk()
        for lang_of, texts in held.items():
            chunk.add(lang_of, texts)
    yield chunk


def word_hashes(names: list[tuple[str, bytes]]) -> np.ndarray:
    """A hash of each word that also tells its language; 0 for the break."""
    seeds = {lang: xxhash.xxh32_intdigest(lang.encode()) for lang in {lang for lang, _ in names}}
    return np.array([xxhash.xxh3_64_intdigest(word, seeds[lang]) if word else 0 for lang, word in names], dtype=np.uint64)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = (left ^ left >> np.uint64(32)) * _MIX + right
    return (mixed ^ mixed >> np.uint64(29)) * _MIX


def phrase_hashes(hashed: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each position of ``at`` on; ``hashed`` has one hash per word."""
    out = hashed[at]
    for i in range(1, size):
        out = _joined(out, hashed[at + i])
    return out


def _in_filter(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes >> np.uint64(65 - (8 * len(bitmap)).bit_length())
    return (bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _could_be_frequent(whole: np.ndarray, hashed: np.ndarray, longest: int, filters: dict[int, np.ndarray]) -> Iterator[np.ndarray]:
    """For 1 to ``longest`` words, where phrases begin whose parts, and themselves where known, are all frequent."""
    alive = whole
    for size in range(1, longest + 1):
        if size > 1:
            alive = alive[:-1] & alive[1:]
        at = np.flatnonzero(alive)
        if size in filters:
            at = at[_in_filter(filters[size], phrase_hashes(hashed, at, size))]
            alive = np.zeros_like(alive)
            alive[at] = True
        yield at


def _bitmap(phrases: DataFrame) -> np.ndarray:
    """One bit for each hash bucket with one of ``phrases`` (phrase: long); built in slices by the tasks."""
    slice_bits = SLICE_BITS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices: dict[int, np.ndarray] = {}
        for batch in batches:
            place = batch["phrase"].to_numpy().view(np.uint64) >> np.uint64(64 - FILTER_BITS)
            part = place >> np.uint64(slice_bits)
            for number in np.unique(part).tolist():
                bits = slices.setdefault(number, np.zeros(1 << slice_bits, dtype=bool))
                bits[place[part == number] & np.uint64((1 << slice_bits) - 1)] = True
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(slices), pa.int32()), pa.array([np.packbits(b, bitorder="little").tobytes() for b in slices.values()], pa.binary())],
            ["slice", "bits"])

    top = F.shiftrightunsigned("phrase", 64 - FILTER_BITS + SLICE_BITS)
    out = np.zeros(1 << (FILTER_BITS - 3), dtype=np.uint8)
    for number, bits in phrases.repartition(top).mapInArrow(run, "slice int, bits binary").collect():
        at = number << (SLICE_BITS - 3)
        out[at : at + len(bits)] |= np.frombuffer(bits, dtype=np.uint8)
    return out


def _mined(texts: DataFrame, sizes: tuple[int, ...], filters, support: int) -> DataFrame:
    """(phrase) hashes of the phrases of some sizes that a shard has at least ``support`` times."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() % SHARDS
        for chunk in _chunks(batches):
            numbers, names = chunk.words()
            known = word_hashes(names)
            hashed = known[numbers]
            for size, at in enumerate(_could_be_frequent(numbers > 0, hashed, sizes[-1], filters.value), 1):
                if size not in sizes:
                    continue
                if size == 1:
                    found, times = known[1:], np.bincount(numbers, minlength=len(names))[1:]
                else:
                    found, times = np.unique(phrase_hashes(hashed, at, size), return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found), shard, dtype=np.int32)), pa.array(found.view(np.int64)), pa.array(times)],
                    ["shard", "phrase", "times"])

    local = texts.mapInArrow(run, "shard int, phrase long, times long")
    return local.groupBy("shard", "phrase").agg(F.sum("times").alias("times")).where(F.col("times") >= support).select("phrase")


def equal_groups(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Groups of equal codes: the place of one code of each, their sizes, and the group number of every code."""
    order = np.argsort(codes)
    ordered = codes[order]
    first = np.flatnonzero(np.concatenate((np.ones(min(len(codes), 1), dtype=bool), ordered[1:] != ordered[:-1])))
    times = np.diff(first, append=len(codes))
    groups = np.empty(len(codes), dtype=np.int64)
    groups[order] = np.repeat(np.arange(len(first)), times)
    return order[first], times, groups


def _counted(texts: DataFrame, longest: int, filters) -> DataFrame:
    """(lang, phrase, size, times) exact counts of all phrases in the bitmaps; size 0 counts all words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches):
            numbers, names = chunk.words()
            hashed = word_hashes(names)[numbers]
            langs = list(chunk.numbers)
            place = {lang: i for i, lang in enumerate(langs)}
            lang_of = np.array([place.get(lang, 0) for lang, _ in names])
            totals = np.bincount(lang_of[numbers[numbers > 0]], minlength=len(langs))
            langs, texts_of = pa.array(langs, pa.string()), pa.array([word for _, word in names], pa.binary()).cast(pa.string())
            yield _rows(langs, pa.array([""] * len(langs), pa.string()), 0, totals)
            group = np.zeros(len(numbers), dtype=np.int64)  # of the phrase from each position on, so far
            for size, at in enumerate(_could_be_frequent(numbers > 0, hashed, longest, filters.value), 1):
                some, times, group[at] = equal_groups(group[at] * len(names) + numbers[at + size - 1])
                some = at[some]
                words = [texts_of.take(pa.array(numbers[some + i])) for i in range(size)]
                yield _rows(langs.take(pa.array(lang_of[numbers[some]])), pc.binary_join_element_wise(*words, " "), size, times)

    def _rows(langs: pa.Array, phrases: pa.Array, size: int, times: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [langs, phrases, pa.array(np.full(len(langs), size, dtype=np.int32)), pa.array(times, pa.int64())],
            ["lang", "phrase", "size", "times"])

    return texts.mapInArrow(run, "lang string, phrase string, size int, times long").groupBy("lang", "phrase", "size").agg(
        F.sum("times").alias("times"))


def frequent_phrases(docs: DataFrame, min_count: int, longest: int) -> DataFrame:
    """(lang, phrase, size, times) of the phrases of up to ``longest`` words that occur ``min_count`` times or more.

    A row of size 0 has the number of all words of its language. Stored in the checkpoint folder.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    context, support = docs.sparkSession.sparkContext, -(-min_count // SHARDS)
    filters: dict[int, np.ndarray] = {}
    for level in ((1,), (2,), tuple(range(3, longest + 1))):
        if level and level[0] <= longest:
            known = context.broadcast(filters)
            with shuffle_files_removed(docs.sparkSession):
                found = _bitmap(_mined(texts, level, known, support))
            filters = filters | {size: found for size in level}
            known.destroy()
    with shuffle_files_removed(docs.sparkSession):
        return _counted(texts, longest, context.broadcast(filters)).where(
            (F.col("times") >= min_count) | (F.col("size") == 0)).checkpoint()


def collocations(docs: DataFrame, min_count: int = 30, longest: int = 4, per_lang: int = 2000, contained_percent: int = 80) -> DataFrame:
    """The best phrases of 2 to ``longest`` words of each language.

    Reads lang and text; other columns are ignored. A null text is empty and a null language is ``und``. Texts are
    lower-cased (A-Z) and cut at ``.,;:!?`` and line ends; words lie between spaces and tabs. Returns lang, rank,
    phrase, a (its count), l and r (counts of its two parts), n (words of the language) and score.

    A phrase is cut in two where 2,000,000 * a / (l + r) is lowest, rounded down; the earliest such cut counts.
    Phrases that lie within a longer frequent phrase at least ``contained_percent`` percent as frequent are left out. Ranks go
    by score, count and then text. Repeated documents count each time.
    """
    counts = frequent_phrases(docs, min_count, longest)
    phrases = counts.where("size > 1").select("lang", "phrase", "size", F.col("times").alias("a"), F.split("phrase", " ").alias("w"))
    part = lambda start, size: F.array_join(F.slice("w", start, size), " ")

    cuts = phrases.select("lang", "phrase", "size", "a", "w", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    known = counts.where("size > 0")
    parts = cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("times").alias("l")), ["lang", "left"]).join(
        known.select("lang", F.col("phrase").alias("right"), F.col("times").alias("r")), ["lang", "right"])
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    score = F.call_function("div", wide("a") * F.lit(2_000_000).cast("decimal(7,0)"), wide("l") + wide("r"))
    scored = parts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    spans = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("size") - size + 1), lambda start: part(start, size))))
    longer = phrases.where("size > 2").select("lang", "a", F.explode(spans).alias("phrase")).groupBy("lang", "phrase").agg(
        F.max("a").alias("longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * contained_percent))

    rank = F.row_number().over(W.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    best = kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score").withColumn("rank", rank).where(F.col("rank") <= per_lang)
    words = counts.where("size = 0").select("lang", F.col("times").alias("n"))
    return best.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
