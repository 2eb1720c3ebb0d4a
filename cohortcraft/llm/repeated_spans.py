"""Removing byte strings that occur more than once in a corpus, with suffix arrays.

A byte goes when a string of ``length`` bytes that covers it also starts anywhere else. Every start of
such a string must be compared with all others, which a suffix array does by sorting: equal strings end
up side by side. To sort in parallel, starts are first dealt into groups that hold all their matches:

1. Each string of ``length`` bytes names the one of its 32-byte grams that has the lowest hash, the
   leftmost of equal ones. Equal strings name the same gram at the same offset. Neighbouring starts
   mostly name the same gram and travel together, as a stretch of text around it.
2. Stretches are grouped by their gram. A gram met once has no match. Equal stretches match as a whole
   and count as one, so copies of documents cost one row each and are never sorted.
3. Where a gram has different stretches around it, their texts are fetched and cut into pieces of a few
   dozen starts, at fixed distances from the gram. All strings that start in one piece share a core, so
   equal strings lie in pieces of equal core. A core met once has no match; equal pieces match as a whole.
4. Only pieces that share their core and differ around it are sorted, by two-stage suffix sorting: suffixes
   smaller than their successors are sorted directly, all others induced by bucket scans. Neighbours in that
   order whose common prefix reaches ``length`` are matches.

The edges of a passage that very many documents quote give cores with more pieces than one task should
sort. Those pieces are cut again, into shorter ones with longer cores, which spreads them over more groups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAM = 32
#: Pieces of one core that are sorted together; where there are more, they are cut finer.
CORE_PIECES = 512
#: Bytes after which a sort takes no further core; bytes of a text scanned at once.
SORT_BYTES = 1 << 19
SCAN_BYTES = 1 << 22
_BREAK = b"\xff"  # never part of UTF-8 text
_STRETCH = "doc long, text_id long, start int, starts int, gram long, gram_at int, stretch long"
_PART = "gram long, stretch long, low int, gram_at int, part binary"
_PIECE = "gram long, stretch long, low int, at int, starts int, core long, piece long"
_RUNS = "gram long, stretch long, low int, high int"
_ARROW = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}


def _gram_hashes(data: bytes) -> np.ndarray:
    """A mixed hash of the 32 bytes from each position on."""
    text = np.frombuffer(data, dtype=np.uint8)
    eight = text[: len(text) - 7].astype(np.uint64)
    for i in range(1, 8):
        eight = eight << np.uint64(8) | text[i : len(text) - 7 + i]
    n = len(text) - GRAM + 1
    mixed = np.zeros(n, dtype=np.uint64)
    for i in range(0, GRAM, 8):
        mixed = (mixed ^ eight[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed * np.uint64(0xC2B2AE3D27D4EB4F)


def _window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values, from block-wise running minimums."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: n - width + 1], ahead[width - 1 : n])


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    """Rows as an Arrow batch of the columns that the schema text names."""
    fields = [field.split() for field in schema.split(", ")]
    columns = list(zip(*rows)) if rows else [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, _ARROW[kind]) for c, (_, kind) in zip(columns, fields)],
                                      [name for name, _ in fields])


def _digest(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) - (1 << 63)


def stretches(data: bytes, length: int) -> Iterator[tuple[int, int, int, int]]:
    """(first start, number of starts, gram hash, distance to the gram) of the runs of starts that name one gram."""
    for at in range(0, len(data) - length + 1, SCAN_BYTES):
        part = data[at : at + SCAN_BYTES + length - 1]
        hashes = _gram_hashes(part)
        place = np.uint64(24)  # SCAN_BYTES and length fit into the low bits
        named = _window_minimum((hashes >> place << place) | np.arange(len(hashes), dtype=np.uint64), length - GRAM + 1)
        first = np.flatnonzero(np.concatenate(([True], named[1:] != named[:-1])))
        count = np.diff(np.concatenate((first, [len(named)])))
        gram_at = (named[first] & np.uint64((1 << 24) - 1)).astype(np.int64)
        grams = hashes[gram_at].view(np.int64)
        yield from zip((first + at).tolist(), count.tolist(), grams.tolist(), (gram_at - first).tolist())


def pieces(part: bytes, gram_at: int, length: int, block: int) -> Iterator[tuple[int, int, int, int]]:
    """Cut a stretch into pieces of at most ``block`` starts: (first start, number of starts, core, piece).

    Cuts lie at multiples of ``block`` before the gram, so that equal strings of different stretches fall
    into pieces of equal core: the bytes that every string starting in a whole block covers.
    """
    first, starts = 0, len(part) - length + 1
    while first < starts:
        inner = gram_at - (gram_at - first) // block * block  # the last start of the whole block
        end = min(inner + 1, starts)
        yield first, end - first, _digest(part[inner : inner + length - block + 1]), _digest(part[first : end - 1 + length])
        first = end


def suffix_array(text: bytes, depth: int) -> np.ndarray:
    """Starts of all suffixes in order of their first ``depth`` bytes at least, by two-stage sorting."""
    t = np.frombuffer(text, dtype=np.uint8)
    n = len(t)
    # A suffix is smaller than its successor if the next differing byte is larger; the end is smallest.
    rise = np.concatenate((t[1:].astype(np.int16) - t[:-1], [-1]))
    decides = np.where(rise != 0, np.arange(n), n)
    rising = rise[np.minimum.accumulate(decides[::-1])[::-1]] > 0
    direct = np.array(sorted(np.flatnonzero(rising).tolist(), key=lambda i: text[i : i + depth]), dtype=np.int64)
    first_bytes = t[direct]
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[t[-1]].append(np.array([n - 1]))
    out: list[np.ndarray] = []
    for byte in np.unique(t).tolist():
        wave = np.concatenate(induced[byte]) if induced[byte] else direct[:0]
        bucket = []
        while len(wave):  # a run of one byte induces itself backwards
            bucket.append(wave)
            wave = wave[wave > 0] - 1
            wave = wave[t[wave] == byte]
        bucket.append(direct[np.searchsorted(first_bytes, byte) : np.searchsorted(first_bytes, byte, "right")])
        whole = np.concatenate(bucket)
        out.append(whole)
        before = whole[whole > 0] - 1
        before = before[t[before] > byte]
        before = before[np.argsort(t[before], kind="stable")]
        heads = t[before]
        for a, b in zip(*(lambda cuts: (cuts[:-1], cuts[1:]))([0, *(np.flatnonzero(heads[1:] != heads[:-1]) + 1).tolist(), len(heads)])):
            if b > a:
                induced[heads[a]].append(before[a:b])
    return np.concatenate(out)


def repeated_starts(texts: list[bytes], length: int) -> list[tuple[int, int, int]]:
    """(text number, first start, last start) of the runs of strings that also start elsewhere."""
    joined = _BREAK.join(texts) + _BREAK
    ends = np.cumsum([len(text) + 1 for text in texts])
    order = suffix_array(joined, length)
    owner = np.searchsorted(ends, order, "right")
    fits = order + length < ends[owner]
    order = order[fits]
    starts = order.tolist()
    common = np.array([joined[a : a + length] == joined[b : b + length] for a, b in zip(starts, starts[1:])], dtype=bool)
    found = np.zeros(len(joined), dtype=bool)
    found[order[:-1][common]] = True
    found[order[1:][common]] = True
    edges = np.flatnonzero(np.diff(np.concatenate(([0], found.view(np.int8), [0]))))
    first, last = edges[::2], edges[1::2] - 1
    number = np.searchsorted(ends, first, "right")
    base = np.concatenate(([0], ends))[number]
    return list(zip(number.tolist(), (first - base).tolist(), (last - base).tolist()))


def _bytes_of(text: pa.Scalar) -> bytes:
    return text.as_buffer().to_pybytes() if text.is_valid else b""


def _keyed(docs: DataFrame) -> DataFrame:
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc"), F.xxhash64(text).alias("text_id"), text.alias("text"))


def _all_stretches(keyed: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text_id, text in zip(batch["doc"].to_pylist(), batch["text_id"].to_pylist(), batch["text"]):
                data = _bytes_of(text)
                for start, starts, gram, gram_at in stretches(data, length):
                    rows.append((doc, text_id, start, starts, gram, gram_at, _digest(data[start : start + starts + length - 1])))
            yield _batch(rows, _STRETCH)

    return keyed.mapInArrow(run, _STRETCH)


def _fetched(keyed: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """The texts of the stretches asked for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, asked in zip(batch["text"], batch["asked"]):
                data = _bytes_of(text)
                yield _batch([(a["gram"], a["stretch"], 0, a["gram_at"], data[a["start"] : a["start"] + a["starts"] + length - 1])
                              for a in asked.as_py()], _PART)

    asked = wanted.groupBy("doc", "text_id").agg(
        F.collect_list(F.struct("gram", "stretch", "start", "starts", "gram_at")).alias("asked"))
    same = keyed["doc"].eqNullSafe(asked["doc"]) & (keyed["text_id"] == asked["text_id"])
    return keyed.join(asked, same).select("text", "asked").mapInArrow(run, _PART)


def _cut(parts: DataFrame, length: int, block: int) -> DataFrame:
    """The pieces of all parts, without their texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch[name].to_pylist() for name in ("gram", "stretch", "low", "gram_at", "part")]
            yield _batch([(gram, stretch, low, *piece) for gram, stretch, low, gram_at, part in zip(*columns)
                          for piece in pieces(part, gram_at, length, block)], _PIECE)

    return parts.mapInArrow(run, _PIECE)


def _runs_by_sorting(cut: DataFrame, length: int) -> DataFrame:
    """Runs of matching starts within pieces, by suffix sorting the pieces of several cores together."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[int, int, int, int, bytes]] = []
        size = 0

        def out():
            found = repeated_starts([row[-1] for row in held], length)
            return _batch([(*held[i][1:3], held[i][3] + low, held[i][3] + high) for i, low, high in found], _RUNS)

        for batch in batches:
            for row in zip(*(batch[name].to_pylist() for name in ("core", "gram", "stretch", "low", "part"))):
                if size > SORT_BYTES and row[:2] != held[-1][:2]:
                    yield out()
                    held, size = [], 0
                held.append(row)
                size += len(row[-1])
        if held:
            yield out()

    tasks = int(cut.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # sorting takes long for few bytes: merge no tasks
    return cut.select("core", "gram", "stretch", "low", "part").repartition(tasks, "core", "gram").sortWithinPartitions(
        "core", "gram").mapInArrow(run, _RUNS)


def _matching_runs(keyed: DataFrame, wanted: DataFrame, length: int) -> DataFrame:
    """(gram, stretch, low, high): the starts within different stretches of one gram that match another's."""
    block, parts, runs = max(length // 6, 1), _fetched(keyed, wanted, length), []
    while True:
        parts = parts.checkpoint()
        cut = _cut(parts, length, block).checkpoint()
        cores = cut.groupBy("gram", "core").agg(
            F.count(F.lit(1)).alias("n"), (F.min("piece") == F.max("piece")).alias("equal")).where("n > 1")
        met = cut.join(cores, ["gram", "core"]).drop("piece").checkpoint()
        first = F.col("low") + F.col("at")
        runs.append(met.where("equal").select("gram", "stretch", first.alias("low"), (first + F.col("starts") - 1).alias("high")))

        def with_text(some: DataFrame) -> DataFrame:
            return some.join(parts, ["gram", "stretch", "low"]).select(
                "gram", "core", "stretch", first.alias("low"), (F.col("gram_at") - F.col("at")).alias("gram_at"),
                F.expr(f"substring(part, at + 1, starts + {length - 1})").alias("part"))

        runs.append(_runs_by_sorting(with_text(met.where(~F.col("equal") & (F.col("n") <= CORE_PIECES))), length))
        crowded = met.where(~F.col("equal") & (F.col("n") > CORE_PIECES))
        if block == 1 or crowded.isEmpty():  # pieces of one start are equal if their cores are
            return reduce(DataFrame.unionByName, runs)
        block, parts = max(block // 4, 1), with_text(crowded).drop("core")


def repeated_spans(docs: DataFrame, length: int = 400) -> DataFrame:
    """(doc, text_id, spans): merged byte ranges to remove, for each document that has any."""
    keyed = _keyed(docs)
    found = _all_stretches(keyed, length).checkpoint()
    place = F.struct("doc", "text_id", "start", "starts", "gram_at")
    kinds = found.groupBy("gram", "stretch").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("place"))
    grams = kinds.groupBy("gram").agg(F.count(F.lit(1)).alias("kinds"), F.sum("n").alias("all")).where("all > 1").drop("all")
    live = kinds.join(grams, "gram").checkpoint()
    runs = _matching_runs(keyed, live.where("kinds > 1").select("place.*", "gram", "stretch"), length)
    whole = live.where("n > 1").select("gram", "stretch", F.lit(0).alias("low"), (F.col("place.starts") - 1).alias("high"))
    spans = found.join(runs.unionByName(whole), ["gram", "stretch"]).select(
        "doc", "text_id", F.struct((F.col("start") + F.col("low")).alias("a"), (F.col("start") + F.col("high") + length).alias("b")).alias("s"))
    return spans.groupBy("doc", "text_id").agg(F.collect_set("s").alias("spans"))


def remove_repeats(docs: DataFrame, length: int = 400, with_text: bool = True) -> DataFrame:
    """Cut every repeated byte string out of the documents, one row per input row.

    Reads doc_id and text; other columns are ignored and a null text is empty. Returns doc_id, n_bytes,
    n_removed, n_spans (maximal removed runs), kept_sha256 and, if asked for, kept: the remaining bytes,
    which may begin or end within a character. Rows that repeat a document repeat its strings.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch["text"], batch["spans"].to_pylist()):
                data = _bytes_of(text)
                kept, at, removed, runs = [], 0, 0, 0
                for a, b in sorted((s["a"], s["b"]) for s in spans or ()):
                    if a > at or not runs:
                        kept.append(data[at:a])
                        runs += 1
                        at = a
                    if b > at:
                        removed += b - at
                        at = b
                rest = b"".join([*kept, data[at:]])
                rows.append((len(data), removed, runs, hashlib.sha256(rest).hexdigest(), rest if with_text else None))
            columns = list(zip(*rows)) if rows else [()] * 5
            types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc"], *[pa.array(c, t) for c, t in zip(columns, types)]],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    keyed, spans = _keyed(docs), repeated_spans(docs, length)
    same = keyed["doc"].eqNullSafe(spans["doc"]) & (keyed["text_id"] == spans["text_id"])
    out = keyed.join(spans, same, "left").select(keyed["doc"], "text", "spans").mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    return out if with_text else out.drop("kept")
