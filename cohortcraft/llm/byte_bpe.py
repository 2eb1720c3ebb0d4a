"""Byte-level BPE encoding and decoding by corpus-level merge replay.

Texts are cut by the split pattern, and every distinct piece of a task's texts is encoded once.
All new pieces lie side by side in one symbol array with an index from each merge rank to the
positions where that merge applies. The merges are then replayed in rank order over the whole
array; a merge touches only its own positions and files the new pairs that its neighbours form.
Pieces are remembered within a task up to a bound, so memory does not grow with the input.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The split pattern the rank files go with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of texts cut at once, pieces remembered in a task, characters replayed at once, and the longest piece remembered.
GROUP_CHARS = 3 << 20
MEMORY_PIECES = 300_000
REPLAY_CHARS = 1 << 22
MEMORY_PIECE_CHARS = 64


class ByteBpe:
    """Encoder and decoder for one rank file, with the pieces it has seen."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks = ranks
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(pattern).findall
        self.known: dict[str, tuple[int, ...]] = {}
        self.one_byte = np.array([ranks[bytes([b])] for b in range(256)])
        # Every pair that merges is a token cut in two.
        merges = sorted(
            (ranks[token[:i]] << 32 | ranks[token[i:]], rank) for token, rank in ranks.items()
            for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks
        )
        self.pairs, self.merged = np.array(merges, dtype=np.int64).reshape(-1, 2).T.copy()
        #: Tokens that are part of a token of lower rank: merging into them can bring up an earlier merge.
        self.reopens = {int(part) for pair, rank in merges for part in (pair >> 32, pair & 0xFFFFFFFF) if rank < part}

    @classmethod
    def from_file(cls, path: str, pattern: str = PATTERN) -> ByteBpe:
        with open(path, "rb") as file:
            rows = (line.split() for line in file if line.strip())
            return cls({base64.b64decode(token): int(rank) for token, rank in rows}, pattern)

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair of symbols merges into; -1 if there is none."""
        pair = np.where((left >= 0) & (right >= 0), left.astype(np.int64) << 32 | right, -1)
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.merged[at], -1)

    def replay(self, pieces: Sequence[bytes]) -> list[tuple[int, ...]]:
        """Token ids of each piece, by replaying all merges over all pieces at once.

        Of a piece's pairs the one of lowest rank merges first, the leftmost of equal ones.
        """
        lengths = np.array([len(piece) for piece in pieces])
        piece_of = np.repeat(np.arange(len(pieces), dtype=np.int32), lengths + 1)
        ids = np.full(len(piece_of), -1, dtype=np.int32)  # a symbol -1 ends each piece; nothing merges with it
        ends = np.cumsum(lengths + 1) - 1
        inner = np.ones(len(ids), dtype=bool)
        inner[ends] = False
        ids[inner] = self.one_byte[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        before, after = np.arange(-1, len(ids) - 1, dtype=np.int32), np.arange(1, len(ids) + 1, dtype=np.int32)
        places: dict[int, list[np.ndarray]] = {}  # merge rank -> positions of its left symbols
        due: list[int] = []

        def file(spots: np.ndarray, ranks: np.ndarray) -> None:
            order = np.argsort(ranks, kind="stable")
            order = order[np.searchsorted(ranks[order], 0):]
            if not len(order):
                return
            spots, ranks = spots[order], ranks[order]
            cuts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
            for a, b, rank in zip(cuts, cuts[1:], ranks[cuts[:-1]].tolist()):
                if rank not in places:
                    places[rank] = []
                    heappush(due, rank)
                places[rank].append(spots[a:b])

        file(np.arange(len(ids) - 1, dtype=np.int32), self._ranks_of(ids[:-1], ids[1:]))
        while due:
            rank = heappop(due)
            spots = np.unique(np.concatenate(places.pop(rank)))
            spots = spots[ids[spots] >= 0]  # others were taken by a neighbour's merge
            right = after[spots]
            fits = self._ranks_of(ids[spots], ids[right]) == rank
            spots, right = spots[fits], right[fits]
            chained = right[:-1] == spots[1:]
            if chained.any():  # of overlapping pairs every second one merges, from the left
                n = np.arange(len(spots))
                head = np.maximum.accumulate(np.where(np.concatenate(([True], ~chained)), n, 0))
                free = (n - head) % 2 == 0
                spots, right = spots[free], right[free]
            if rank in self.reopens and len(spots) > 1:
                owner = piece_of[spots]
                first = np.concatenate(([True], owner[1:] != owner[:-1]))
                if not first.all():
                    places[rank] = [spots[~first]]
                    heappush(due, rank)
                    spots, right = spots[first], right[first]
            following = after[right]
            ids[spots], ids[right] = rank, -2
            after[spots], before[following] = following, spots
            near = np.concatenate((before[spots], spots))
            file(near, self._ranks_of(ids[near], ids[np.concatenate((spots, following))]))
        tokens = ids[ids >= 0].tolist()
        stops = np.cumsum(np.bincount(piece_of[ids >= 0], minlength=len(pieces))).tolist()
        return [tuple(tokens[a:b]) for a, b in zip([0, *stops], stops)]

    def _learn(self, pieces: Iterable[str]) -> None:
        new, raw, size = [], [], 0
        for piece in pieces:
            data = piece.encode("utf-8", "surrogatepass")
            whole = self.ranks.get(data)
            if whole is not None:
                self.known[piece] = (whole,)
                continue
            new.append(piece)
            raw.append(data)
            size += len(data)
            if size >= REPLAY_CHARS:
                self.known.update(zip(new, self.replay(raw)))
                new, raw, size = [], [], 0
        if new:
            self.known.update(zip(new, self.replay(raw)))

    def encode(self, texts: Sequence[str]) -> Iterator[list[int]]:
        """Token ids of each text. Texts share one replay; pass as many as memory allows."""
        cut = [self.split(text) for text in texts]
        new = {piece for pieces in cut for piece in pieces} - self.known.keys()
        if new:
            self._learn(new)
        known = self.known
        try:
            for pieces in cut:
                yield [token for piece in pieces for token in known[piece]]
        finally:  # also for a caller that stops after the last text, without asking for more
            if len(known) > MEMORY_PIECES:
                known.clear()
            else:
                for piece in new:
                    if len(piece) > MEMORY_PIECE_CHARS:
                        del known[piece]

    def decode(self, ids: Iterable[int]) -> bytes:
        """The bytes the ids stand for."""
        return b"".join(map(self.bytes_of.__getitem__, ids))


@lru_cache(maxsize=2)
def _bpe(path: str, pattern: str) -> ByteBpe:
    return ByteBpe.from_file(path, pattern)


def _groups(column: pa.Array, most_chars: int) -> Iterator[list[str]]:
    """The column's texts in order, in lists of about ``most_chars`` characters."""
    held: list[str] = []
    chars = 0
    for value in column:
        held.append(value.as_py() or "")
        chars += len(held[-1])
        if chars >= most_chars:
            yield held
            held, chars = [], 0
    if held:
        yield held


def encode(docs: DataFrame, ranks_path: str, pattern: str = PATTERN) -> DataFrame:
    """(doc_id, ids array<int>) for (doc_id, text); a null text is empty. One row per input row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _bpe(ranks_path, pattern)
        for batch in batches:
            at = 0
            for texts in _groups(batch["text"], GROUP_CHARS):
                ids = pa.array(bpe.encode(texts), pa.list_(pa.int32()), size=len(texts))
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(at, len(texts)), ids], ["doc_id", "ids"])
                at += len(texts)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")
                       ).mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, ranks_path: str, pattern: str = PATTERN) -> DataFrame:
    """(doc_id, ids, data binary) for (doc_id, ids): the bytes behind the ids; null ids are empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _bpe(ranks_path, pattern)
        for batch in batches:
            data = pa.array([bpe.decode(ids.as_py() or ()) for ids in batch["ids"]], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], data], ["doc_id", "ids", "data"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, data binary")


def round_trip(docs: DataFrame, ranks_path: str, pattern: str = PATTERN) -> DataFrame:
    """Encode every text, decode the ids again, and return digests of both.

    doc_id, n_tokens, ids_sha256 (of the decimal ids joined by commas) and decoded_sha256 (of the
    decoded bytes), one row per input row. The ids never leave the task that made them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _bpe(ranks_path, pattern)
        digits = {token: str(token) for token in bpe.bytes_of}
        for batch in batches:
            rows = []
            for texts in _groups(batch["text"], GROUP_CHARS):
                for ids in bpe.encode(texts):
                    joined = ",".join(map(digits.__getitem__, ids))
                    rows.append((len(ids), hashlib.sha256(joined.encode()).hexdigest(),
                                 hashlib.sha256(bpe.decode(ids)).hexdigest()))
            n, coded, decoded = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(n, pa.int64()), pa.array(coded, pa.string()), pa.array(decoded, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")
                       ).mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
