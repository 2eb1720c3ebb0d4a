"""Best-fit packing of tokenized documents into sequences of a fixed capacity.

Every document becomes its token ids and an end mark; only documents longer than a sequence are cut, into
pieces of full capacity and a rest. Pieces are packed by best-fit decreasing: the longest first, each into
the open sequence with the least room that still holds it. Open sequences are filed by their remaining
capacity under the leaves of a segment tree, which finds the tightest one in logarithmic time.

Pieces are dealt at random into groups of a bounded number of tokens, each packed in one task. A group fills
thousands of sequences, so that packing groups on their own costs about one sequence per group.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Tokens packed together in one task.
GROUP_TOKENS = 1 << 24
#: Characters encoded at once, words remembered in a task, and the longest word kept for long.
BATCH_CHARS = 1 << 22
MEMORY_WORDS = 1_000_000
MEMORY_WORD_CHARS = 64
WORDS_AT_ONCE = 1 << 14
_PLAIN_WORD = r"^(?P<core>[\p{L}\p{N}]+)(?P<marks>[.,;:!?*$%&#@|]*)$"


class OpenSequences:
    """Open sequences by remaining capacity, under a segment tree that knows which capacities occur."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.filled = bytearray(2 * self.leaves)
        self.by_room: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, sequence: int, room: int) -> None:
        self.by_room[room].append(sequence)
        node = self.leaves + room
        while node and not self.filled[node]:
            self.filled[node] = 1
            node >>= 1

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """(sequence, room) with the least room of at least ``length``, taken out; None if there is none."""
        filled, node = self.filled, self.leaves + length
        while not filled[node]:
            while node & 1:  # nothing to the right below this parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if filled[2 * node] else 2 * node + 1
        room = node - self.leaves
        found = self.by_room[room].pop()
        if not self.by_room[room]:
            filled[node] = 0
            while node > 1 and not filled[node ^ 1]:
                node >>= 1
                filled[node] = 0
        return found, room


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of each piece by best-fit decreasing; sequences are numbered from 0."""
    if len(lengths) and lengths.max() > capacity:
        raise ValueError(f"a piece of {lengths.max()} tokens is longer than a sequence of {capacity}")
    places = np.empty((len(lengths), 2), dtype=np.int64)
    sequences, opened = OpenSequences(capacity), 0
    order = np.argsort(-lengths, kind="stable")
    for piece, length in zip(order.tolist(), lengths[order].tolist()):
        found = sequences.take_tightest(length)
        if found is None:
            found, opened = (opened, capacity), opened + 1
        sequence, room = found
        places[piece] = sequence, capacity - room
        sequences.add(sequence, room - length)
    return places[:, 0], places[:, 1]


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with sequence_id and offset: which sequence each is in, and where it begins there.

    Column ``length`` gives the tokens of a piece, ``capacity`` at most; other columns are kept. Pieces of a
    sequence lie side by side without gaps. ``pieces`` is read twice and should be stored.
    """
    tokens = pieces.agg(F.sum("length")).first()[0] or 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        sequence, offset = best_fit(np.concatenate([batch["length"].to_numpy() for batch in held]), capacity)
        sequence += TaskContext.get().partitionId() << 32
        at = 0
        for batch in held:
            end = at + len(batch)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sequence[at:end]), pa.array(offset[at:end])],
                                             [*batch.schema.names, "sequence_id", "offset"])
            at = end

    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])
    return pieces.repartition(-(-tokens // GROUP_TOKENS) or 1).mapInArrow(run, schema)


def _joined(ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The stretches of ``ids`` that begin at ``starts``, one after another."""
    shift = starts - (np.cumsum(lengths) - lengths)
    return ids[np.repeat(shift, lengths) + np.arange(lengths.sum())]


class WordEncoder:
    """Token ids by a tokenizer that never joins text across white space.

    Each distinct word is encoded once and remembered up to a bound. The tokenizer must also lower-case, and part
    letters from the marks after them, so that ``Word,`` has the tokens of ``word`` and ``,``.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        import tokenizers

        self.tokenizer = tokenizers.Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        #: Known words, where the ids of each begin and how many it has, and all ids.
        self.known = pa.array([], pa.string())
        self.starts = self.lengths = np.empty(0, dtype=np.int64)
        self.ids = np.empty(0, dtype="<u4")

    def _encoded(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in order, and how many each word has."""
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.fromiter(chain.from_iterable(found), dtype="<u4"), np.fromiter(map(len, found), dtype=np.int64)

    def _places(self, words: pa.Array) -> np.ndarray:
        """Where each of the distinct ``words`` stands among the known ones; new ones are encoded and added."""
        places = pc.index_in(words, value_set=self.known)
        new = words.filter(places.is_null())
        places = places.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
        places[places < 0] = len(self.known) + np.arange(len(new))
        found = [self._encoded(new[at : at + WORDS_AT_ONCE].to_pylist()) for at in range(0, len(new), WORDS_AT_ONCE)]
        self.known = pa.concat_arrays([self.known, new])
        self.ids = np.concatenate([self.ids, *[ids for ids, _ in found]])
        self.lengths = np.concatenate([self.lengths, *[lengths for _, lengths in found]])
        self.starts = np.cumsum(self.lengths) - self.lengths
        return places

    def _keep(self, places: np.ndarray) -> None:
        """Forget all words but those at ``places`` that are not very long."""
        places = places[pc.utf8_length(self.known.take(pa.array(places))).to_numpy() <= MEMORY_WORD_CHARS]
        self.known = self.known.take(pa.array(places))
        self.ids, self.lengths = _joined(self.ids, self.starts[places], self.lengths[places]), self.lengths[places]
        self.starts = np.cumsum(self.lengths) - self.lengths

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        cut = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.string()), "\n", " "), " ")
        words = cut.flatten().dictionary_encode()
        plain = pc.extract_regex(words.dictionary, _PLAIN_WORD)  # null for words of any other form
        core = pc.coalesce(pc.ascii_lower(pc.struct_field(plain, "core")), words.dictionary)
        marks = pc.fill_null(pc.struct_field(plain, "marks"), "")
        parts = pa.concat_arrays([core, marks]).dictionary_encode()
        places = self._places(parts.dictionary)
        both = places[parts.indices.to_numpy().reshape(2, -1).T]  # core and marks of each distinct word
        ids = _joined(self.ids, self.starts[both.ravel()], self.lengths[both.ravel()])
        lengths = self.lengths[both].sum(axis=1)
        at = words.indices.to_numpy()
        ids = _joined(ids, (np.cumsum(lengths) - lengths)[at], lengths[at])
        ends = np.concatenate([[0], np.cumsum(lengths[at])])[cut.offsets.to_numpy()]
        if len(self.known) > MEMORY_WORDS:  # what these texts have is likely to come again
            self._keep(places)
        for start, end in zip(ends, ends[1:]):
            yield ids[start:end]


@lru_cache(maxsize=2)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def _parts(texts: pa.Array) -> Iterator[list[tuple[int, str]]]:
    """(row, text) in lists of about BATCH_CHARS characters; longer texts are cut at spaces."""
    held, chars = [], 0
    for row, value in enumerate(texts):
        text, at = value.as_py() or "", 0
        while True:
            end = text.find(" ", at + BATCH_CHARS)
            held.append((row, text[at:end] if end >= 0 else text[at:]))
            chars += len(held[-1][1])
            if chars >= BATCH_CHARS:
                yield held
                held, chars = [], 0
            if end < 0:
                break
            at = end
    yield held


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int, with_ids: bool = True) -> DataFrame:
    """Documents as token ids, cut to pieces of at most ``capacity`` tokens.

    Reads doc_id and text; other columns are ignored and a null text is empty. ``end_id`` follows each
    document. Returns doc_id, piece (from 0), start (tokens of the document before it), length, ids_crc32 (of
    the ids as little-endian unsigned 32-bit numbers) and, if asked for, ids. The tokenizer must treat white
    space as a break, as tokenizers with word ends do. Rows that repeat a document give its pieces again.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_path)
        end = np.array([end_id], dtype="<u4")

        def pieces(doc, ids):
            whole = np.concatenate([*ids, end])
            for number, start in enumerate(range(0, len(whole), capacity)):
                part = whole[start : start + capacity]
                yield doc, number, start, len(part), zlib.crc32(part.tobytes()), part if with_ids else None

        for batch in batches:
            docs_of, row, ids = batch["doc_id"], 0, []
            for part in _parts(batch["text"]):
                rows = []
                for at, found in zip([at for at, _ in part], encoder.encode([text for _, text in part])):
                    if at != row:
                        rows += pieces(docs_of[row].as_py(), ids)
                        row, ids = at, []
                    ids.append(found)
                yield _batch(rows)
            if len(batch):
                yield _batch(list(pieces(docs_of[row].as_py(), ids)))

    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]

    def _batch(rows):
        columns = list(zip(*rows)) if rows else [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    out = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long, ids array<int>")
    return out if with_ids else out.drop("ids")


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int, with_ids: bool = True) -> DataFrame:
    """The pieces of all documents (see ``token_pieces``) with their sequence_id and offset (see ``pack``)."""
    return pack(token_pieces(docs, tokenizer_path, end_id, capacity, with_ids).checkpoint(), capacity)
