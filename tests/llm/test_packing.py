"""Packing against a plain best-fit search and the tokenizer library."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import tokenizers

from cohortcraft.llm import packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def plain_best_fit(lengths, capacity):
    """Tokens in each sequence, looking at every open sequence for each piece."""
    rooms = []
    for length in sorted(lengths, reverse=True):
        fits = [(room, i) for i, room in enumerate(rooms) if room >= length]
        if not fits:
            rooms.append(capacity)
            fits = [(capacity, len(rooms) - 1)]
        _, i = min(fits)
        rooms[i] -= length
    return Counter(capacity - room for room in rooms)


def test_best_fit_equals_a_plain_search():
    rng = np.random.default_rng(7)
    for capacity, n in [(1, 5), (7, 40), (64, 300), (100, 300), (4096, 200)]:
        lengths = rng.integers(1, capacity + 1, n)
        held = defaultdict(list)
        sequence, offset = packing.best_fit(lengths, capacity)
        for i in np.lexsort((offset, sequence)):
            assert offset[i] == sum(held[sequence[i]])
            held[sequence[i]].append(int(lengths[i]))
        assert Counter(map(sum, held.values())) == plain_best_fit(lengths.tolist(), capacity)
    assert len(packing.best_fit(np.empty(0, dtype=np.int64), 8)[0]) == 0


def check(df, capacity):
    """Every document's ids lie whole in its pieces, and pieces fill sequences without gaps."""
    library = tokenizers.Tokenizer.from_file(TOKENIZER)
    rows = packing.pack_documents(df, TOKENIZER, 1, capacity).collect()
    want = Counter()
    for doc_id, text in df.select("doc_id", "text").collect():
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), capacity)):
            part = ids[start : start + capacity]
            want[doc_id, piece, start, len(part), zlib.crc32(np.array(part, dtype="<u4").tobytes()), tuple(part)] += 1
    assert Counter((*r[:5], tuple(r.ids)) for r in rows) == want
    ends = defaultdict(int)
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values(), default=0) <= capacity
    return len(ends), sum(ends.values())


def test_documents_are_packed_whole(documents, odd_docs, no_docs):
    sequences, tokens = check(documents, 4096)
    assert sequences <= -(-tokens // 4096) * 1.02
    check(odd_docs, 50)
    assert check(no_docs, 50) == (0, 0)


def test_long_texts_are_encoded_in_parts(monkeypatch):
    monkeypatch.setattr(packing, "BATCH_CHARS", 10)
    texts = ["short", None, "a rather long text of many words " * 3, "", "x" * 50, "end"]
    parts = [part for held in packing._parts(pa.array(texts)) for part in held]
    assert max(len(text) for row, text in parts if row == 2) < 20
    assert ["".join(text for at, text in parts if at == row) for row in range(6)] == [text or "" for text in texts]


def test_groups_are_packed_on_their_own(documents, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_TOKENS", 1 << 18)
    sequences, tokens = check(documents, 4096)
    assert sequences <= -(-tokens // 4096) * 1.05


def test_words_are_encoded_as_within_their_text(monkeypatch):
    """Words made up for the test: letters that only compose when small, special strings, marks, odd breaks."""
    monkeypatch.setattr(packing, "MEMORY_WORDS", 5)
    texts = ["H\u0331ut T\u0308ur, J\u030cak.", "Word, word WORD,. 'S it's,", "<|endoftext|> <|EndOfText|>. \u0130st \u03a3\u0391\u03a3", "", "  a\tB\n\nc\0 ",
             "e\u0301t\u00e9! 12, x2y?", "Word, word again"]
    library = tokenizers.Tokenizer.from_file(TOKENIZER)
    encoder = packing.WordEncoder(TOKENIZER)
    for some in (texts, texts[::-1], texts[:2]):
        assert [ids.tolist() for ids in encoder.encode(some)] == [library.encode(t, add_special_tokens=False).ids for t in some]


def test_a_word_is_encoded_once_whatever_its_case_and_marks(monkeypatch):
    encoder = packing.WordEncoder(TOKENIZER)
    seen, encoded = [], encoder._encoded
    monkeypatch.setattr(encoder, "_encoded", lambda words: seen.extend(words) or encoded(words))
    for text in ("word Word WORD, wORD.", "WoRD, word"):
        list(encoder.encode([text]))
    assert sorted(seen) == ["", ",", ".", "word"]
