"""Repeated strings and lines against brute force."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import pytest

from cohortcraft.llm import line_dedup, repeated_spans


def test_suffix_array_orders_all_suffixes():
    rng = np.random.default_rng(1)
    for text in [b"a", b"banana", b"aaaaabaaaab", b"mississippi\xff", *[bytes(rng.integers(97, 97 + k, 300).tolist()) for k in (1, 2, 3, 20)]]:
        assert repeated_spans.suffix_array(text, len(text)).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def plain_removal(texts: list[bytes], length: int):
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    for t in texts:
        gone = np.zeros(len(t) + 2, dtype=np.int8)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i + 1 : i + 1 + length] = 1
        rest = bytes(b for b, g in zip(t, gone[1:]) if not g)
        yield len(t), int(gone.sum()), int((np.diff(gone) == 1).sum()), hashlib.sha256(rest).hexdigest()


@pytest.mark.parametrize(("length", "core_pieces"), [(400, 512), (60, 512), (60, 1)])
def test_repeats_equal_brute_force(spark, documents, odd_docs, no_docs, monkeypatch, length, core_pieces):
    monkeypatch.setattr(repeated_spans, "CORE_PIECES", core_pieces)
    for df in (documents, odd_docs):
        rows = df.select("doc_id", "text").collect()
        want = [(r.doc_id, *x) for r, x in zip(rows, plain_removal([(r.text or "").encode() for r in rows], length))]
        got = repeated_spans.remove_repeats(df, length, with_text=False).collect()
        assert Counter(map(tuple, got)) == Counter(want)
    assert repeated_spans.remove_repeats(no_docs, length).count() == 0


def test_a_passage_quoted_by_very_many_documents(spark):
    """Made-up quotes of one passage, whole or cut short, each between other words."""
    rng = np.random.default_rng(7)
    letters = lambda n, kinds=26: bytes(rng.integers(97, 97 + kinds, n).tolist()).decode()
    passage = letters(700)
    texts = [letters(30, 2) + passage[rng.integers(0, 3) * 40 :][: 700 - rng.integers(0, 250)] + letters(30, 2) for _ in range(1500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: tuple(r)[1:] for r in repeated_spans.remove_repeats(docs, with_text=False).collect()}
    assert got == dict(enumerate(plain_removal([t.encode() for t in texts], 400)))


def plain_lines(rows, threshold):
    """Positions of lines with an earlier line of at least the given Jaccard similarity."""
    seen, gone = [], {}
    for doc, text in sorted(rows):
        for pos, line in enumerate(text.split("\n")):
            found = frozenset(re.findall(r"[^\x20\x09-\x0D]+", line))
            if not found:
                continue
            if any(len(found & s) >= threshold * len(found | s) - 1e-9 for s in seen if len(s) >= 0.7 * len(found)):
                gone.setdefault(doc, []).append(pos)
            seen.append(found)
    return gone


def test_repeated_lines_equal_all_pairs(spark, documents, odd_docs, no_docs):
    small = documents.where("doc_id < 400")
    #: Near copies made up for the test: one word of ten differs from line to line.
    near = [(i, " ".join(f"w{j}" if j != i % 10 else f"x{i}" for j in range(10)) + f"\nonly {i}") for i in range(60)]
    for df in (small, spark.createDataFrame(near, "doc_id long, text string")):
        got = {r.doc: r.removed for r in line_dedup.repeated_lines(df).collect()}
        assert got == plain_lines([(r.doc_id, r.text) for r in df.select("doc_id", "text").collect()], 0.8)
    assert line_dedup.repeated_lines(no_docs).count() == 0


def test_dropping_lines_keeps_rows_and_columns(odd_docs, no_docs):
    left = line_dedup.drop_repeated_lines(odd_docs)
    assert left.columns == odd_docs.columns and left.count() == odd_docs.count()
    texts = {r.doc_id: r.text for r in left.collect()}
    assert texts[12] == "line one here\nother line" and texts[3] == "word" and texts[4] == "" and texts[0] is None
    assert line_dedup.drop_repeated_lines(no_docs).count() == 0


def test_near_equal_lines_of_documents_without_an_id_are_found(spark):
    """Six lines of one word alone lead most words of each pair, so that the pair has to be found without them."""
    pairs = [[" ".join([f"p{i}w{k}" for k in range(9)] + [f"p{i}{end}"]) for end in "ab"] for i in range(20)]
    alone = [" ".join([f"p{i}w{k}"] * n) for i in range(20) for k in range(9) for n in range(1, 7)]
    docs = spark.createDataFrame([(None, t) for t in sum(pairs, alone)], "doc_id long, text string")
    left = {r.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert [len(left & set(pair)) for pair in pairs] == [1] * 20
