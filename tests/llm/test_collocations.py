"""Phrase mining against counting every phrase."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from cohortcraft.llm import collocations


def plain_collocations(rows, min_count, longest, per_lang):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        gone = {p[i : i + n] for p, a in found.items() for n in range(2, len(p)) for i in range(len(p) - n + 1)
                if 100 * a >= 80 * f[p[i : i + n]]}
        best = []
        for p, a in found.items():
            if p not in gone:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(best)[:per_lang], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


@pytest.mark.parametrize(("min_count", "longest", "per_lang"), [(30, 4, 2000), (5, 3, 50), (3, 4, 2000)])
def test_phrases_equal_plain_counting(documents, odd_docs, no_docs, min_count, longest, per_lang):
    for df in (documents.repartition(12), odd_docs):
        want = plain_collocations([tuple(r) for r in df.select("lang", "text").collect()], min_count, longest, per_lang)
        got = collocations.collocations(df, min_count, longest, per_lang).collect()
        assert sorted(map(tuple, got)) == want and want
    assert collocations.collocations(no_docs, min_count, longest).count() == 0


def test_a_full_bitmap_changes_nothing(documents, monkeypatch):
    """With few bits nearly every phrase passes the bitmaps; the exact count settles it."""
    want = sorted(map(tuple, collocations.collocations(documents, 10, 3, 100).collect()))
    monkeypatch.setattr(collocations, "FILTER_BITS", 12)
    monkeypatch.setattr(collocations, "SLICE_BITS", 8)
    assert sorted(map(tuple, collocations.collocations(documents, 10, 3, 100).collect())) == want


@pytest.mark.parametrize("codes", [[], [7], [5, 3, 5, 5, 9, 3], [2**40, 1, 2**40]])
def test_equal_codes_are_grouped(codes):
    some, times, groups = collocations.equal_groups(np.array(codes, dtype=np.int64))
    assert dict(zip([codes[i] for i in some], times.tolist())) == Counter(codes)
    assert [codes[some[g]] for g in groups] == codes
