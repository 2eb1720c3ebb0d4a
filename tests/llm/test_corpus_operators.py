"""Corpus operators against plain versions of their rules, on sample tables and odd rows."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from cohortcraft.llm import byte_bpe, mixing, quality_rules, queries, resampling, simhash, token_counts, vector_search

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def texts_of(*frames):
    return [(r.doc_id, r.text) for df in frames for r in df.select("doc_id", "text").collect()]


# Vector search

def brute_top_k(vectors: dict[int, list[int]], queries, k):
    out = {}
    for q in queries:
        scores = [(-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q]
        out[q] = [(i, -s) for s, i in sorted(scores)[:k]]
    return out


def test_a_repeated_query_is_asked_once(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SLAB_VECTORS", 3)
    rows = [(i, [i, 10 - i]) for i in range(10)] + [(0, [0, 10]), (0, [0, 9]), (4, [4, 6])]
    vectors = spark.createDataFrame(rows, "vec_id long, v array<long>")
    got = vector_search.top_k(vectors, vectors.where("vec_id in (0, 4)"), 4).collect()
    want = []
    for own, query in ((0, [0, 9]), (4, [4, 6])):
        scores = sorted((-sum(a * b for a, b in zip(query, v)), i) for i, v in rows if i != own)
        want += [(own, rank, i, -score) for rank, (score, i) in enumerate(scores[:4], 1)]
    assert sorted(map(tuple, got)) == want


@pytest.mark.parametrize("slab", [7, 2048])
def test_top_k_equals_brute_force_with_ties(spark, monkeypatch, slab):
    monkeypatch.setattr(vector_search, "SLAB_VECTORS", slab)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", max(3, slab // 3))
    rng = np.random.default_rng(3)
    vectors = {i: rng.integers(-3, 4, 40).tolist() for i in range(60)} | {i: [1] * 40 for i in range(60, 90)}
    df = spark.createDataFrame([(i, v) for i, v in vectors.items()], "vec_id long, v array<long>")
    got = defaultdict(list)
    for r in vector_search.top_k(df, df.where("vec_id % 5 = 0"), 6).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    assert got == brute_top_k(vectors, range(0, 90, 5), 6)


def test_vectors_that_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [0.5, -0.01]), (1, None), (2, [nan, 1.0]), (3, [inf, 1.0]), (4, [None, 1.0]), (None, [1.0, 1.0]), (5, [])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    whole = vector_search.whole_vectors(df, "vec_id", "embedding", 64)
    assert {r.vec_id: r.v for r in whole.collect()} == {0: [32, -1], 5: []}
    assert vector_search.top_k(whole, whole, 3).count() == 2
    none = whole.where("false")
    assert vector_search.top_k(none, none, 3).count() == 0


# Quality rules

def plain_statistics(text: str | None):
    text = text or ""
    found = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(found[i : i + 3]) for i in range(len(found) - 2)]
    seen = Counter(windows)
    inside = {j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 3)}
    return (len(found), sum(map(len, found)), sum(text.count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(inside))


def test_text_statistics_equal_a_plain_count(documents, odd_docs):
    for df in (documents, odd_docs):
        got = quality_rules.judge(df, []).select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed").collect()
        want = []
        for doc_id, text in texts_of(df):
            s = plain_statistics(text)
            want.append((doc_id, *s, s[0] < 50 or 100 * s[4] > 50 * s[0]))
        key = lambda r: (r[0] is None, r[0] or 0)
        assert sorted(map(tuple, got), key=key) == sorted(want, key=key)


def test_rules_reject_held_out_junk_and_keep_good_documents(spark, data_root, documents):
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    fit, held = labels.where("doc_id % 2 = 0"), labels.where("doc_id % 2 = 1")
    rules = quality_rules.labelled_rules(documents, fit)
    rows = quality_rules.judge(documents, rules).where("not base_failed").join(held, "doc_id").collect()
    good = [r.kept for r in rows if r.quality == 1]
    bad = [r.kept for r in rows if r.quality == 0]
    assert rules and np.mean(good) > 0.97 and np.mean(bad) < 0.35


def test_keep_good_returns_the_rows_that_judge_keeps(documents, odd_docs):
    rules = [quality_rules.Rule((("symbol_share", ">", 0.1), ("n_words", "<=", 1e6)))]
    for df in (documents, odd_docs, documents.where("false")):
        kept = quality_rules.keep_good(df, rules)
        assert kept.columns == df.columns
        judged = quality_rules.judge(df, rules).where("kept")
        assert sorted(r.doc_id for r in kept.collect()) == sorted(r.doc_id for r in judged.collect())


# SimHash near-duplicates

def plain_fingerprint(text: str | None) -> int:
    found = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    if not found:
        return 0
    shingles = [" ".join(found[i : i + 4]) for i in range(max(1, len(found) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_groups(fps: dict[int, int], max_bits: int) -> dict[int, int]:
    parent = {i: i for i in fps}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    ids = sorted(fps)
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            if (fps[a] ^ fps[b]).bit_count() <= max_bits:
                x, y = sorted((find(a), find(b)))
                parent[y] = x
    return {i: find(i) for i in ids}


def test_near_duplicate_groups_equal_all_pairs(documents, odd_docs):
    for df in (documents, odd_docs.where("doc_id is not null")):
        fps = {i: plain_fingerprint(t) for i, t in texts_of(df)}
        groups = plain_groups(fps, 4)
        got = simhash.near_duplicates(df, 4, 4).distinct().collect()
        assert {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in got} == {
            i: (fps[i], groups[i]) for i in fps}


def test_links_of_dense_groups_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET_ROWS", 8)
    rng = np.random.default_rng(5)
    fps = {int(x) for x in rng.integers(0, 2**63, 6)}
    for _ in range(3):
        fps |= {f ^ (1 << int(a)) ^ (1 << int(b)) for f in fps for a, b in rng.integers(0, 64, (4, 2))}
    signed = [f - (1 << 64) if f >> 63 else f for f in fps]
    df = spark.createDataFrame([(i, f) for i, f in enumerate(signed)], "doc_id long, fp long")
    links = simhash.near_links(df.select("fp"), 4).collect()
    index = {f: i for i, f in enumerate(signed)}
    assert all((a % 2**64 ^ b % 2**64).bit_count() <= 4 for a, b in links)
    parent = list(range(len(signed)))

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a, b in links:
        x, y = sorted((find(index[a]), find(index[b])))
        parent[y] = x
    assert [find(i) for i in range(len(signed))] == list(plain_groups(dict(enumerate(f % 2**64 for f in signed)), 4).values())


def test_one_document_of_each_group_stays(documents, odd_docs, no_docs):
    kept = simhash.keep_one(documents, 4, 4)
    groups = simhash.near_duplicates(documents, 4, 4).collect()
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r.component_id for r in groups})
    assert simhash.keep_one(odd_docs, 4, 4).where("doc_id is null").count() == 1
    assert simhash.keep_one(no_docs, 4, 4).count() == 0


def test_different_texts_under_one_id_are_all_kept(spark):
    texts = ["a first text about rivers and the towns beside them", "another one that lists tools for the garden"]
    rows = [(1, texts[0]), (1, texts[1]), (1, texts[1]), (2, texts[0])]
    kept = simhash.keep_one(spark.createDataFrame(rows, "doc_id long, text string"), 4, 4)
    assert sorted(map(tuple, kept.collect())) == [(1, texts[0]), (1, texts[1])]


# Mixing

def test_shares_stop_at_their_caps_and_reshare_the_excess():
    assert mixing.capped_shares([10, 100, 100], [3, 1, 2], 315, 2) == pytest.approx([20, 295 / 3, 590 / 3])
    assert mixing.capped_shares([0, 0], [1, 1], 0, 2) == [0, 0]


def test_mix_meets_targets_and_repeats_no_document_too_often(documents, odd_docs, no_docs):
    for df in (documents, odd_docs):
        rows = mixing.queue(df, (3, 1, 2), 1.5, 2.0).collect()
        sizes = {i: len(WORD.findall(t or "")) for i, t in texts_of(df)}
        by_source = defaultdict(list)
        for r in rows:
            assert r.size == sizes[r.doc_id] and 0 <= r.copies <= 2
            by_source[r.source_size, r.target].append(r)
        assert len(by_source) > 2
        assert sum(t for _, t in by_source) == pytest.approx(1.5 * sum(r.size for r in rows))
        for (_, target), own in by_source.items():
            assert abs(sum(r.copies * r.size for r in own) - target) <= max(r.size for r in own) / 2 + 1e-6
        assert Counter(rows) == Counter(mixing.queue(df.repartition(5), (3, 1, 2), 1.5, 2.0).collect())
    assert mixing.queue(no_docs, (3, 1, 2), 1.5, 2.0).count() == 0
    assert mixing.curriculum(no_docs, (3, 1, 2), 1.5, 2.0).count() == 0


def test_source_mix_gives_every_copy_its_place_in_training(spark, data_root, documents):
    rows = queries.source_mix(spark, f"{data_root}/sf0.01").collect()
    assert len(rows) == documents.count()
    assert all(len(r.positions) * r["size"] == r.taken and r.positions == sorted(r.positions) for r in rows)
    first = [r.positions[0] if r.positions else 2.0 for r in rows]
    assert first == sorted(first) and 0 <= first[0] < 0.05
    placed = sorted(p for r in rows for p in r.positions)
    assert 0.95 < placed[-1] <= 1
    mixed = mixing.curriculum(documents, queries.SOURCE_WEIGHTS, queries.MIX_SHARE, queries.MOST_REPEATS)
    assert mixed.count() == len(placed)


def test_curriculum_repeats_rows_and_follows_the_weights_over_time(spark):
    rows = [(i, f"{i} " + "w " * 9, "late" if i % 2 else "early", i) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _at long")
    mixed = mixing.curriculum(docs, (1,), 1.0, 2.0)
    assert mixed.columns == docs.columns
    order = [r.source for r in mixed.collect()]
    assert len(order) == 4000
    first = order[:1000].count("early")  # sources in order: early ramps up, late ramps down
    assert first < 350 and order[-1000:].count("early") > 650


def test_curriculum_places_documents_without_an_id(spark):
    rows = [(i if i % 2 else None, f"text {i}", None if i < 30 else "a") for i in range(60)]
    mixed = mixing.curriculum(spark.createDataFrame(rows, "doc_id long, text string, source string"), (1,), 1.0, 2.0)
    assert Counter(map(tuple, mixed.collect())) == Counter(rows)


# Tokens

def test_token_counts_equal_the_library_and_fill_the_cache_once(spark, documents, odd_docs, no_docs, scratch, monkeypatch):
    import tokenizers

    path = tokenizer("byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    for df in (documents, odd_docs):
        got = token_counts.count_tokens(df, path, scratch).collect()
        want = [(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids))
                for i, t in texts_of(df)]
        key = lambda r: (r[0] is None, r[0] or 0)
        assert sorted(map(tuple, got), key=key) == sorted(want, key=key)
    stored = token_counts._stored(spark, f"{scratch}/{token_counts.tokenizer_version(path)}")
    n = stored.count()
    assert n == stored.select("digest").distinct().count()
    token_counts.count_tokens(documents, path, scratch).count()
    token_counts.count_tokens(no_docs, path, scratch).count()
    assert token_counts._stored(spark, f"{scratch}/{token_counts.tokenizer_version(path)}").count() == n


def test_bpe_equals_the_library_and_decodes_to_the_text(documents, odd_docs):
    import tiktoken

    path = tokenizer("byte_bpe_multi_50k.tiktoken")
    bpe = byte_bpe.ByteBpe.from_file(path)
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=bpe.ranks, special_tokens={})
    odd = ["a" * 999, "=-" * 300, " " * 700, "ab" * 200 + "ba" * 200, "\n \n  \n   x", "1234567890" * 20]
    assert list(bpe.encode(odd)) == [library.encode_ordinary(t) for t in odd]
    for df in (documents, odd_docs):
        want = []
        for doc_id, text in texts_of(df):
            ids = library.encode_ordinary(text or "")
            want.append((doc_id, len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                         hashlib.sha256((text or "").encode()).hexdigest()))
        key = lambda r: (r[0] is None, r[0] or 0)
        assert sorted(map(tuple, byte_bpe.round_trip(df, path).collect()), key=key) == sorted(want, key=key)
    back = byte_bpe.decode(byte_bpe.encode(odd_docs, path), path).select(F.decode("data", "utf-8").alias("t"))
    assert sorted(r.t for r in back.collect()) == sorted(t or "" for _, t in texts_of(odd_docs))


def test_bpe_keeps_its_memory_bounded_when_a_caller_takes_just_the_texts(monkeypatch):
    bpe = byte_bpe.ByteBpe({bytes([b]): b for b in range(256)} | {b"zz": 256})
    for most, left in ((2, set()), (100, {"one", " two", " three"})):
        monkeypatch.setattr(byte_bpe, "MEMORY_PIECES", most)
        texts = ["one two three", "x" * 99]
        ids = pa.array(bpe.encode(texts), pa.list_(pa.int32()), size=len(texts))
        assert ids.to_pylist() == [list(t.encode()) for t in texts]
        assert set(bpe.known) == left


# Importance resampling

def test_resampling_equals_a_plain_version(spark, odd_docs):
    """Weights, noise and draw from plain counts; texts and labels are made up for the test."""
    rng = np.random.default_rng(5)
    texts = {i: " ".join(f"{'good' if i % 3 else 'bad'}{rng.integers(0, 30)}" for _ in range(rng.integers(0, 60))) for i in range(300)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0), None) for i in range(0, 300, 2)], "doc_id long, quality int, toxic int")

    def grams(text):
        words = [zlib.crc32(w.encode()) for w in text.lower().split()]
        pairs = [(a * 0x9E3779B97F4A7C15 + b) * 0xC2B2AE3D27D4EB4F % 2**64 >> 40 for a, b in zip(words, words[1:])]
        return [g % resampling.BUCKETS for g in words + pairs]

    raw = Counter(g for text in texts.values() for g in grams(text))
    good = Counter(g for i, text in texts.items() if i % 2 == 0 and i % 3 for g in grams(text))
    share = lambda model, g: (model[g] + 1) / (model.total() + resampling.BUCKETS)
    weights = {i: math.prod(share(good, g) / share(raw, g) for g in grams(text)) for i, text in texts.items() if text}

    def noise(i, seed):
        key = xxhash.xxh64_intdigest(seed.to_bytes(4, "little"), xxhash.xxh64_intdigest(i.to_bytes(8, "little"), 42))
        return -math.log(-math.log(((key >> 11) + 0.5) / 2**53))

    for seed in (0, 9):
        got = {r.doc_id: r for r in resampling.resample(docs, labels, 0.4, seed=seed).collect()}
        best = sorted(weights, key=lambda i: -math.log(weights[i]) - noise(i, seed))[: round(0.4 * len(weights))]
        assert {i for i, r in got.items() if r.kept} == set(best)
        assert all(math.isclose(got[i].log_weight, math.log(w), abs_tol=1e-9) for i, w in weights.items())


def test_resampling_prefers_text_like_the_target(spark, data_root, documents, odd_docs, no_docs):
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    fit, held = labels.where("doc_id % 2 = 0"), labels.where("doc_id % 2 = 1")
    rows = resampling.resample(documents, fit, 0.5).collect()
    assert sum(r.kept for r in rows) == round(0.5 * len(rows))
    kept = {r.doc_id: r.kept for r in rows}
    rate = lambda q: np.mean([kept[r.doc_id] for r in held.collect() if r.quality == q])
    assert rate(1) > rate(0) + 0.3
    odd = resampling.resample(odd_docs, fit, 1.0).collect()
    assert {r.doc_id for r in odd if not r.kept} == {0, 1, 2, 8}
    assert resampling.resample(no_docs, labels, 0.5).count() == 0
