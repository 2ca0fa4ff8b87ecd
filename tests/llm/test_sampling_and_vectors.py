"""Importance resampling, whitening and byte-level BPE against brute-force versions.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest
import tiktoken

from linkreg.llm import byte_pairs, importance, queries, whitening

DOCS = "doc_id long, text string, score string, rank string"
WORDS = "Alpha beta GAMMA delta épsilon zeta eta theta 42 漢字 x_y".split()


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Short and long texts, nulls, blanks, ties, repeated rows and one very long word."""
    r = random.Random(1)
    rows = [(n, ", ".join(r.choices(WORDS, k=r.randint(5, 60)))) for n in range(150)]
    rows += [(200, None), (201, ""), (202, " \n…!"), (None, rows[3][1]), (204, " ".join(r.choices(WORDS, k=30_000)))]
    rows += [(205, "".join(r.choices("abcdef", k=20_000))), (206, "a" * 5_001 + "  <|endoftext|>\r\n\tdon't  "), (207, "\x00 é　漢字🙂 ")]
    return [*rows, rows[0], rows[1], rows[1]]


def docs_of(spark, rows):
    return spark.createDataFrame([(i, t, "s", "r") for i, t in rows], DOCS).repartition(3)


def drawn_by_sorting(rows, target, percent, least, buckets, longest=1):
    def features(text):
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(run.encode()) % buckets for run in runs]

    found = [(i, *features(t)) for i, t in rows]
    every = np.bincount([b for _, _, f in found for b in f], minlength=buckets)
    wanted = np.bincount([b for t in target for b in features(t)[1]], minlength=buckets)
    gain = [math.floor(1000 * math.log((t + 1) * (every.sum() + buckets) / ((s + 1) * (wanted.sum() + buckets)))) for s, t in zip(every.tolist(), wanted.tolist(), strict=True)]
    scored = []
    for i, words, f in found:
        weight = math.floor(sum(gain[b] for b in f) / len(f)) if f else 0
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        scored.append((i, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), words))
    order = sorted((s for s in scored if s[4] >= least), key=lambda s: (-s[3], s[0] is None, s[0]))
    ranked = [(*s[:4], n + 1 if n < percent * len(order) // 100 else None) for n, s in enumerate(order)]
    return ranked + [(*s[:4], None) for s in scored if s[4] < least]


@pytest.mark.parametrize(("percent", "least", "buckets", "longest"), [(10, 20, 10_000, 1), (50, 1, 7, 1), (100, 0, 50, 2), (0, 20, 50, 1)])
def test_resampling_equals_sorting_all_scores(spark, texts, percent, least, buckets, longest):
    target = ["Alpha alpha beta", None, "漢字 42"]
    table = spark.createDataFrame([(t,) for t in target], "text string")
    found = importance.resample_documents(docs_of(spark, texts), table, percent, least, buckets, longest)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    expected = drawn_by_sorting(texts, target, percent, least, buckets, longest)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected, key=repr)


def test_ties_of_scores_go_to_the_smaller_id(spark):
    rows = [(n, 5 if n % 3 else 9, n != 6) for n in range(40)] + [(None, 5, True), (4, 5, True)]
    scored = spark.createDataFrame(rows, "doc_id long, score long, eligible boolean")
    for wanted in (1, 12, 13, 15, 16, 17, 39, 40, 41):
        order = sorted((r for r in rows if r[2]), key=lambda r: (-r[1], r[0] is None, r[0]))
        found = importance.draw_highest(scored, wanted).where("rank is not null").orderBy("rank").collect()
        assert [(r["rank"], r["doc_id"]) for r in found] == [(n + 1, r[0]) for n, r in enumerate(order[:wanted])]


def test_resampling_of_an_empty_table(spark, texts):
    empty = docs_of(spark, texts).where("doc_id < 0")
    assert importance.resample_documents(empty, empty).count() == 0
    assert importance.resample_documents(docs_of(spark, texts), empty).where("rank is not null").count() > 0


def vector_table(spark, vectors):
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], "w") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, whitened string").repartition(3)


def test_whitening_equals_an_eigenvalue_routine(spark):
    r = np.random.default_rng(2)
    good = (r.normal(size=(400, 12)) * 2.0 ** -np.arange(12) @ r.normal(size=(12, 12)) * 0.1).astype(np.float32)
    odd = [None, [], [1.0] * 11, [None] + [1.0] * 11, [float("nan")] * 12, [float("inf")] * 12]
    vectors = [*good, good[0], good[0], *odd]
    x = np.floor(1024 * np.array(vectors[:402], np.float64)).astype(int) + 100_000
    n, sums = len(x), x.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = (x - sums / n) @ axes[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    found = whitening.whiten_embeddings(vector_table(spark, vectors)).collect()
    assert sorted((f["vec_id"], f["component"]) for f in found) == [(i, k) for i in range(n) for k in range(1, 9)]
    whitened = np.zeros((n, 8))
    for f in found:
        whitened[f["vec_id"], f["component"] - 1] = f["whitened"]
        assert f["deviation"] == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[f["vec_id"]], sums, strict=True))
        assert f["n"] == n and f["identity_error"] < 1e-9
        assert f["explained"] == pytest.approx(values[::-1][f["component"] - 1] / values.sum(), rel=1e-9)
    signs = np.sign((whitened * expected).sum(axis=0))
    assert np.allclose(whitened * signs, expected, atol=1e-7)


def test_whitening_without_variance(spark):
    flat = whitening.whiten_embeddings(vector_table(spark, [[1.0, 2.0]] * 3)).collect()
    assert len(flat) == 6 and {(f["whitened"], f["explained"], f["deviation"]) for f in flat} == {(None, 0.0, 0)}
    line = whitening.whiten_embeddings(vector_table(spark, [[k, -k, 0.5] for k in range(5)])).collect()
    assert {f["component"] for f in line if f["whitened"] is not None} == {1} and len(line) == 15
    assert whitening.whiten_embeddings(vector_table(spark, [None, [None]])).count() == 0


def test_deviations_beyond_a_long_are_null(spark):
    found = whitening.whiten_embeddings(vector_table(spark, [[1e30, 0.0], [-1e30, 1.0], [0.0, 0.0]]), 1).orderBy("vec_id").collect()
    assert [f["deviation"] is None for f in found] == [True, True, False]


def test_byte_pairs_equal_the_public_library(spark, texts):
    vocabulary = byte_pairs.BytePairs.read(queries.tokenizer_path(queries.BYTE_RANKS))
    library = tiktoken.Encoding("test", pat_str=byte_pairs.PATTERN.pattern, mergeable_ranks=vocabulary.ranks, special_tokens={})
    docs = docs_of(spark, texts)
    decoded = byte_pairs.decode_ids(byte_pairs.encode_texts(docs, vocabulary), vocabulary)
    found = sorted(((r["doc_id"], r["ids"], bytes(r["decoded"])) for r in decoded.collect()), key=repr)
    assert found == sorted(((i, library.encode_ordinary(t or ""), (t or "").encode()) for i, t in texts), key=repr)
    digests = {r["doc_id"]: r for r in byte_pairs.encoding_digests(decoded).collect()}
    ids = library.encode_ordinary(texts[5][1])
    assert digests[5]["n_tokens"] == len(ids) and digests[200]["n_tokens"] == 0
    assert digests[5]["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    assert digests[5]["decoded_sha256"] == hashlib.sha256(texts[5][1].encode()).hexdigest()
    assert byte_pairs.encode_texts(docs.limit(0), vocabulary).count() == 0


def test_lower_ranks_that_appear_late_are_joined_first():
    """A made-up vocabulary in which a join gives rise to a pair of lower rank."""
    tokens = [bytes([b]) for b in range(256)] + [b"xab", b"ab", b"ba", b"abab", b"xabx", b"aa", b"aaa"]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    library = tiktoken.Encoding("test", pat_str=byte_pairs.PATTERN.pattern, mergeable_ranks=ranks, special_tokens={})
    r = random.Random(3)
    words = ["".join(r.choices("abx", k=r.randint(1, 30))) for _ in range(500)]
    ids, sizes = byte_pairs.BytePairs(ranks).encode(words)
    assert [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])] == [library.encode_ordinary(w) for w in words]


def test_short_words_are_joined_side_by_side(monkeypatch):
    """Joining one pair at a time takes many times longer, and is left to long words."""
    vocabulary = byte_pairs.BytePairs.read(queries.tokenizer_path(queries.BYTE_RANKS))
    library = tiktoken.Encoding("test", pat_str=byte_pairs.PATTERN.pattern, mergeable_ranks=vocabulary.ranks, special_tokens={})
    r = random.Random(5)
    words = ["".join(r.choices("abcdeéß漢", k=r.randint(1, 20))) for _ in range(3_000)]
    monkeypatch.setattr(byte_pairs.BytePairs, "_join", None)
    ids, sizes = vocabulary.encode(words)
    assert [part.tolist() for part in np.split(ids, np.cumsum(sizes)[:-1])] == [library.encode_ordinary(w) for w in words]
