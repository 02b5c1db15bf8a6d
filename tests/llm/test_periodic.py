"""Runs of repeated words against brute force."""

import random

import pytest

from marketlens.llm.common import word_codes
from marketlens.llm.periodic import WaveletTree, find_runs, periodic_runs

import numpy as np


def slow_runs(words):
    """Longest stretches with a smallest period p, at least four periods and six words."""
    found = []
    for p in range(1, len(words) // 4 + 1):
        start = 0
        while start + p < len(words):
            end = start
            while end + p < len(words) and words[end] == words[end + p]:
                end += 1
            length = end + p - start
            part = words[start:start + length]
            if length >= max(6, 4 * p) and not any(part[q:] == part[:-q] for q in range(1, p)):
                found.append((start, length, p))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapse(words, runs):
    gone = {i for start, length, p in runs for i in range(start + p, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def random_words(rng):
    """Made up: few different letters, and often a stretch that repeats itself."""
    words = [rng.choice("abcdefgh"[:rng.choice([1, 2, 3, 8])]) for _ in range(rng.randint(0, 60))]
    if words and rng.random() < 0.6:
        a = rng.randrange(len(words))
        p = rng.randint(1, 1 + (len(words) - a) // 3)
        words = [w if i < a else words[a + (i - a) % p] for i, w in enumerate(words)]
    return words


def test_runs_of_several_texts_match_brute_force():
    rng = random.Random(3)
    for _ in range(500):
        texts = [random_words(rng) for _ in range(rng.randint(1, 5))]
        expected, start = [], 0
        for words in texts:
            expected += [(start + s, length, p) for s, length, p in slow_runs(words)]
            start += len(words)
        codes = word_codes([" ".join(words).encode() for words in texts])[1]
        assert [tuple(r) for r in find_runs(codes).tolist()] == expected, texts


def test_wavelet_tree_ranks_and_selects():
    rng = np.random.default_rng(1)
    values = rng.permutation(77)
    tree = WaveletTree(values)
    for _ in range(200):
        start, end = sorted(rng.integers(0, 78, 2).tolist())
        limit = int(rng.integers(0, 77))
        part = np.sort(values[start:end])
        args = (np.array([start]), np.array([end]))
        assert tree.smaller(*args, np.array([limit]))[0] == (part < limit).sum()
        for rank in range(len(part)):
            assert tree.smallest(*args, np.array([rank]))[0] == part[rank]


def test_periodic_runs_of_odd_rows(spark):
    rng = random.Random(4)
    long = "x y z " * 40_000 + "end"
    texts = [None, "", " \t\n", "one", "a a a a a", "a a a a a a", "É É " * 6, long] + \
        [" ".join(random_words(rng)) for _ in range(60)]
    rows = [(i, t, 1, "r") for i, t in enumerate(texts)] + [(4, "b c " * 4, 2, "r")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, id int, runs string")
    found = periodic_runs(docs).collect()
    assert len(found) == len(rows)
    by_text = sorted((r["id"], r["n_words"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in found)
    expected = []
    for i, text, *_ in rows:
        words = (text or "").split(" ") if i >= 8 else [w.decode() for w in (text or "").encode().split()]
        words = [w for w in words if w]
        runs = [(0, 120_000, 3)] if text == long else slow_runs(words)
        expected.append((i, len(words), runs, collapse(words, runs)))
    assert by_text == sorted(expected)


@pytest.mark.parametrize("schema", ["doc_id long, text string", "doc_id int, text string, id string"])
def test_no_documents_no_rows(spark, schema):
    found = periodic_runs(spark.createDataFrame([], schema))
    assert found.columns == ["id", "n_words", "runs", "collapsed"] and found.count() == 0
