"""Runs of repeated words against a search over every period."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from railprobe.llm.periodic_runs import describe_runs, find_runs, lyndon_lengths


def every_run(w, min_repeats, min_length):
    n, found = len(w), []
    for q in range(1, n // min_repeats + 1):
        start = 0
        while start < n:
            end = start
            while end + q < n and w[end] == w[end + q]:
                end += 1
            length = end - start + q
            if length >= max(min_length, min_repeats * q) and not any(
                    w[start:start + length - k] == w[start + k:start + length] for k in range(1, q)):
                found.append((start, length, q))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize(("min_repeats", "min_length"), [(4, 6), (2, 3), (3, 5)])
def test_runs_match_every_period(min_repeats, min_length):
    draw = np.random.default_rng(min_repeats)
    for turn in range(1500):
        n = int(draw.integers(0, 60))
        w = draw.integers(0, draw.integers(1, 5), n)
        if turn % 2 and n > 4:  # repeats from some place on
            a = int(draw.integers(0, n))
            i = np.arange(n)
            w = w[np.where(i < a, i, a + (i - a) % draw.integers(1, 2 + (n - a) // 3))]
        assert find_runs(w, min_repeats, min_length) == every_run(w.tolist(), min_repeats, min_length), w.tolist()


def test_lyndon_words_are_the_longest():
    draw = np.random.default_rng(2)
    for _ in range(200):
        _, w = np.unique(draw.integers(0, 3, int(draw.integers(1, 25))), return_inverse=True)
        x = w.tolist()
        longest = [max(k for k in range(1, len(x) - i + 1) if all(x[i:i + k] < x[i + j:i + k] for j in range(1, k)))
                   for i in range(len(x))]
        assert lyndon_lengths(w).tolist() == longest


def test_described_texts(spark):
    # Made-up texts: none, blank, no run, one word repeated, a long one, and two runs.
    texts = [None, "", " \t\n", "a b c", "No no no no no no no", "x y " * 50_000, "a b a b a b a b c c c c c c d"]
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    found = {r.id: tuple(r.f) for r in docs.select("id", describe_runs(F.col("text")).alias("f")).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    nothing = (0, None, None, None, None, sha(""))
    assert found[0] == found[1] == found[2] == (*nothing, sha(""))
    assert found[3] == (*nothing, sha("a b c"))
    assert found[4] == (1, 1, 6, 1, 6000, sha("1,6,1\n"), sha("No no"))
    assert found[5] == (1, 0, 100_000, 2, 50_000_000, sha("0,100000,2\n"), sha("x y"))
    assert found[6] == (2, 0, 8, 2, 4000, sha("0,8,2\n8,6,1\n"), sha("a b c d"))
    assert docs.limit(0).select(describe_runs(F.col("text"))).count() == 0
