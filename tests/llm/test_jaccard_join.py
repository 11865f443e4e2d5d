"""Groups of similar texts against all pairs."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from railprobe.llm import word_hashes
from railprobe.llm.jaccard_join import block_names, linked_texts, shingle_sets, size_classes


def plain_set(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def edited(draw, words, edits, vocabulary):
    words = list(words)
    for i in draw.choice(len(words), edits, replace=False):
        words[i] = vocabulary[draw.integers(len(vocabulary))]
    return " ".join(words)


@pytest.mark.parametrize("similarity", ["0.9", "0.7"])
def test_groups_match_all_pairs(spark, similarity):
    draw = np.random.default_rng(3)
    vocabulary = [f"w{i}" for i in range(500)]
    texts = [None, "", " \n", "one", "One", "one two", "a b c", "A b\tc", "Über Éa x y", "über Éa x y", "long " * 5000]
    for size, edits in ((12, 1), (30, 1), (150, 5), (150, 9), (400, 25)):
        base = draw.choice(vocabulary, size)
        texts += [edited(draw, base, int(draw.integers(edits + 1)), vocabulary[:20]) for _ in range(40)]
    # A shared passage in texts that are otherwise their own.
    passage = " ".join(draw.choice(vocabulary, 100))
    texts += [f"{passage} {' '.join(draw.choice(vocabulary, n))}" for n in range(5, 60, 3)]
    docs = spark.createDataFrame([(i * 3 % 1009, t, 1, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, size int, component string")
    sets = {r.doc_id: plain_set(r.text) for r in docs.collect()}
    linked = {i: [j for j in sets if i == j or sets[i] and sets[j] and
                  len(sets[i] & sets[j]) >= Fraction(similarity) * len(sets[i] | sets[j])] for i in sets}
    group = {i: i for i in sets}
    while (now := {i: min(group[j] for j in linked[i]) for i in sets}) != group:
        group = now
    found = linked_texts(docs, similarity=similarity).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), group[i]) for i in sets}
    assert len(found) == len(texts) and len(set(group.values())) < len(texts) - 20


def test_linked_sets_share_a_block():
    draw = np.random.default_rng(4)
    least = Fraction(9, 10)
    for _ in range(3000):
        size = int(draw.integers(9, 400))
        a = np.unique(draw.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2))
        gone = int(draw.integers(0, size // 10 + 1))
        b = np.union1d(a[gone:], draw.integers(0, 1 << 63, int(draw.integers(0, 1 + size // 10)), dtype=np.uint64))
        if 10 * len(np.intersect1d(a, b)) >= 9 * len(np.union1d(a, b)) and len(a) != len(b):
            assert len(np.intersect1d(block_names(a, least), block_names(b, least)))
    assert size_classes(least, 8) == [] and size_classes(least, 9)[0][0] == 9


def test_repeated_rows_and_empty_tables(spark):
    text = " ".join(f"w{i}" for i in range(50))
    docs = spark.createDataFrame([(4, text), (4, text), (4, "other words here"), (2, f"{text} more"), (None, text)],
                                 "doc_id long, text string")
    found = sorted(tuple(r) for r in linked_texts(docs).collect())
    assert found == [(2, 49, 2), (4, 1, 4), (4, 48, 2), (4, 48, 2)]
    assert linked_texts(docs.limit(0)).count() == 0
    with pytest.raises(ValueError, match="similarity"):
        linked_texts(docs, similarity="0.5")


def test_hashes_do_not_depend_on_the_parts(monkeypatch):
    import pandas as pd

    texts = pd.Series(["a bb ccc dddd", None, "x" * 300, "", " bb  a ", "é bb"])
    whole = [s.tolist() for s in shingle_sets(texts, 1)]
    monkeypatch.setattr(word_hashes, "HASHED_AT_ONCE", 5)
    assert [s.tolist() for s in shingle_sets(texts, 1)] == whole
    assert [len(s) for s in whole] == [4, 0, 1, 0, 2, 2] and set(whole[4]) <= set(whole[0])
