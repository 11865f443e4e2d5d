"""Toxic texts, found by a factorization machine over hashed terms.

A text is the set of its words and of their beginnings, which inflected forms
share, each known by a 32-bit hash. A term has a
weight, and a short vector; two terms that occur together add the product of
their vectors. So a pair such as an insult and the mention of a group can weigh
more than the two words alone, which additive weights cannot express.

The model is fitted on a bounded sample of labelled texts. Weights shrink to
zero unless the labels keep them up, so that the thousands of ordinary words of
a long text do not add up to a verdict.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railprobe.llm.training_texts import training_texts

# A-Z become a-z, and every other ASCII character outside a word becomes a space.
WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
AS_WORDS = bytes.maketrans(bytes(b for b in range(256) if b not in WORD_BYTES) + string.ascii_uppercase.encode(),
                           b" " * (256 - len(WORD_BYTES)) + string.ascii_lowercase.encode())

STEM_BYTES = 4


def hashed_terms(text: str | None) -> np.ndarray:
    """The distinct words of a text, and their beginnings, as sorted 32-bit hashes."""
    words = set((text or "").encode("utf-8", "replace").translate(AS_WORDS).split())
    words |= {w[:STEM_BYTES] + b"-" for w in words if len(w) > STEM_BYTES}
    return np.unique(np.fromiter(map(zlib.crc32, words), dtype=np.uint32, count=len(words)))


def _sums(terms: np.ndarray, first: np.ndarray, weight: np.ndarray, pair: np.ndarray) -> tuple:
    """For texts that begin at `first` in `terms`: their margins, and the sums of their vectors."""
    v = pair[terms]
    total = np.add.reduceat(v, first)
    margin = np.add.reduceat(weight[terms], first) + 0.5 * (total**2 - np.add.reduceat(v**2, first)).sum(axis=1)
    return margin, total


def fit(texts: list[np.ndarray], toxic: np.ndarray, prior: float, factors: int = 4, epochs: int = 15,
        rate: float = 0.2, shrink: float = 2e-3, min_texts: int = 3, seed: int = 42) -> dict:
    """Fit on hashed texts and their 0/1 labels; `prior` is the share of toxic texts among all labelled ones."""
    if not len(toxic) or toxic.min() == toxic.max():
        return {"terms": np.zeros(0, np.uint32), "weight": np.full(1, _logit(prior)), "pair": np.zeros((1, factors))}
    kept, times = np.unique(np.concatenate(texts), return_counts=True)
    kept = kept[times >= min_texts]
    # Term 0 stands in every text: its weight is the intercept.
    rows = [np.concatenate([[0], np.flatnonzero(np.isin(kept, t, assume_unique=True)) + 1]) for t in texts]
    draw = np.random.default_rng(seed)
    weight, pair = np.zeros(len(kept) + 1), draw.normal(0, 0.02, (len(kept) + 1, factors))
    pair[0] = 0
    seen_w, seen_v = np.full(len(weight), 1e-6), np.full(pair.shape, 1e-6)
    for _ in range(epochs):
        order = draw.permutation(len(rows))
        for at in range(0, len(order), 256):
            batch = order[at:at + 256]
            sizes = np.array([len(rows[i]) for i in batch])
            terms, first = np.concatenate([rows[i] for i in batch]), np.cumsum(sizes) - sizes
            margin, total = _sums(terms, first, weight, pair)
            error = np.repeat((_sigmoid(margin) - toxic[batch]) / len(batch), sizes)
            by_pair = error[:, None] * (np.repeat(total, sizes, axis=0) - pair[terms])
            slope_w = np.bincount(terms, error, len(weight))
            slope_v = np.stack([np.bincount(terms, by_pair[:, f], len(weight)) for f in range(factors)], axis=1)
            slope_v[0] = 0
            for x, slope, seen in ((weight, slope_w, seen_w), (pair, slope_v, seen_v)):
                seen += slope**2
                step = rate / np.sqrt(seen)
                x -= step * slope
                x[1:] = np.sign(x[1:]) * np.maximum(np.abs(x[1:]) - step[1:] * shrink, 0)
    # The sample holds more toxic texts than the labelled rows do.
    weight[0] += _logit(prior) - _logit(toxic.mean())
    used = np.flatnonzero((weight[1:] != 0) | (pair[1:] != 0).any(axis=1))
    keep = np.concatenate([[0], used + 1])
    return {"terms": kept[used], "weight": weight[keep], "pair": pair[keep]}


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _logit(p: float) -> float:
    p = min(max(p, 1e-6), 1 - 1e-6)
    return float(np.log(p / (1 - p)))


def probability(model: dict, text: str | None) -> float:
    """The probability that a text is toxic; for a text without words, that of the intercept."""
    terms = model["terms"]
    at = np.zeros(1, dtype=np.int64)
    if len(terms):
        found = hashed_terms(text)
        place = np.searchsorted(terms, found).clip(max=len(terms) - 1)
        at = np.concatenate([at, place[terms[place] == found] + 1])
    return float(_sigmoid(_sums(at, np.zeros(1, np.int64), model["weight"], model["pair"])[0][0]))


def fit_toxicity(labelled: DataFrame, per_class: int = 3000, class_bytes: int = 1 << 25) -> dict:
    """Fit on a bounded, balanced sample of `labelled` (doc_id, text, toxic); `training_texts` tells the bounds."""
    known = labelled.filter("toxic IS NOT NULL")
    prior = known.agg(F.avg(F.col("toxic").cast("double"))).first()[0]
    sample = training_texts(known, "toxic", per_class, class_bytes)
    return fit([hashed_terms(t) for t in sample["text"]], sample["label"].to_numpy(float), prior or 0.0)


def toxicity(docs: DataFrame, model: dict) -> Column:
    """The probability that the column `text` of `docs` is toxic. A null text is empty."""
    frozen = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            yield pd.Series([probability(frozen.value, t) for t in part], dtype="float64")

    return score("text")
