"""Text quality on graded ratings, by ordinal regression.

All grades share one set of weights over hashed pieces of the text; ordered
thresholds cut the weighted sum into grades (a cumulative-link model). From the
probabilities of reaching each grade follow the expected grade and the
probability of at least a wanted grade, by which texts are selected.

The pieces are the words of the text, and runs of three characters by kind:
letters, capitals, digits, line ends and each punctuation mark. The runs tell
prose from shouting, menus and noise in any language, the words what it is about.
"""

from __future__ import annotations

import string
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railprobe.llm.toxicity import AS_WORDS
from railprobe.llm.training_texts import training_texts

KINDS = 64
PIECES = 1 << 15
WORDS = 1 << 15
PART_BYTES = 1 << 20
KIND = np.zeros(256, dtype=np.int64)
KIND[128:] = 1
for _k, _chars in enumerate([string.ascii_lowercase, string.ascii_uppercase, string.digits, " ", "\n",
                             *string.punctuation], start=1):
    KIND[list(_chars.encode())] = _k


def pieces(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed pieces and words of a text and their values; the squares of either kind add up to a half.

    Long texts are hashed in parts, so that memory is bounded beyond the text itself.
    """
    data = b"\n" + (text or "").encode("utf-8", "replace") + b"\n"
    times = np.zeros(PIECES + WORDS)
    at = 0
    while at < len(data) - 2:
        # A part ends at a space where it can, so that words stay whole.
        end = len(data) if at + PART_BYTES >= len(data) else max(data.rfind(b" ", at + 3, at + PART_BYTES), at + PART_BYTES // 2)
        kinds = KIND[np.frombuffer(data[at:end + 2], dtype=np.uint8)]
        run = (kinds[:-2] * KINDS + kinds[1:-1]) * KINDS + kinds[2:]
        times[:PIECES] += np.bincount(run * 40503 % PIECES, minlength=PIECES)
        words = [zlib.crc32(w) % WORDS for w in data[at:end].translate(AS_WORDS).split()]
        times[PIECES:] += np.bincount(np.array(words, dtype=np.int64), minlength=WORDS)
        at = end
    for part in (times[:PIECES], times[PIECES:]):
        part /= max(2 * part.sum(), 1)
    found = np.flatnonzero(times)
    return found, np.sqrt(times[found])


def _reach(margin: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """P(grade >= k) for each text and each threshold."""
    return 1 / (1 + np.exp(-np.clip(margin[:, None] - thresholds, -30, 30)))


def fit(texts: list[tuple[np.ndarray, np.ndarray]], grades: np.ndarray, shares: np.ndarray,
        epochs: int = 30, rate: float = 0.3, decay: float = 1e-5, seed: int = 42) -> dict:
    """Fit on hashed texts with grades 0, 1, ...; `shares` has the share of each grade among all rated texts."""
    steps = len(shares) - 1
    weight, cuts = np.zeros(PIECES + WORDS), np.linspace(-1, 1, steps) if steps > 1 else np.zeros(max(steps, 0))
    if steps < 1 or not len(texts):
        return {"weight": weight, "thresholds": np.zeros(0)}
    importance = shares[grades] / (np.bincount(grades, minlength=steps + 1) / len(grades))[grades]
    draw = np.random.default_rng(seed)
    seen_w, seen_c = np.full(PIECES + WORDS, 1e-8), np.full(steps, 1e-8)
    for _ in range(epochs):
        order = draw.permutation(len(texts))
        for at in range(0, len(order), 128):
            batch = order[at:at + 128]
            sizes = np.array([len(texts[i][0]) for i in batch])
            ids, values = (np.concatenate([texts[i][k] for i in batch]) for k in (0, 1))
            row = np.repeat(np.arange(len(batch)), sizes)
            margin = np.bincount(row, weight[ids] * values, len(batch))
            # Likelihood of the grade: P(>= grade) - P(>= grade + 1).
            p = np.hstack([np.ones((len(batch), 1)), _reach(margin, cuts), np.zeros((len(batch), 1))])
            g = grades[batch]
            above, below = p[np.arange(len(g)), g], p[np.arange(len(g)), g + 1]
            scale = importance[batch] / np.maximum(above - below, 1e-9) / len(batch)
            rise, fall = above * (1 - above) * scale, below * (1 - below) * scale
            slope_w = np.bincount(ids, np.repeat(fall - rise, sizes) * values, PIECES + WORDS) + decay * weight
            slope_c = np.bincount(g, rise, steps + 1)[1:] - np.bincount(g, fall, steps + 1)[:-1]
            for x, slope, seen in ((weight, slope_w, seen_w), (cuts, slope_c, seen_c)):
                seen += slope**2
                x -= rate * slope / np.sqrt(seen)
            cuts.sort()
    return {"weight": weight, "thresholds": cuts}


def fit_quality(rated: DataFrame, grade: str, per_grade: int = 3000, grade_bytes: int = 1 << 25) -> dict:
    """Fit on a bounded sample of `rated` (doc_id, text and an integer `grade`), the same number from each grade.

    The grades are those that occur, in ascending order.
    """
    counts = dict(rated.filter(F.col(grade).isNotNull()).groupBy(grade).count().collect())
    levels = sorted(counts)
    sample = training_texts(rated, grade, per_grade, grade_bytes)
    shares = np.array([counts[v] for v in levels], dtype=float)
    model = fit([pieces(t) for t in sample["text"]], np.searchsorted(levels, sample["label"]).astype(int),
                shares / max(shares.sum(), 1))
    return model | {"levels": np.array(levels, dtype=float)}


def quality(docs: DataFrame, model: dict, wanted: float) -> Column:
    """Struct (expected_grade, tail_probability) for the column `text` of `docs`.

    `tail_probability` is that of a grade of at least `wanted`. A null text is
    empty. Both are null if no rated text was given.
    """
    if not len(model["levels"]):
        return F.lit(None).cast("struct<expected_grade: double, tail_probability: double>")
    frozen = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("expected_grade double, tail_probability double")
    def grade(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        m = frozen.value
        levels = m["levels"]
        for part in texts:
            margins = np.array([float((m["weight"][ids] * values).sum()) for ids, values in map(pieces, part)])
            reach = np.hstack([np.ones((len(part), 1)), _reach(margins, m["thresholds"])])
            first = int(np.searchsorted(levels, wanted))
            tail = reach[:, first] if first < len(levels) else np.zeros(len(part))
            yield pd.DataFrame({"expected_grade": reach @ np.diff(levels, prepend=0.0), "tail_probability": tail})

    return grade("text")
