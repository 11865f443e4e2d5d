"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts of up to three bytes with the counts
of the bytes that followed them in its training texts. A byte is coded in the
longest known context; a byte that never followed that context costs an escape
and is coded in the next shorter one, down to all bytes alike. The counts are
frozen, so the code length of a text is a sum over its bytes, and the language
whose tree gives the shortest code wins.

Frozen trees can be laid out as arrays: one entry for every known context and
next byte, with the code lengths in all languages side by side. Scoring a text
is then a few array operations over all of its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railprobe.llm.training_texts import training_texts

ORDER = 3
START = b"\n" * ORDER
BYTES_AT_ONCE = 1 << 20
UNKNOWN = "und"


def _counts(stream: np.ndarray, order: int, size: int, contexts: np.ndarray) -> np.ndarray:
    """How often each symbol followed each of the sorted `contexts` of `order` symbols."""
    at = np.zeros(len(stream) - ORDER, dtype=np.int64)
    for back in range(order, 0, -1):
        at = at * size + stream[ORDER - back:len(stream) - back]
    row = np.searchsorted(contexts, at).clip(max=len(contexts) - 1)
    known = contexts[row] == at
    cell = row[known] * size + stream[ORDER:][known]
    return np.bincount(cell, minlength=len(contexts) * size).reshape(-1, size)


def fit(texts: dict[str, list[bytes]], min_context: int = 2) -> dict:
    """Code lengths for every context that the training texts hold `min_context` times.

    `texts` has the training texts of each language.
    """
    if not texts:
        return {"languages": []}
    streams = {lang: np.frombuffer(b"".join(START + t for t in own), dtype=np.uint8)
               for lang, own in sorted(texts.items())}
    seen = np.unique(np.concatenate([np.frombuffer(START, np.uint8), *streams.values()]))
    size = len(seen) + 1  # symbol 0 is any byte that no training text has
    symbol = np.zeros(256, dtype=np.int64)
    symbol[seen] = np.arange(1, size)
    streams = {lang: symbol[s] for lang, s in streams.items()}

    state = np.zeros((size,) * ORDER, dtype=np.int32)
    shorter = np.full((1, size, len(streams)), 1 / 256)
    levels, first = [], 0
    parents = np.zeros(1, dtype=np.int64)
    contexts = np.zeros(1, dtype=np.int64)
    for order in range(ORDER + 1):
        if order:
            every = np.zeros(0, dtype=np.int64)
            for s in streams.values():
                at = np.zeros(len(s) - ORDER, dtype=np.int64)
                for back in range(order, 0, -1):
                    at = at * size + s[ORDER - back:len(s) - back]
                every = np.concatenate([every, at])
            found, times = np.unique(every, return_counts=True)
            found = found[times >= min_context]
            # A context's parent lacks its oldest symbol; it is at least as frequent.
            parents = np.searchsorted(contexts, found % size ** (order - 1))
            contexts = found
            if not len(contexts):
                break
        now = np.empty((len(contexts), size, len(streams)))
        for k, s in enumerate(streams.values()):
            n = _counts(s, order, size, contexts)
            total, kinds = n.sum(1, keepdims=True), (n > 0).sum(1, keepdims=True)
            escape = np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1.0)
            now[:, :, k] = np.where(n > 0, n / np.maximum(total + kinds, 1), escape * shorter[parents, :, k])
        levels.append(now)
        number = first + np.arange(len(contexts))
        if order == 0:
            state[:] = 0
        else:
            axes = np.unravel_index(contexts, (size,) * order)
            if order == ORDER:
                state[axes] = number
            else:
                state[(..., *axes)] = number
        first += len(contexts)
        shorter = now
    bits = -np.log2(np.concatenate(levels)).reshape(-1, len(streams)).astype(np.float32)
    return {"languages": list(streams), "size": size, "symbol": symbol.astype(np.int32),
            "state": state.ravel(), "bits": bits}


def code_lengths(model: dict, text: bytes) -> np.ndarray:
    """Bits that each language's tree takes for a text."""
    size, state, bits = model["size"], model["state"], model["bits"]
    total = np.zeros(len(model["languages"]))
    for at in range(0, len(text), BYTES_AT_ONCE):
        before = text[at - ORDER:at] if at else START
        s = model["symbol"][np.frombuffer(before + text[at:at + BYTES_AT_ONCE], dtype=np.uint8)]
        context = (s[:-3] * size + s[1:-2]) * size + s[2:-1]
        total += bits[state[context] * size + s[3:]].sum(axis=0, dtype=np.float64)
    return total


def fit_languages(labelled: DataFrame, per_language: int = 400, language_bytes: int = 1 << 21) -> dict:
    """Fit the context trees on a bounded sample of the rows of `labelled` (doc_id, text, lang).

    `training_texts` tells the bounds; a language that only has long texts is learned too.
    """
    texts: dict[str, list[bytes]] = {}
    sample = training_texts(labelled.filter("text != ''"), "lang", per_language, language_bytes)
    for lang, text in zip(sample["label"], sample["text"]):
        texts.setdefault(lang, []).append(text.encode("utf-8", "replace"))
    return fit(texts)


def language(docs: DataFrame, model: dict) -> Column:
    """Struct (lang, score, bits_per_byte) for the column `text` of `docs`.

    `score` is the probability of the language given the code lengths, all
    languages being equally likely before. A null text, a text without a
    letter, and every text if no language was learned, is `und` with score 0.
    `bits_per_byte` is the shortest code's length, null for `und`.
    """
    frozen = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, bits_per_byte double")
    def shortest_code(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        m = frozen.value
        for part in texts:
            rows = []
            for t in part:
                data = (t or "").encode("utf-8", "replace")
                if not data or not m["languages"]:
                    rows.append((UNKNOWN, 0.0, None))
                    continue
                bits = code_lengths(m, data)
                best = int(bits.argmin())
                rows.append((m["languages"][best], float(1 / np.exp2(bits[best] - bits).sum()), bits[best] / len(data)))
            yield pd.DataFrame(rows, columns=["lang", "score", "bits_per_byte"])

    none = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"),
                    F.lit(None).cast("double").alias("bits_per_byte"))
    return F.when(F.col("text").rlike(r"\p{L}"), shortest_code("text")).otherwise(none)
