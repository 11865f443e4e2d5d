"""The words of many texts as 64-bit hashes, computed for all words at once.

A hash is a polynomial in the word's bytes, so differences of running sums
give the hashes of all words. Equal words have equal hashes; different ones
share a hash about once in 10^19 pairs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np

HASHED_AT_ONCE = 1 << 18  # bytes; hashing takes some thirty times their memory, so parts fit in a processor's cache
BASE = 0xD1342543DE82EF95
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """`x` with every bit depending on many others; different numbers stay different."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


VALUE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


@cache
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.cumprod(out, out=out)


def _hashed_part(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", dtype=np.uint8)
    edge = np.flatnonzero(np.diff(IS_SPACE[data]))
    start, end = edge[::2] + 1, edge[1::2] + 1
    most = 1 << (len(data) - 1).bit_length()
    power, inverse = _powers(BASE, most), _powers(pow(BASE, -1, 1 << 64), most)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(VALUE[data] * power[:len(data)], out=sums[1:])
    words = (sums[end] - sums[start]) * inverse[start]
    before = np.searchsorted(start, np.cumsum([1] + [len(t) + 1 for t in texts]))
    return mixed(words), np.diff(before)


def _cut(text: bytes) -> Iterator[bytes]:
    """Pieces of a text of about HASHED_AT_ONCE bytes that end between words."""
    begin = 0
    while begin < len(text):
        space = re.compile(rb"[ \t-\r]").search(text, begin + HASHED_AT_ONCE)
        end = space.start() if space else len(text)
        yield text[begin:end]
        begin = end


def hashed_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words of all texts, in order, and the number of words of each text.

    Words are separated by ASCII white space. Texts are hashed in parts of
    about HASHED_AT_ONCE bytes; a longer text is cut between words.
    """
    words, sizes, part, held = [], [], [], 0

    def finish() -> None:
        nonlocal part, held
        found, n = _hashed_part(part)
        words.append(found)
        sizes.append(n)
        part, held = [], 0

    for text in texts:
        if part and held + len(text) > HASHED_AT_ONCE:
            finish()
        if len(text) > HASHED_AT_ONCE:
            pieces = [_hashed_part([piece]) for piece in _cut(text)]
            words += [found for found, _ in pieces]
            sizes.append(np.array([sum(int(n[0]) for _, n in pieces)]))
        else:
            part.append(text)
            held += len(text)
    if part:
        finish()
    return (np.concatenate(words) if words else np.zeros(0, dtype=np.uint64),
            np.concatenate(sizes) if sizes else np.zeros(0, dtype=np.int64))
