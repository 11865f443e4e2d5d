"""Stretches of a text in which the same words repeat with a period.

A run is a stretch of words with a smallest period, repeated at least
`min_repeats` times, that no neighbouring word continues.

Runs are found from their Lyndon roots. A Lyndon word is smaller than all its
proper suffixes; for an order of the words, each place of a text begins a
longest one. Under one of two opposite orders, every run has a place where
this longest Lyndon word is exactly one period. So the lengths of these words
under both orders name every period that a run can have, and where; the
longest common extensions of the two neighbouring copies give its ends.

The lengths come from the first phase of suffix sorting by grouping. Places
are grouped by the Lyndon word known for them so far, first by their word, and
groups are taken from the largest to the smallest. Every place of a taken group
appends its word to that of the nearest place before it that is still open, and
the places so extended move to a new group just above their old one. When a
group is taken, its word is complete. Each place is taken once, so the work is
in proportion to the text.

Most texts hardly repeat. A pair of words inside a run comes again within one
period, and stretches without such pairs cannot hold a run, so the search
leaves them out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

SIFTINGS = 6

NUMBERS = ["n_runs", "start", "length", "period", "exponent_milli"]
DIGESTS = ["runs_sha256", "collapsed_sha256"]


def lyndon_lengths(symbols: np.ndarray) -> np.ndarray:
    """For each place, the length of the longest Lyndon word that begins there.

    `symbols` has numbers from 0; all numbers up to the largest occur.
    """
    n = len(symbols)
    by_symbol = np.argsort(symbols, kind="stable")
    bounds = np.searchsorted(symbols[by_symbol], np.arange(int(symbols.max(initial=-1)) + 2)).tolist()
    by_symbol = by_symbol.tolist()
    members = [by_symbol[a:b] for a, b in zip(bounds, bounds[1:])]
    length = [1] * len(members)
    below = list(range(-1, len(members) - 1))
    above = [*range(1, len(members)), -1]
    group = symbols.tolist()
    earlier, later = list(range(-1, n)), list(range(1, n + 2))  # neighbours among the open places
    found = np.ones(n, dtype=np.int64)
    taken = len(members) - 1
    while taken >= 0:
        places = [i for i in members[taken] if group[i] == taken]
        members[taken] = []
        found[places] = length[taken]
        parents = []
        for i in places:  # in ascending order, so the place before is never of this group
            before, after = earlier[i], later[i]
            if before >= 0:
                parents.append(before)
                later[before] = after
            earlier[after] = before
        extended: dict[tuple[int, int], list[int]] = {}
        for parent, copies in groupby(parents):
            extended.setdefault((group[parent], sum(1 for _ in copies)), []).append(parent)
        for old, copies in sorted(extended, reverse=True):  # more copies, larger word
            new = len(members)
            members.append(extended[old, copies])
            length.append(length[old] + copies * length[taken])
            # Next above the old group, but below those that took more copies.
            below.append(old)
            above.append(above[old])
            below[above[old]] = new
            above[old] = new
            for i in members[new]:
                group[i] = new
        taken = below[taken]
    return found


def repeating_stretches(symbols: np.ndarray, min_repeats: int, min_length: int) -> list[tuple[int, int]]:
    """Stretches (begin, end) of a text, apart from each other, that contain all its runs.

    In a run of length L and period q, every pair of words but those of the
    last period comes again at most q places later. So the run begins with
    L - q - 1 such places, which bounds q by their number.
    """
    if len(symbols) < min_length:
        return []
    pair = symbols[:-1].astype(np.int64) * (int(symbols.max()) + 1) + symbols[1:]
    order = np.argsort(pair, kind="stable")
    again = np.full(len(pair), len(symbols), dtype=np.int64)
    same = pair[order[1:]] == pair[order[:-1]]
    again[order[:-1][same]] = np.diff(order)[same]
    likely = again < len(symbols)

    def stretches() -> tuple[np.ndarray, np.ndarray]:
        """The stretches of likely places, and the longest period of a run in each."""
        edges = np.flatnonzero(np.diff(likely, prepend=False, append=False)).reshape(-1, 2)
        held = edges[:, 1] - edges[:, 0]
        period = (held + 1) // (min_repeats - 1)
        return edges, np.where(held + period + 1 >= min_length, period, 0)

    for _ in range(SIFTINGS):
        edges, period = stretches()
        allowed = np.repeat(period, edges[:, 1] - edges[:, 0])
        stay = again[likely] <= allowed
        if stay.all():
            break
        likely[likely] = stay
    merged: list[tuple[int, int]] = []
    for (begin, end), q in zip(*(found.tolist() for found in stretches())):
        end = min(end + q + 1, len(symbols))
        if merged and begin <= merged[-1][1]:
            begin, end = merged[-1][0], max(merged.pop()[1], end)
        merged.append((begin, end))
    return merged


def _extended(symbols: np.ndarray, roots: np.ndarray, lengths: np.ndarray, repeats: int) -> set[tuple[int, int, int]]:
    """The runs (start, length, period) with at least `repeats` periods that have one of the Lyndon roots.

    The copies of a run's root agree over `repeats` - 1 periods in all, so
    over half as many on one side; probes there rule out most roots at once.
    """
    n = len(symbols)
    fits = lengths * repeats <= n
    roots, lengths = roots[fits], lengths[fits]
    ahead, behind = np.ones(len(roots), dtype=bool), np.ones(len(roots), dtype=bool)
    for eighth in range(4 * (repeats - 1)):
        step = lengths * eighth // 8
        at = roots + step
        ahead &= (at + lengths < n) & (symbols[np.minimum(at, n - 1)] == symbols[np.minimum(at + lengths, n - 1)])
        at = roots - 1 - step
        behind &= (at >= 0) & (symbols[np.maximum(at, 0)] == symbols[np.maximum(at, 0) + lengths])
    likely = ahead | behind
    roots, lengths = roots[likely], lengths[likely]
    found = set()
    for period in np.unique(lengths).tolist():
        differs = np.concatenate([[-1], np.flatnonzero(symbols[:-period] != symbols[period:]), [n - period]])
        for k in np.unique(np.searchsorted(differs, roots[lengths == period])).tolist():
            start, end = int(differs[k - 1]) + 1, int(differs[k]) + period
            if end - start >= repeats * period:
                found.add((start, end - start, period))
    return found


def find_runs(symbols: np.ndarray, min_repeats: int = 4, min_length: int = 6) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) in order.

    They have at least `min_repeats` (2 or more) periods and `min_length` (3 or more) words.
    """
    runs = set()
    for begin, end in repeating_stretches(symbols, min_repeats, min_length):
        _, part = np.unique(symbols[begin:end], return_inverse=True)
        for ordered in (part, part.max() - part):
            lengths = lyndon_lengths(ordered)
            runs |= {(begin + s, n, q) for s, n, q in _extended(part, np.arange(len(part)), lengths, min_repeats)
                     if n >= min_length}
    return sorted(runs, key=lambda r: (r[0], r[2]))


def numbered_words(text: str | None) -> tuple[list[bytes], np.ndarray]:
    """The words of a text between ASCII white space, and a number for each that equal words share."""
    words = (text or "").encode("utf-8", "replace").split()
    number = {w: i for i, w in enumerate(dict.fromkeys(words))}
    return words, np.fromiter(map(number.__getitem__, words), dtype=np.int64, count=len(words))


def _described(text: str | None, min_repeats: int, min_length: int) -> tuple:
    words, symbols = numbered_words(text)
    runs = find_runs(symbols, min_repeats, min_length)
    longest = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=None)
    if longest:
        kept = np.zeros(len(words) + 1, dtype=np.int64)
        for start, length, period in runs:
            kept[start + period] += 1
            kept[start + length] -= 1
        words = [words[i] for i in np.flatnonzero(np.cumsum(kept[:-1]) == 0)]
    start, length, period = longest or (None, None, None)
    lines = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
    return (len(runs), start, length, period, length and 1000 * length // period,
            hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(b" ".join(words)).hexdigest())


def describe_runs(text: Column, min_repeats: int = 4, min_length: int = 6) -> Column:
    """The runs of a text as a struct: their number, the longest, and digests.

    The longest run has start, length, period and exponent_milli (thousandths
    of a period); they are null without a run. `runs_sha256` covers a line
    `start,length,period` for each run, `collapsed_sha256` the text with one
    period of each run kept and single spaces between words. A null text has
    no words.
    """

    @F.pandas_udf(", ".join([*(f"{n} long" for n in NUMBERS), *(f"{d} string" for d in DIGESTS)]))
    def described(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in texts:
            found = pd.DataFrame([_described(t, min_repeats, min_length) for t in part], columns=NUMBERS + DIGESTS)
            yield found.astype(dict.fromkeys(NUMBERS, "Int64"))

    return described(text)
