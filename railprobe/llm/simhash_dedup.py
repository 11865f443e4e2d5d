"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; bit i is set if it is set in over half of the
hashes of a text's word shingles. Texts are linked if their fingerprints
differ in at most a few bits, and linked texts form a component.

Links are found without comparing all fingerprints. A fingerprint is cut into
32 segments of two bits and mapped to the number of bits set in each: a point
on a grid. Changing one bit moves the point by one step on one axis, so the
Manhattan distance between two points is at most the number of differing
bits. The join on the grid therefore loses no link: of g groups of axes, a
pair within d steps agrees in at least g - d whole groups, so it meets in a
cell that fixes the coordinates on that many groups. In a cell, the Manhattan
distance discards most pairs, and the fingerprints themselves decide.

Equal fingerprints are one grid point, however many documents share it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railprobe.llm.text import LOWER_ASCII
from railprobe.operators.components import connected_components
from railprobe.session import materialize

SEGMENTS = 32
LOW_BITS = 0x5555555555555555
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """The SimHash of a text as a signed 64-bit integer; 0 for a text without words.

    A-Z are lower-cased and words are separated by ASCII white space. A text
    of fewer than `shingle_words` words is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").translate(LOWER_ASCII).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    n = max(1, len(words) - shingle_words + 1)
    last = ends[min(shingle_words, len(words)) - 1:]
    set_in = np.zeros(64, dtype=np.int64)
    for at in range(0, n, HASHES_AT_ONCE):
        spans = zip(starts[at:min(n, at + HASHES_AT_ONCE)], last[at:at + HASHES_AT_ONCE])
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b - 1], seed) for a, b in spans], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_in += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(set_in * 2 > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, seed: int = 42) -> DataFrame:
    """(doc_id, fp) for every document."""

    @F.pandas_udf("long")
    def simhash(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            yield pd.Series([fingerprint(t, shingle_words, seed) for t in part], dtype="int64")

    return docs.select("doc_id", simhash("text").alias("fp"))


def grid_point(fp: Column) -> Column:
    """The bit counts of the segments, two bits each, with k written as k ones.

    So written, the Manhattan distance of two points is the number of bits in
    which they differ.
    """
    low = F.lit(LOW_BITS)
    some = fp.bitwiseOR(F.shiftrightunsigned(fp, 1)).bitwiseAND(low)
    both = fp.bitwiseAND(F.shiftrightunsigned(fp, 1)).bitwiseAND(low)
    return some.bitwiseOR(F.shiftleft(both, 1))


def _cell_masks(max_distance: int, shared_groups: int) -> list[int]:
    """Masks over a grid point, one for each choice of `shared_groups` groups of axes."""
    groups = max_distance + shared_groups
    of = [[3 << (2 * s) for s in range(SEGMENTS) if s % groups == g] for g in range(groups)]
    masks = [sum(m for g in chosen for m in of[g]) for chosen in combinations(range(groups), shared_groups)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def linked_fingerprints(distinct: DataFrame, max_distance: int = 3, shared_groups: int = 2) -> DataFrame:
    """Pairs (fp_a < fp_b) of the column `fp` that differ in 1 to `max_distance` bits.

    `distinct` has no fingerprint twice. More `shared_groups` make cells
    smaller and their number per fingerprint larger; the result is the same.
    """
    point = grid_point(F.col("fp"))
    cells = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("point").bitwiseAND(F.lit(m)).alias("cell"))
                      for i, m in enumerate(_cell_masks(max_distance, shared_groups))])
    placed = distinct.select("fp", point.alias("point")).select("fp", "point", F.inline(cells))
    a = placed.select("mask", "cell", F.col("fp").alias("fp_a"), F.col("point").alias("point_a"))
    b = placed.select("mask", "cell", F.col("fp").alias("fp_b"), F.col("point").alias("point_b"))
    apart = lambda x, y: F.bit_count(F.col(x).bitwiseXOR(F.col(y)))
    near = a.join(b, (a["mask"] == b["mask"]) & (a["cell"] == b["cell"]) & (F.col("fp_a") < F.col("fp_b"))
                  & (apart("point_a", "point_b") <= max_distance) & (apart("fp_a", "fp_b") <= max_distance))
    return near.select("fp_a", "fp_b").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, seed: int = 42) -> DataFrame:
    """(doc_id, fp, component_id) for every document.

    `component_id` is the smallest doc_id reachable over links, the
    document's own included. Null and empty texts have the fingerprint 0 and
    are linked like others. Documents without a doc_id cannot name a
    component and are left out. Other columns of `docs` are not read.
    """
    found = materialize(fingerprints(docs.filter("doc_id IS NOT NULL"), shingle_words, seed), "fingerprints")
    # A fingerprint stands for all documents that have it, under the smallest id.
    first = materialize(found.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    links = linked_fingerprints(first.select("fp"), max_distance)
    edges = (links.join(first.select(F.col("fp").alias("fp_a"), F.col("first_id").alias("a")), "fp_a")
             .join(first.select(F.col("fp").alias("fp_b"), F.col("first_id").alias("b")), "fp_b"))
    groups = connected_components(edges.select("a", "b"), "a", "b")
    of = first.join(groups, first["first_id"] == groups["node"], "left").select(
        "fp", F.coalesce("component", "first_id").alias("component_id"))
    return found.join(of, "fp").select("doc_id", "fp", "component_id")
