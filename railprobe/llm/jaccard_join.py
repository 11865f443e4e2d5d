"""Groups of texts that share most of their word shingles.

Two texts are linked if the Jaccard similarity of their shingle sets reaches a
threshold; linked texts form a component. Overlaps are entries of the product
of a sparse matrix, texts by shingles, with its transpose. Only entries that
can reach the threshold are wanted, and the sizes of two sets bound them:

* Sets of sizes a <= b can reach a similarity s only if a >= s b, and then
  differ in at most a (1 - s) / s shingles.
* So if the columns of the matrix are cut into more blocks than that, the rows
  agree in a whole block. A row names each of its blocks by a digest of its
  content, and only rows that share a name are multiplied.
* The product runs block by block. Overlap counts add up, and a pair is
  discarded once the rest of its rows cannot lift it to the threshold.

Equal sets are one row. Rows that share a block are first multiplied with one
of them only, its hub. The rows that this links form components, and of the
other pairs only those between components can still matter. Seen as
differences from their hub, two such rows can be linked only if they share a
difference, and even one of the first few in any order of the differences. The
rarest come first, so independent edits of one text meet nowhere: a large group
of near copies costs work in proportion to its size, and no link between
components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railprobe.llm.text import LOWER_ASCII
from railprobe.llm.word_hashes import hashed_words, mixed
from railprobe.operators.components import connected_components
from railprobe.session import broadcast_if_small, materialize

CLASS_RATIO = Fraction(3, 2)
PRODUCT_BLOCKS = 4
PLACE = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                                0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB)]


def shingle_sets(texts: pd.Series, words_each: int) -> Iterator[np.ndarray]:
    """The distinct shingles of each text as ascending hashes.

    A-Z are lower-cased. A text with fewer words has one shingle, all of them;
    a text without words, or null, has none.
    """
    words, sizes = hashed_words([(t or "").encode("utf-8", "replace").translate(LOWER_ASCII) for t in texts])
    ends = np.cumsum(sizes)
    for begin, end in zip((ends - sizes).tolist(), ends.tolist()):
        own = words[begin:end]
        n = max(len(own) - words_each + 1, min(len(own), 1))
        shingles = np.zeros(n, dtype=np.uint64)
        for i in range(min(words_each, len(own))):
            shingles += own[i:i + n] * PLACE[i]
        yield np.unique(mixed(shingles))


def size_classes(similarity: Fraction, largest: int) -> list[tuple[int, int]]:
    """Ranges (least, most) of set sizes, from the first in which unequal sets can be linked."""
    least = int(similarity / (1 - similarity))
    classes = []
    while least <= largest:
        most = int(least * CLASS_RATIO)
        classes.append((least, most))
        least = most + 1
    return classes


@cache
def block_counts(size: int, similarity: Fraction) -> list[tuple[int, int]]:
    """(differing, blocks) for each class in which a set of this size can have a partner."""
    differing = [int(most * (1 - similarity) / similarity) for _, most in size_classes(similarity, size)
                 if most >= size * similarity]
    return [(d, d + 2 + d // 32) for d in differing]


def block_names(shingles: np.ndarray, similarity: Fraction) -> np.ndarray:
    """Digests of column blocks; unequal sets that can be linked share at least one.

    A pair belongs to the size class of its smaller set, which bounds the
    number of differing shingles. Blocks without a shingle have no name, so
    a set must have more others than that; if it hasn't, its columns are cut
    again into twice as many.
    """
    size = len(shingles)
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(mixed(shingles), dtype=np.uint64)])
    names = []
    for differing, blocks in block_counts(size, similarity):
        filled = 0
        while filled <= differing:
            edges = (np.arange(1, blocks, dtype=np.float64) * (2.0**64 / blocks)).astype(np.uint64)
            cuts = np.concatenate([[0], np.searchsorted(shingles, edges), [size]])
            cuts = cuts[np.diff(cuts, prepend=-1) > 0]
            filled, blocks = len(cuts) - 1, 2 * blocks
            names.append(sums[cuts[1:]] - sums[cuts[:-1]])
    return np.unique(np.concatenate(names)) if names else np.zeros(0, dtype=np.uint64)


def profiles(docs: DataFrame, words_each: int, similarity: Fraction) -> DataFrame:
    """(doc_id, n_shingles, digest_a, digest_b, blocks) for every document; equal sets have equal digests."""

    def describe(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in parts:
            found = []
            for doc_id, own in zip(rows["doc_id"], shingle_sets(rows["text"], words_each)):
                twice = mixed(own)
                found.append((doc_id, len(own), int(twice.sum().view(np.int64)),
                              int(mixed(twice + PLACE[1]).sum().view(np.int64)),
                              block_names(own, similarity).view(np.int64)))
            yield pd.DataFrame(found, columns=["doc_id", "n_shingles", "digest_a", "digest_b", "blocks"])

    return docs.select("doc_id", "text").mapInPandas(
        describe, "doc_id long, n_shingles long, digest_a long, digest_b long, blocks array<long>")


def reach(left: pd.Series, right: pd.Series, similarity: Fraction) -> np.ndarray:
    """Whether each pair of sets reaches the similarity.

    All pairs are multiplied together, one block of columns after another.
    """
    a, b = ([np.frombuffer(x, dtype=np.uint64) for x in side] for side in (left, right))
    sizes = np.array([[len(x), len(y)] for x, y in zip(a, b)], dtype=np.int64).reshape(-1, 2)
    needed = -(-sizes.sum(axis=1) * similarity.numerator // (similarity.numerator + similarity.denominator))
    count, passed, active = np.zeros(len(a), dtype=np.int64), np.zeros_like(sizes), np.ones(len(a), dtype=bool)
    for block in range(1, PRODUCT_BLOCKS + 1):
        edge = np.uint64(min(block * (1 << 64) // PRODUCT_BLOCKS, (1 << 64) - 1))
        for i in np.flatnonzero(active).tolist():
            ends = [len(x) if block == PRODUCT_BLOCKS else int(np.searchsorted(x, edge)) for x in (a[i], b[i])]
            both = np.concatenate([a[i][passed[i, 0]:ends[0]], b[i][passed[i, 1]:ends[1]]])
            both.sort()
            count[i] += np.count_nonzero(both[1:] == both[:-1])
            passed[i] = ends
        active &= count + (sizes - passed).min(axis=1) >= needed
    return active


def _matrix_rows(docs: DataFrame, sets: DataFrame, pairs: DataFrame, words_each: int) -> DataFrame:
    """(set_id, shingles) for every set in `pairs`, hashed again from one of its texts."""
    ids = pairs.select("a").union(pairs.select("b")).distinct()
    wanted = broadcast_if_small(sets.join(ids, sets["set_id"] == ids["a"]).select(
        F.col("first_id").alias("doc_id"), "set_id", "digest_a"))

    def rows(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for texts in parts:
            found = [(i, own.tobytes()) for i, digest, own in zip(
                texts["set_id"], texts["digest_a"], shingle_sets(texts["text"], words_each))
                if int(mixed(own).sum().view(np.int64)) == digest]  # texts may share a doc_id
            yield pd.DataFrame(found, columns=["set_id", "shingles"])

    hashed = docs.select("doc_id", "text").join(wanted, "doc_id").select("set_id", "digest_a", "text").mapInPandas(
        rows, "set_id long, shingles binary")
    return materialize(hashed, "matrix-rows").dropDuplicates(["set_id"])


def _hub_pairs(named: DataFrame) -> DataFrame:
    """(a, b): every set b beside the hub a of each of its blocks.

    The hub of a block is the set that meets most others in its own blocks.
    Among near copies of a text, that is one with few edits of its own.
    """
    shared = named.groupBy("name").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    members = materialize(named.join(broadcast_if_small(shared), "name"), "shared-blocks")
    met = members.groupBy("set_id").agg(F.sum("n").alias("met"))
    members = materialize(members.join(met, "set_id").select("name", "set_id", "met"), "shared-blocks")
    hubs = members.groupBy("name").agg(F.max(F.struct("met", "set_id"))["set_id"].alias("a"))
    return members.join(broadcast_if_small(hubs), "name").filter("a != set_id").select(
        "a", F.col("set_id").alias("b")).distinct()


def _beside(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """`pairs` with the shingles of `a` and `b` as `left` and `right`."""
    return (pairs.join(rows.select(F.col("set_id").alias("b"), F.col("shingles").alias("right")), "b")
            .join(rows.select(F.col("set_id").alias("a"), F.col("shingles").alias("left")), "a"))


def _multiplied(pairs: DataFrame, rows: DataFrame, similarity: Fraction) -> DataFrame:
    """(a, b, linked) for every pair."""

    @F.pandas_udf("boolean")
    def product(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series(reach(left, right, similarity))

    return materialize(_beside(pairs, rows).select("a", "b", product("left", "right").alias("linked")), "overlaps")


def _between_components(to_hub: DataFrame, groups: DataFrame, rows: DataFrame, similarity: Fraction) -> DataFrame:
    """Pairs (a, b) of different components that share a hub and one of their first differences from it."""

    @F.pandas_udf("array<long>")
    def difference(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([np.setxor1d(np.frombuffer(x, dtype=np.int64), np.frombuffer(y, dtype=np.int64))
                          for x, y in zip(left, right)])

    placed = materialize(to_hub.join(groups, to_hub["b"] == groups["node"], "left").select(
        "a", "b", F.coalesce("component", "b").alias("component")), "hub-members")
    open_ = placed.groupBy("a").agg(F.min("component").alias("x"), F.max("component").alias("y")).filter("x < y")
    members = _beside(placed.join(broadcast_if_small(open_.select("a")), "a"), rows)
    differences = materialize(members.select(
        F.col("a").alias("hub"), F.col("b").alias("set_id"), "component",
        (F.octet_length("right") / 8).cast("long").alias("size"), F.explode(difference("left", "right")).alias("shingle")),
        "hub-differences")
    common = differences.groupBy("hub", "shingle").agg(F.count(F.lit(1)).alias("n"))
    first = Window.partitionBy("hub", "set_id").orderBy("n", "shingle")
    most = F.floor(F.col("size") * float((1 - similarity) / similarity) + 1e-6) + 1
    opening = materialize(differences.join(common, ["hub", "shingle"]).withColumn("nth", F.row_number().over(first))
                          .filter((F.col("nth") <= most) & (F.col("n") > 1)), "first-differences")
    a, b = (opening.select("hub", "shingle", *[F.col(c).alias(f"{c}_{s}") for c in ("set_id", "component", "size")])
            for s in "ab")
    pairs = a.join(b, ["hub", "shingle"]).filter(
        (F.col("set_id_a") < F.col("set_id_b")) & (F.col("component_a") != F.col("component_b"))
        & (F.least("size_a", "size_b") >= F.greatest("size_a", "size_b") * float(similarity) - 1e-6))
    return pairs.select(F.col("set_id_a").alias("a"), F.col("set_id_b").alias("b")).distinct()


def linked_texts(docs: DataFrame, words_each: int = 3, similarity: str = "0.9") -> DataFrame:
    """(doc_id, n_shingles, component_id) for every document.

    Texts are linked if the Jaccard similarity of their sets of word shingles
    is at least `similarity`, an exact decimal from 0.7 to below 1; below that,
    linked sets need not agree in a whole block. `component_id` is the
    smallest doc_id reachable over links, the document's own included. Null
    texts and texts without words have no shingles and no links. Documents
    without a doc_id cannot name a component and are left out; rows that share
    one are linked by their texts alone. Other columns are not read.
    """
    least = Fraction(similarity)
    if not Fraction(7, 10) <= least < 1:
        raise ValueError("the similarity must be from 0.7 to below 1")
    docs = docs.filter("doc_id IS NOT NULL")
    found = materialize(profiles(docs, words_each, least).withColumn("row", F.monotonically_increasing_id()),
                        "shingle-profiles")
    sets = materialize(found.filter("n_shingles > 0").groupBy("digest_a", "digest_b").agg(
        F.min("row").alias("set_id"), F.min("doc_id").alias("first_id")), "distinct-sets")

    own = found.join(broadcast_if_small(sets.select(F.col("set_id").alias("row"))), "row")
    named = own.select(F.explode("blocks").alias("name"), F.col("row").alias("set_id"))
    to_hub = materialize(_hub_pairs(named), "hub-pairs")
    rows = _matrix_rows(docs, sets, to_hub, words_each)
    to_hub = _multiplied(to_hub, rows, least)
    links = to_hub.filter("linked").select("a", "b")
    groups = connected_components(links, "a", "b")
    between = _multiplied(_between_components(to_hub, groups, rows, least), rows, least).filter("linked")
    if not between.isEmpty():
        groups = connected_components(links.union(between.select("a", "b")), "a", "b")
    grouped = sets.join(groups, sets["set_id"] == groups["node"], "left").select(
        "digest_a", "digest_b", "first_id", F.coalesce("component", "set_id").alias("component"))
    names = grouped.groupBy("component").agg(F.min("first_id").alias("least_id"))
    of = grouped.join(names, "component").select("digest_a", "digest_b", "least_id")
    return found.join(of, ["digest_a", "digest_b"], "left").select(
        "doc_id", "n_shingles", F.coalesce("least_id", "doc_id").alias("component_id"))
