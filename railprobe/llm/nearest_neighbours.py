"""Approximate nearest neighbours by inner product, with a tree of k-means centres.

The tree is fitted on a bounded sample; every vector is then filed under one of
its leaves. A query walks the tree best bin first: a priority queue gives the
nearest centre not yet opened, and each leaf that comes up is searched in full.
How many leaves a query opens is calibrated: for some queries the true
neighbours are found among all vectors, and the visits are widened until the
wanted share of them would have been met. A query goes on past that number
until its leaves hold enough vectors for a full result.

The largest inner product is the smallest distance once every vector gets one
more component that brings it to the length of the longest.

Equal vectors are searched once, under their smallest ids: with k neighbours
wanted, and ties going to smaller ids, no other copy can be in a result.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railprobe.session import materialize

BRANCHES = 8
# Levels are added until a leaf holds about so many vectors.
LEAF_ROWS = 2048
FEWEST_LEVELS, MOST_LEVELS = 2, 4
# Rows of the sample for each leaf, if that is more than the sample has anyway.
SAMPLE_A_LEAF = 8
CHUNK_ROWS = 4096


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) of the vectors that can be compared.

    Left out are null and zero vectors, and those with a null or non-finite component.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)) & ~F.isnan(x))
    return vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).filter(
        F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))


def levels_for(rows: int) -> int:
    """Levels of the tree of a table, so that the work of a query hardly grows with it."""
    levels = FEWEST_LEVELS
    while levels < MOST_LEVELS and rows > LEAF_ROWS * BRANCHES**levels:
        levels += 1
    return levels


def lengthened(x: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with the component that brings each to the length of the longest."""
    rest = np.sqrt(np.maximum(longest**2 - (x**2).sum(axis=1), 0))
    return np.hstack([x, rest[:, None]])


def _distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (x**2).sum(axis=1)[:, None] - 2 * x @ centres.T + (centres**2).sum(axis=1)


def fit_tree(sample: np.ndarray, depth: int = FEWEST_LEVELS, rounds: int = 10, seed: int = 42) -> list[np.ndarray]:
    """The centres of each level; the children of node i are nodes i * BRANCHES and following."""
    draw = np.random.default_rng(seed)
    levels, member = [], np.zeros(len(sample), dtype=np.int64)
    for level in range(depth):
        centres, new = [], np.zeros(len(sample), dtype=np.int64)
        for node in range(BRANCHES**level):
            own = np.flatnonzero(member == node)
            x = sample[own] if len(own) else sample[:1]
            c = x[draw.choice(len(x), BRANCHES, replace=len(x) < BRANCHES)].copy()
            for _ in range(rounds):
                near = _distances(x, c).argmin(axis=1)
                for k in np.unique(near):
                    c[k] = x[near == k].mean(axis=0)
            centres.append(c)
            if len(own):
                new[own] = node * BRANCHES + _distances(x, c).argmin(axis=1)
        levels.append(np.concatenate(centres))
        member = new
    return levels


def leaf_of(x: np.ndarray, tree: list[np.ndarray]) -> np.ndarray:
    """The leaf under which each vector is filed: the nearest child at every level."""
    node = np.zeros(len(x), dtype=np.int64)
    for centres in tree:
        below = np.zeros_like(node)
        for parent in np.unique(node):
            own = node == parent
            children = centres[parent * BRANCHES:(parent + 1) * BRANCHES]
            below[own] = parent * BRANCHES + _distances(x[own], children).argmin(axis=1)
        node = below
    return node


def best_bins(query: np.ndarray, longest: float, tree: list[np.ndarray], visits: int,
              sizes: np.ndarray | None = None, least: int = 0) -> list[int]:
    """The leaves that a query opens, nearest centre first.

    These are `visits` leaves, and more until they hold `least` vectors by the
    `sizes` of all leaves. Only a query's direction counts, so it is brought to
    the vectors' length.
    """
    point = np.append(query * (longest / np.linalg.norm(query)), 0.0)
    apart = [_distances(point[None, :], centres)[0] for centres in tree]
    queue, leaves, held = [(0.0, 0, 0)], [], 0
    while queue and (len(leaves) < visits or held < least):
        _, level, node = heapq.heappop(queue)
        if level == len(tree):
            leaves.append(node)
            held += 0 if sizes is None else sizes[node]
            continue
        for child in range(node * BRANCHES, (node + 1) * BRANCHES):
            heapq.heappush(queue, (apart[level][child], level + 1, child))
    return leaves


def _matrix(column) -> np.ndarray:
    return np.stack([np.asarray(v, dtype=np.float64) for v in column])


def _top(queries: np.ndarray, x: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int) -> Iterator[tuple]:
    """(query row, ids, scores) of the k best others; equal scores go to smaller ids."""
    rough = queries @ x.T
    for q in range(len(queries)):
        near = np.flatnonzero(ids != own[q])
        if len(near) > k:
            cut = np.partition(rough[q, near], len(near) - k)[len(near) - k]
            near = near[rough[q, near] >= cut - 1e-9 * max(1.0, abs(cut))]
        # Summed alike for every vector, so that equal vectors tie exactly.
        score = (x[near] * queries[q]).sum(axis=1)
        best = np.lexsort((ids[near], -score))[:k]
        yield q, ids[near][best], score[best]


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def calibrated_visits(filed: DataFrame, longest: float, tree: list[np.ndarray], ids: np.ndarray, queries: np.ndarray,
                      k: int, recall: float) -> int:
    """The fewest leaves that hold the share `recall` of the true neighbours of some queries."""
    if not len(queries):
        return 1

    def exact(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in parts:
            if len(rows):
                leaf = dict(zip(rows["vec_id"], rows["leaf"]))
                for q, near, score in _top(queries, _matrix(rows["embedding"]), rows["vec_id"].to_numpy(), ids, k):
                    yield pd.DataFrame({"query_id": q, "vec_id": near, "score": score,
                                        "leaf": [leaf[i] for i in near]})

    true = _ranked(filed.mapInPandas(exact, "query_id long, vec_id long, score double, leaf int"), k).toPandas()
    turn = [{leaf: i for i, leaf in enumerate(best_bins(q, longest, tree, len(tree[-1])))} for q in queries]
    opened = np.sort([turn[q][leaf] for q, leaf in zip(true["query_id"], true["leaf"])])
    return int(opened[int(np.ceil(recall * len(opened))) - 1]) + 1 if len(opened) else 1


def nearest(vectors: DataFrame, is_query, k: int = 20, recall: float = 0.95,
            sample_rows: int = 20_000, calibration_queries: int = 200) -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest found for each row where `is_query` holds.

    `score` is the inner product in double precision. A query is no neighbour
    of itself; its copies are. At most `sample_rows` vectors reach the driver
    to fit the tree, and `calibration_queries` queries to set the number of
    visits; the sample of a large table has `SAMPLE_A_LEAF` rows for each leaf,
    32,768 at most. Ids are taken to be unique. Vectors are compared with those
    that have as many components. Columns but vec_id and embedding are not read.
    """
    good = materialize(usable_vectors(vectors), "vectors")
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))
    kinds = good.groupBy(F.size("embedding").alias("components")).agg(
        F.count(F.lit(1)).alias("rows"), F.max(length).alias("longest")).filter("rows > 1").collect()
    found = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    for kind in sorted(kinds):
        alike = good.filter(F.size("embedding") == kind.components)
        found = found.union(_nearest_alike(alike, is_query, k, recall, kind.rows, kind.longest, sample_rows,
                                           calibration_queries))
    return found


def _nearest_alike(good: DataFrame, is_query, k: int, recall: float, rows: int, longest: float, sample_rows: int,
                   calibration_queries: int) -> DataFrame:
    """`nearest` for vectors with equally many components, of which there are `rows`."""
    depth = levels_for(rows)
    sample_rows = max(sample_rows, SAMPLE_A_LEAF * BRANCHES**depth)
    drawn = good.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).toPandas()
    tree = fit_tree(lengthened(_matrix(drawn["embedding"]), longest), depth)

    @F.pandas_udf("int")
    def leaf(column: pd.Series) -> pd.Series:
        return pd.Series(leaf_of(lengthened(_matrix(column), longest), tree)) if len(column) else pd.Series([], dtype=int)

    copy = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    filed = materialize(good.withColumn("copy", copy).filter(F.col("copy") <= k + 1)
                        .select("vec_id", "embedding", leaf("embedding").alias("leaf")), "filed-vectors")
    queries = good.filter(is_query)
    trial = queries.orderBy(F.xxhash64("vec_id", F.lit(1)), "vec_id").limit(calibration_queries).toPandas()
    visits = calibrated_visits(filed, longest, tree, trial["vec_id"].to_numpy(),
                               _matrix(trial["embedding"]) if len(trial) else np.zeros((0, 1)), k, recall)

    sizes = np.zeros(BRANCHES**depth, dtype=np.int64)
    for row in filed.groupBy("leaf").agg(F.count(F.lit(1)).alias("n")).collect():
        sizes[row.leaf] = row.n

    @F.pandas_udf("array<int>")
    def bins(column: pd.Series) -> pd.Series:
        # One more than wanted, as a query may be filed there itself.
        return pd.Series([best_bins(q, longest, tree, visits, sizes, k + 1) for q in column])

    # Leaves and the queries that open them meet as packed rows, so that a full leaf is many small units of work.
    def packed(rows: DataFrame, name: str) -> DataFrame:
        # One row for each leaf, 4096 at most.
        chunks = rows.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / CHUNK_ROWS).alias("chunks"))
        return (rows.join(F.broadcast(chunks), "leaf").withColumn("chunk", F.pmod(F.xxhash64("vec_id"), "chunks"))
                .groupBy("leaf", "chunk").agg(F.collect_list(F.struct("vec_id", "embedding")).alias(name))
                .select("leaf", name))

    opened = materialize(queries.select("vec_id", "embedding", F.explode(bins("embedding")).alias("leaf")),
                         "opened-leaves")
    pairs = packed(filed, "own").join(packed(opened, "asking"), "leaf").select("own", "asking")

    def search(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in parts:
            for own, asking in zip(rows["own"], rows["asking"]):
                ids, asked = (np.array([r["vec_id"] for r in side]) for side in (own, asking))
                x, q = (_matrix([r["embedding"] for r in side]) for side in (own, asking))
                found = list(_top(q, x, ids, asked, k))
                yield pd.DataFrame({"query_id": np.repeat(asked, [len(i) for _, i, _ in found]),
                                    "vec_id": np.concatenate([i for _, i, _ in found]),
                                    "score": np.concatenate([s for _, _, s in found])})

    found = pairs.mapInPandas(search, "query_id long, vec_id long, score double")
    return _ranked(found, k).select("query_id", "rank", "vec_id", "score")
