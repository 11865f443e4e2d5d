"""Decision trees on counted cells, for tables of any length and trees of any size.

Each feature is cut into at most 32 bins at quantiles of the train rows, and rows
with the same bins are one cell with a count for each label. Trees read the cells.

A tree without a depth limit has about as many nodes as there are cells, too many
for one process. It is grown in parts: nodes with many cells are split by a
shallow tree of `pyspark.ml`, those with few are finished in one task each, which
also tells the labels of the cells that are asked for. The whole tree is never in
one place.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

import numpy as np
import pandas as pd
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railprobe.session import broadcast_if_small, materialize

MAX_BINS = 32
# Levels that a node with many cells is split by at once.
LEVELS_AT_ONCE = 10
# A node is finished in one task if it has at most a hundredth of all cells, within these bounds.
TASK_CELLS = (20_000, 1_000_000)
# Nodes split at the same time.
THREADS = 8


def fit_bins(train: DataFrame, features: list[str]) -> Bucketizer:
    """Cuts `features` into bins, the columns _b0, _b1, ...: one for each value if there are few, else at quantiles."""
    some = train.agg(*[F.approx_count_distinct(f) for f in features]).first()
    few = [f for f, n in zip(features, some) if n <= 2 * MAX_BINS]
    values = train.agg(*[F.collect_set(F.col(f).cast("double")).alias(f) for f in few]).first().asDict() if few else {}
    many = [f for f in features if len(values.get(f, range(MAX_BINS + 1))) > MAX_BINS]
    if many:
        shares = [i / (MAX_BINS - 1) for i in range(MAX_BINS)]
        values |= dict(zip(many, train.approxQuantile(many, shares, 0.001)))
    # A bin begins at each value but the smallest; a feature with one value has nothing to cut.
    edges = [sorted(set(values[f]))[1:] or [0.0] for f in features]
    return Bucketizer(splitsArray=[[-math.inf, *e, math.inf] for e in edges], inputCols=features,
                      outputCols=[f"_b{i}" for i in range(len(features))])


def split_labels(bins: np.ndarray, labels: np.ndarray, counts: np.ndarray, asked: np.ndarray, depth: int,
                 n_labels: int) -> np.ndarray:
    """For each row of `asked`, the share of each label in its leaf of a Gini tree with up to `depth` levels.

    `bins` and `asked` have a column of bin numbers for each feature.
    """
    shares = np.zeros((len(asked), n_labels), np.float32)
    first_bin = np.arange(bins.shape[1]) * MAX_BINS
    open_ = [(np.arange(len(bins)), np.arange(len(asked)), depth)]
    while open_:
        own, told, levels = open_.pop()
        seen, place = np.unique(labels[own], return_inverse=True)
        weights = counts[own]
        if levels and len(seen) > 1:
            cell = (bins[own] + first_bin) * len(seen) + place[:, None]
            left = np.bincount(cell.ravel(), np.repeat(weights, bins.shape[1]), bins.shape[1] * MAX_BINS * len(seen))
            left = left.reshape(bins.shape[1], MAX_BINS, len(seen)).cumsum(axis=1)
            right = left[:, -1:] - left
            n_left, n_right = left.sum(axis=2), right.sum(axis=2)
            # Two rows of the same side share a label most often after the best split.
            alike = (left ** 2).sum(axis=2) / np.maximum(n_left, 1) + (right ** 2).sum(axis=2) / np.maximum(n_right, 1)
            alike[(n_left == 0) | (n_right == 0)] = 0
            feature, edge = divmod(int(alike.argmax()), MAX_BINS)
            if alike[feature, edge] > (left[0, -1] ** 2).sum() / weights.sum() * (1 + 1e-12):
                goes, follows = bins[own, feature] > edge, asked[told, feature] > edge
                open_ += [(own[~goes], told[~follows], levels - 1), (own[goes], told[follows], levels - 1)]
                continue
        shares[np.ix_(told, seen)] = np.bincount(place, weights) / weights.sum()
    return shares


def _split_node(cells: DataFrame, cols: list[str], levels: int, node: str) -> DataFrame:
    """The cells of a node, dealt to the leaves of a shallow tree."""
    own = VectorAssembler(inputCols=cols, outputCol="_at").transform(cells.filter(F.col("_node") == node))
    tree = DecisionTreeClassifier(maxDepth=levels, maxBins=MAX_BINS, featuresCol="_at", labelCol="_label",
                                  weightCol="_n", leafCol="_leaf", seed=42).fit(own.filter("_n > 0"))
    leaf = F.concat("_node", F.lit("/"), F.col("_leaf").cast("int").cast("string"))
    return tree.transform(own).select(*cols, "_label", "_n", leaf.alias("_node"))


def _tell_by_votes(cells: DataFrame, cols: list[str], wanted: int | None) -> DataFrame:
    """The commonest label and the share of the label `wanted` in the node of every cell that is asked for."""
    votes = cells.filter("_n > 0").groupBy("_node", "_label").agg(F.sum("_n").alias("n"))
    of_it = F.sum(F.when(F.col("_label") == F.lit(wanted), F.col("n")).otherwise(0.0))
    nodes = votes.groupBy("_node").agg(F.min(F.struct((-F.col("n")).alias("n"), "_label"))["_label"].alias("_told"),
                                       (of_it / F.sum("n")).alias("score"))
    return cells.filter("_n = 0").join(broadcast_if_small(nodes), "_node").select(*cols, "_told", "score")


def predict_with_deep_tree(train: DataFrame, test: DataFrame, features: list[str], label: str, keep: list[str],
                           max_depth: int, positive: str | None = None,
                           task_cells: tuple[int, int] = TASK_CELLS) -> DataFrame:
    """`keep` of every test row, with `prediction`, the commonest label of its leaf (ties to the smaller), and
    `score`, the share of `positive` there.

    The tree learns from the train rows and has up to `max_depth` levels.
    """
    labels = sorted(r[0] for r in train.select(label).distinct().collect())
    bins = fit_bins(train, features)
    cols = bins.getOutputCols()
    whole = [F.col(c).cast("int").alias(c) for c in cols]
    place = F.array_position(F.array(*[F.lit(v) for v in labels]), F.col(label)) - 1
    learned = bins.transform(train).groupBy(*whole, place.cast("int").alias("_label")).agg(
        F.count(F.lit(1)).cast("double").alias("_n"))
    asked = bins.transform(test).select(*whole).distinct().select(*cols, F.lit(0).alias("_label"), F.lit(0.0).alias("_n"))
    cells = materialize(learned.unionByName(asked).withColumn("_node", F.lit("")), "tree-cells")
    most = min(max(cells.count() // 100, task_cells[0]), task_cells[1])
    wanted = labels.index(positive) if positive in labels else None

    def finish(levels: int):
        def tell(node: pd.DataFrame) -> pd.DataFrame:
            told = node["_n"].to_numpy() == 0
            at = node[cols].to_numpy(np.int64)
            known = node[~told]
            shares = split_labels(at[~told], known["_label"].to_numpy(), known["_n"].to_numpy(), at[told], levels, len(labels))
            out = node.loc[told, cols]
            return out.assign(_told=shares.argmax(axis=1), score=0.0 if wanted is None else shares[:, wanted].astype(float))
        return tell

    found = []
    depth = 0
    while True:
        large = [r["_node"] for r in cells.groupBy("_node").count().filter(F.col("count") > most).collect()]
        found.append(cells.filter(~F.col("_node").isin(large)).groupBy("_node").applyInPandas(
            finish(max_depth - depth), ", ".join(f"{c} int" for c in cols) + ", _told int, score double"))
        if not large:
            break
        levels = min(LEVELS_AT_ONCE, max_depth - depth)
        if not levels:
            found.append(_tell_by_votes(cells.filter(F.col("_node").isin(large)), cols, wanted))
            break
        with ThreadPoolExecutor(THREADS) as pool:
            parts = list(pool.map(partial(_split_node, cells, cols, levels), large))
        cells, depth = materialize(reduce(DataFrame.unionByName, parts), "tree-cells"), depth + levels
    answers = broadcast_if_small(reduce(DataFrame.unionByName, found))
    text = F.element_at(F.array(*[F.lit(v) for v in labels]), F.col("_told") + 1)
    return bins.transform(test).select(*keep, *whole).join(answers, cols, "left").select(
        *keep, text.alias("prediction"), "score")
