"""A yes-or-no decision tree for every label, all grown together.

The trees learn from train rows counted by bins and label (see `binned_trees`),
packed into blocks that stay spread over the cluster. A pass over them counts a
level of all trees at once, so the number of jobs depends on the depth alone.

As in trees of `pyspark.ml`, bins are categories: a split puts those with the
fewest rows of the tree's own label on the left, whatever their order.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railprobe.operators.binned_trees import MAX_BINS, fit_bins
from railprobe.operators.descent import numeric_blocks, total
from railprobe.session import broadcast_if_small, materialize


@dataclass
class YesNoTrees:
    """A row for each tree and a column for each node; the children of node i are 2 i and 2 i + 1."""
    feature: np.ndarray  # -1 in a leaf
    right: np.ndarray  # for each bin, whether it goes right
    yes: np.ndarray

    def leaves(self, bins: np.ndarray, levels: int) -> np.ndarray:
        """The node that each row of `bins` reaches in every tree after so many levels."""
        trees, rows = np.arange(len(self.feature))[:, None], np.arange(len(bins))
        node = np.ones((len(self.feature), len(bins)), np.int64)
        for _ in range(levels):
            feature = self.feature[trees, node]
            right = self.right[trees, node, bins[rows, feature]]
            node = np.where(feature < 0, node, 2 * node + right)
        return node


def _gini(yes: np.ndarray, n: np.ndarray) -> np.ndarray:
    # Written as `pyspark.ml` does, so that rounding breaks ties alike.
    n_or_1 = np.maximum(n, 1)
    return 1 - ((n - yes) / n_or_1) ** 2 - (yes / n_or_1) ** 2


def grow(counts: DataFrame, cols: list[str], label: str, labels: list[str], max_depth: int) -> YesNoTrees:
    """Gini trees that tell each of `labels` from all others; `counts` has bins, a label and the number of rows, `_n`."""
    shape = (len(labels), 2 ** (max_depth + 1))
    trees = YesNoTrees(np.full(shape, -1), np.ones((*shape, MAX_BINS), bool), np.zeros(shape, bool))
    blocks = numeric_blocks(counts, [*cols, "_n"], label, labels)
    for level in range(max_depth):
        width = 2 ** level

        def count(x, y):
            bins, n = x[:, :-1].astype(np.int64), x[:, -1]
            node = trees.leaves(bins, level) - width
            open_ = node >= 0  # others have ended in a leaf above
            place = (np.arange(len(labels))[:, None] * width + np.maximum(node, 0)) * MAX_BINS
            own = (y, np.arange(len(y)))
            size = len(labels) * width * MAX_BINS
            return np.array([[np.bincount((place + b).ravel(), (open_ * n).ravel(), size),
                              np.bincount(place[own] + b, open_[own] * n, size)] for b in bins.T])

        found = total(blocks, count).reshape(len(cols), 2, len(labels), width, MAX_BINS)
        # (tree, node, feature, bin), so that equal gains go to the first feature and split
        all_, own = found.transpose(1, 2, 3, 0, 4)
        order = np.where(all_ > 0, own, np.inf).argsort(axis=-1, kind="stable")
        left, left_yes = (np.take_along_axis(part, order, axis=-1).cumsum(axis=-1) for part in (all_, own))
        n, yes = left[..., -1:], left_yes[..., -1:]
        right, right_yes = n - left, yes - left_yes
        gain = (_gini(yes, n) - left / np.maximum(n, 1) * _gini(left_yes, left)
                - right / np.maximum(n, 1) * _gini(right_yes, right))
        gain[(left == 0) | (right == 0)] = 0
        gain = gain.reshape(len(labels), width, -1)
        best = gain.argmax(axis=-1)
        for tree, node in zip(*np.nonzero(gain.max(axis=-1) > 0)):
            at = divmod(int(best[tree, node]), MAX_BINS)
            here = width + node
            trees.feature[tree, here] = at[0]
            trees.right[tree, here, order[tree, node, at[0], :at[1] + 1]] = False
            trees.yes[tree, 2 * here] = 2 * left_yes[tree, node][at] > left[tree, node][at]
            trees.yes[tree, 2 * here + 1] = 2 * right_yes[tree, node][at] > right[tree, node][at]
        if level == 0:
            trees.yes[:, 1] = 2 * yes[:, 0, 0, 0] > n[:, 0, 0, 0]
    blocks.unpersist()
    return trees


def list_labels(train: DataFrame, test: DataFrame, features: list[str], label: str, labels: list[str],
                keep: list[str], max_depth: int = 5, out: str = "shortlist") -> DataFrame:
    """`keep` of every test row, with `out`: those of `labels` whose tree says yes, ascending, maybe none.

    Rows with the same bins have the same list, so the trees are asked once for each combination of bins.
    """
    if train.isEmpty():
        return test.select(*keep, F.array().cast("array<string>").alias(out))
    bins = fit_bins(train, features)
    cols = bins.getOutputCols()
    names = np.array(sorted(labels), object)
    counts = bins.transform(train).groupBy(*cols, label).agg(F.count(F.lit(1)).alias("_n"))
    trees = grow(counts, cols, label, list(names), max_depth)

    @F.pandas_udf("array<string>")
    def listed(rows: pd.DataFrame) -> pd.Series:
        node = trees.leaves(rows.to_numpy(np.int64), max_depth)
        says = trees.yes[np.arange(len(names))[:, None], node]
        return pd.Series([list(names[own]) for own in says.T])

    binned = bins.transform(test)
    asked = materialize(binned.select(*cols).distinct(), "bins")
    lists = broadcast_if_small(asked.select(*cols, listed(F.struct(*cols)).alias(out)))
    return binned.select(*keep, *cols).join(lists, cols).select(*keep, out)
