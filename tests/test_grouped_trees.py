"""Trees grown together against trees grown one by one in plain Python."""

from __future__ import annotations

from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from railprobe.operators.grouped_trees import fit_trees, predict_with_trees, score_per_group

FEATURES = ["a", "b"]


def matches(labels):
    return sum(n * n for n in Counter(labels).values()) / len(labels)


def plain_tree(rows, depth, min_leaf):
    """A function from a feature pair to a label; `rows` holds (a, b, label)."""
    labels = [r[2] for r in rows]
    best = None
    for f in range(2):
        for edge in sorted({r[f] for r in rows}):
            left, right = ([r[2] for r in rows if (r[f] > edge) == side] for side in (False, True))
            if min(len(left), len(right)) >= min_leaf:
                gain = round(matches(left) + matches(right) - matches(labels), 6)
                if gain > 0 and (best is None or gain > best[0]):
                    best = (gain, f, edge)
    if depth == 0 or best is None:
        vote = min(Counter(labels).items(), key=lambda x: (-x[1], x[0]))[0]
        return lambda x: vote
    _, f, edge = best
    left = plain_tree([r for r in rows if r[f] <= edge], depth - 1, min_leaf)
    right = plain_tree([r for r in rows if r[f] > edge], depth - 1, min_leaf)
    return lambda x: right(x) if x[f] > edge else left(x)


def made_rows(spark):
    draw = np.random.default_rng(8)
    rows = []
    for g, n in (("big", 900), ("small", 60), ("one", 1)):
        for _ in range(n):
            a, b = int(draw.integers(6)), int(draw.integers(5))
            label = "xyz"[(a > 2) + (b > a)] if draw.random() < 0.8 else "xyz"[draw.integers(3)]
            rows.append((g, a, b, label, bool(draw.random() < 0.3) and g != "one"))
    rows += [("only test", 1, 1, "x", True), ("big", None, 1, "x", False), ("big", 1, 1, None, False)]
    return spark.createDataFrame(rows, "g string, a int, b int, label string, is_test boolean")


def test_trees_equal_single_ones(spark):
    rows = made_rows(spark)
    trees = fit_trees(rows.filter("NOT is_test"), "g", FEATURES, "label", max_depth=3, min_leaf=4)
    asked = rows.select("g", *FEATURES).dropna().distinct()
    told = predict_with_trees(asked, trees, "g", FEATURES, max_depth=3).collect()
    train: dict = {}
    for r in rows.filter("NOT is_test").dropna().collect():
        train.setdefault(r.g, []).append((r.a, r.b, r.label))
    plain = {g: plain_tree(own, 3, 4) for g, own in train.items()}
    assert {r.g for r in told} == {"big", "small", "one", "only test"}
    for r in told:
        assert r.prediction == (plain[r.g]((r.a, r.b)) if r.g in plain else None)


def test_scores_per_group(spark):
    rows = made_rows(spark).dropna()
    scores = {r.g: r for r in score_per_group(rows, ["g"], FEATURES, "label").collect()}
    assert scores["big"].score > 0.6 and scores["big"].records == 900
    assert scores["one"].score is None and scores["only test"].score is None
    assert score_per_group(rows.limit(0), ["g"], FEATURES, "label").count() == 0


def test_deep_groups_need_no_more_levels(spark):
    """A third of all rows in one group, and many groups of one row."""
    rows = spark.range(3000).select(
        F.when(F.col("id") < 1000, F.lit("hot")).otherwise(F.concat(F.lit("g"), "id")).alias("g"),
        (F.col("id") % 7).alias("a"), F.lit(0).alias("b"), F.when(F.col("id") % 7 > 3, "x").otherwise("y").alias("label"))
    trees = fit_trees(rows, "g", FEATURES, "label", max_depth=2)
    assert trees.count() == 2001
    told = predict_with_trees(rows, trees, "g", FEATURES, max_depth=2)
    assert told.filter("prediction != label").count() == 0
