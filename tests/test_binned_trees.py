"""Trees that learn from counted cells."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import functions as F

from railprobe.operators import models
from railprobe.operators.binned_trees import predict_with_deep_tree
from railprobe.operators.yes_no_trees import list_labels
from railprobe.plans import rail_models


def noisy_rows(spark, n: int):
    """Labels that follow a chequered pattern in four of five rows."""
    draw = np.random.default_rng(4)
    a, b = draw.integers(0, 20, n), draw.integers(0, 20, n)
    label = np.where(draw.random(n) < 0.8, (a // 5 + b // 5) % 3, draw.integers(0, 3, n))
    rows = [(i, float(x), float(y), "xyz"[k], i % 4 == 0) for i, (x, y, k) in enumerate(zip(a, b, label))]
    return spark.createDataFrame(rows, "id int, a double, b double, label string, is_test boolean")


def test_a_deep_tree_knows_every_cell_however_it_is_grown(spark, monkeypatch):
    """No fit holds more than a few levels, whether one task or many parts grow the tree."""
    depths, fit = [], DecisionTreeClassifier.fit
    monkeypatch.setattr(DecisionTreeClassifier, "fit", lambda tree, df: depths.append(tree.getMaxDepth()) or fit(tree, df))
    rows = noisy_rows(spark, 4000).cache()
    train, test = rows.filter("NOT is_test"), rows.filter("is_test")
    votes = {}
    for r in train.groupBy("a", "b", "label").count().collect():
        votes.setdefault((r.a, r.b), {})[r.label] = r["count"]
    for task_cells in ((20_000, 20_000), (200, 200)):
        told = predict_with_deep_tree(train, test, ["a", "b"], "label", ["id", "a", "b"], 30, "y", task_cells).collect()
        assert sorted(r.id for r in told) == list(range(0, 4000, 4))
        for r in told:
            here = votes.get((r.a, r.b))
            if here and len(set(here.values())) == len(here) > 1:
                assert r.prediction == max(here, key=here.get)
                assert abs(r.score - here.get("y", 0) / sum(here.values())) < 1e-6
    assert depths and max(depths) <= 10
    # With three levels, a tree grown in one task tells what one does whose leaves are all too large for a task.
    small, large = ({(r.id, r.prediction) for r in predict_with_deep_tree(
        train, test, ["a", "b"], "label", ["id"], 3, "y", (n, n)).collect()} for n in (20_000, 1))
    assert small == large


def test_trees_of_all_classes_share_their_reading_of_the_rows(spark, monkeypatch):
    """Each class's tree learns from counted cells, far fewer than the rows."""
    learned, fit = [], DecisionTreeClassifier.fit
    monkeypatch.setattr(DecisionTreeClassifier, "fit", lambda tree, df: learned.append(df.count()) or fit(tree, df))
    rows = noisy_rows(spark, 6000).cache()
    fitted = models.fit_one_vs_rest(rows.filter("NOT is_test"), ["a", "b"], "label", ["x", "y", "z"], max_depth=8)
    assert len(learned) == 3 and max(learned) <= 2 * 20 * 20
    told = models.shortlist(rows.filter("is_test"), fitted, keep=["id", "label"])
    assert told.count() == 1500
    assert told.agg(F.avg(F.array_contains("shortlist", F.col("label")).cast("double"))).first()[0] > 0.7


def test_yes_no_trees_grow_together_and_list_what_single_trees_say(spark, monkeypatch):
    """Lists equal those of one Spark tree per label, without a fit for each label."""
    rows = noisy_rows(spark, 3000).cache()
    train, test, labels = rows.filter("NOT is_test"), rows.filter("is_test"), ["x", "y", "z"]
    single = models.shortlist(test, models.fit_one_vs_rest(train, ["a", "b"], "label", labels), keep=["id"])
    want = sorted((r.id, r.shortlist) for r in single.collect())
    monkeypatch.setattr(DecisionTreeClassifier, "fit", None)
    got = sorted((r.id, r.shortlist) for r in list_labels(train, test, ["a", "b"], "label", labels, ["id"]).collect())
    assert got == want and any(listed for _, listed in got)
    nothing = list_labels(train.limit(0), test, ["a", "b"], "label", [], ["id"])
    assert {tuple(r.shortlist) for r in nothing.collect()} == {()}


def test_preview_of_shortlists_fits_no_tree_for_a_single_type(spark, monkeypatch, tmp_path):
    draw = np.random.default_rng(5)
    rows = [(i, "ABC"[i % 3], float(10 * (i % 3) + draw.integers(0, 9)), 132.0, 20.0, 30.0) for i in range(300)]
    spark.createDataFrame(rows, "defect_id long, defect_type string, size double, weight double, mgt double, age double"
                          ).write.parquet(f"{tmp_path}/rail_defects.parquet")
    monkeypatch.setattr(DecisionTreeClassifier, "fit", None)
    told = rail_models.prediction_preview(spark, str(tmp_path)).collect()
    assert [r.n for r in told] == list(range(1, 21))
    assert all(r.shortlist_text == r.defect_type for r in told)
