"""Model, region and rule-evaluation jobs: SQL where exact, properties otherwise."""

from __future__ import annotations

import hashlib
import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from railprobe.functions.hashing import poisson_count
from railprobe.operators import descent, kmeans, knn, models, regions
from railprobe.plans import rail_models, reference_sql
from tests.conftest import assert_matches_sql, rows_of


def test_knn_matches_brute_force_sql(spark, sf001):
    assert_matches_sql(rail_models.knn_classify(spark, sf001), reference_sql("knn_classify"), sf001)


def test_chi2_small_case(spark):
    df = spark.createDataFrame([("a", "x")] * 3 + [("a", "y")] + [("b", "x"), ("b", "y"), ("b", "z"), ("b", "z")],
                               "r string, label string")
    pairs = regions.region_chi2_distance(df, ["r"], "label", normalize=False).collect()
    assert len(pairs) == 1 and math.isclose(pairs[0]["distance"], 3.0)


def test_merge_small_case(spark):
    numbered = spark.createDataFrame([(0, "a"), (1, "b"), (2, "c")], "rid int, r string")
    pairs = spark.createDataFrame([(0, 1, 1.0), (1, 2, 1.0), (0, 2, 9.0)], "rid_a int, rid_b int, distance double")
    out = regions.merge_similar_regions(numbered, pairs, ["r"], 2.0).collect()
    assert {r["r"]: r["group_r"] for r in out} == {"a": "a", "b": "a", "c": "a"}


def test_tree_and_forest_beat_majority(spark, sf01):
    rows = rail_models.model_rows(spark, sf01, rail_models.SIX)
    train = rows.filter(~F.col("is_test"))
    top = train.groupBy("defect_type").count().orderBy(F.desc("count"), "defect_type").first()["defect_type"]
    test = rows.filter("is_test")
    base = test.agg(F.avg((F.col("defect_type") == top).cast("double"))).first()[0]
    for job in (rail_models.tree_continuous, rail_models.random_forest):
        scored = job(spark, sf01)
        acc = scored.agg(F.avg((F.col("defect_type") == F.col("prediction")).cast("double"))).first()[0]
        assert acc > base
        seen = {r[0] for r in train.select("defect_type").distinct().collect()}
        assert {r[0] for r in scored.select("prediction").distinct().collect()} <= seen
        assert scored.count() == test.count()


def test_split_is_disjoint_and_stable(spark, odd):
    rows = rail_models.model_rows(spark, odd, rail_models.FOUR)
    sides = rows.groupBy("defect_id").agg(F.count_distinct("is_test").alias("k"))
    assert sides.filter("k > 1").count() == 0


def test_one_vs_rest_scores(spark, sf01):
    out = {r["defect_type"]: r["score"] for r in rail_models.one_vs_rest_trees(spark, sf01).collect()}
    test = rail_models.model_rows(spark, sf01, rail_models.FOUR).filter("is_test")
    n = test.count()
    counts = {r[0]: r[1] for r in test.groupBy("defect_type").count().collect()}
    for label, score in out.items():
        share = max(counts.get(label, 0), n - counts.get(label, 0)) / n
        assert 0.0 <= score <= 1.0 and score >= share - 0.05


def test_shortlist_outputs_agree(spark, sf01):
    sl = rail_models.defect_shortlist(spark, sf01).cache()
    rows = sl.collect()
    assert all(r["shortlist"] == sorted(set(r["shortlist"])) for r in rows)
    assert all(r["hit"] == (r["defect_type"] in r["shortlist"]) for r in rows)
    rate = rail_models.shortlist_hit_rate(spark, sf01).first()
    assert rate["rows"] == len(rows) and rate["hits"] == sum(r["hit"] for r in rows)
    preview = rail_models.prediction_preview(spark, sf01).collect()
    first = sorted(rows, key=lambda r: r["defect_id"])[:20]
    assert [p["n"] for p in preview] == list(range(1, 21))
    assert [p["defect_id"] for p in preview] == [r["defect_id"] for r in first]


def test_score_histogram_sums_to_test_rows(spark, sf01):
    hist = rail_models.score_histogram(spark, sf01).collect()
    n = rail_models.model_rows(spark, sf01, rail_models.FOUR).filter("is_test").count()
    assert [r["bin"] for r in hist] == list(range(10)) and sum(r["n"] for r in hist) == n


def test_hierarchy_routes_by_predicted_group(spark, sf01):
    pred = rail_models.hierarchical_defect_classifier(spark, sf01)
    classes = {r["defect_type"]: r["defect_group"] for r in
               spark.read.parquet(f"{sf01}/defect_classes.parquet").collect()}
    for r in pred.collect():
        assert classes.get(r["predicted_type"]) == r["predicted_group"]
        assert r["correct"] == (r["predicted_type"] == r["defect_type"])


def test_model_roundtrip_identical(spark, sf01):
    rows = rail_models.model_roundtrip(spark, sf01).collect()
    assert rows and all(r["before"] == r["after"] for r in rows)


def test_kmeans_keeps_cheapest_run(spark, sf01):
    out = rail_models.kmeans_clusters(spark, sf01, runs=3)
    costs = [r["cost"] for r in out["runs"].collect()]
    cost = out["cost"].first()
    assert math.isclose(cost["sum_squared"], min(costs), rel_tol=1e-6)
    centres = [r["centre"] for r in out["centres"].orderBy("cluster").collect()]
    got = out["assignments"].join(
        spark.read.parquet(f"{sf01}/rail_defects.parquet"), "defect_id").select(
        "cluster", "distance", *rail_models.NUMERIC_COLUMNS).limit(300).collect()
    for r in got:
        d = [math.dist([r[c] for c in rail_models.NUMERIC_COLUMNS], c) for c in centres]
        assert math.isclose(r["distance"], min(d), rel_tol=1e-9) and r["cluster"] == d.index(min(d))


def test_kmeans_runs_follow_a_plain_version(spark):
    draw = np.random.default_rng(2)
    x = np.round(draw.normal(size=(400, 2)) + draw.choice([0, 8, 16], 400)[:, None], 1)
    x[200:300] = x[200]  # one very common vector
    df = spark.createDataFrame([tuple(map(float, r)) for r in x], "a double, b double")
    for run in kmeans.kmeans_runs(df, ["a", "b"], k=3, max_iter=50, runs=4):
        centres = np.array(run.centres)
        apart = ((x[:, None] - centres) ** 2).sum(axis=2)
        near = apart.argmin(axis=1)
        assert run.sizes == np.bincount(near, minlength=3).tolist() and math.isclose(run.cost, apart.min(axis=1).sum())
        assert np.allclose(centres, [x[near == j].mean(axis=0) for j in range(3)], atol=1e-3)
    assert [len(r.centres) for r in kmeans.kmeans_runs(df.limit(0), ["a", "b"], runs=2)] == [0, 0]
    assert kmeans.kmeans_runs(df.limit(1), ["a", "b"], runs=1)[0].sizes == [1]


def test_curved_svm_separates_rings(spark):
    draw = np.random.default_rng(3)
    rows = []
    for i in range(600):
        angle, radius = draw.uniform(0, 2 * np.pi), (1.0 if i % 2 else 3.0) + draw.normal(0, 0.2)
        rows.append((i, "inner" if i % 2 else "outer", radius * math.cos(angle), radius * math.sin(angle), 5.0))
    df = spark.createDataFrame(rows, "id int, kind string, x double, y double, constant double")
    train, test = df.filter("id < 400"), df.filter("id >= 400")
    right = {}
    for fit in (models.linear_svm_one_vs_rest, models.curved_svm_one_vs_rest):
        out = fit(train, test, ["x", "y", "constant"], "kind", ["id", "kind"]).collect()
        right[fit] = np.mean([r["kind"] == r["prediction"] for r in out])
        assert len(out) == 200
    assert right[models.linear_svm_one_vs_rest] < 0.8 and right[models.curved_svm_one_vs_rest] > 0.97


def test_passes_do_not_grow_with_labels(spark, monkeypatch):
    """All labels learn from the same passes, and few labels as well as many are told apart."""
    draw, passes, whole = np.random.default_rng(5), [], descent.total
    monkeypatch.setattr(descent, "total", lambda *args: passes.append(1) or whole(*args))
    needed = []
    for labels in (3, 12):
        rows = []
        for i in range(100 * labels):
            angle = 2 * np.pi * (i % labels) / labels
            rows.append((i, f"t{i % labels:02}", 9 * math.cos(angle) + draw.normal(0, 0.1), 9 * math.sin(angle) + draw.normal(0, 0.1)))
        df = spark.createDataFrame(rows, "id int, kind string, x double, y double")
        passes.clear()
        out = models.linear_svm_one_vs_rest(df, df, ["x", "y"], "kind", ["id", "kind"], max_iter=10, reg=1e-3)
        needed.append(len(passes))
        assert out.count() == len(rows) and (labels > 3 or out.filter("kind != prediction").count() == 0)
    assert needed[1] < 2 * needed[0] + 20


def test_long_tables_need_few_whole_passes_for_the_same_borders(spark, monkeypatch):
    draw, passes, whole, borders = np.random.default_rng(6), [], descent.total, []
    rows = [(f"t{i % 3}", *map(float, draw.normal(size=2) + (2 * (i % 3), i % 2))) for i in range(4000)]
    df = spark.createDataFrame(rows, "kind string, x double, y double")
    blocks = descent.numeric_blocks(df, ["x", "y"], "kind", ["t0", "t1", "t2"])
    monkeypatch.setattr(descent, "total", lambda part, of_block: passes.append(part is blocks) or whole(part, of_block))
    needed = []
    for first_rows in (4000, 500):
        monkeypatch.setattr(descent, "FIRST_ROWS", first_rows)
        passes.clear()
        borders.append(np.vstack(descent.svm_borders(blocks, lambda x: x, 3, 100, 0.01)))
        needed.append(sum(passes))
    assert needed[1] < needed[0]
    assert np.allclose(*borders, atol=0.02)


def test_all_train_rows_are_shuffled_once(spark, capsys):
    train = spark.createDataFrame([(0, 1.0, i // 2, "a", 1) for i in range(8)], "key int, x0 double, id long, label string, w long")
    found = knn.collapse_train(train, 3)
    assert [r["id"] for r in found.first()["entries"]] == [0, 0, 1]
    found.explain()
    # The second shuffle has what is left of each vector.
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2


def test_per_group_trees_report_every_group(spark, sf01):
    out = rows_of(rail_models.tree_per_division(spark, sf01))
    divisions = {r[0] for r in spark.read.parquet(f"{sf01}/rail_defects.parquet").select(
        F.trim("division")).distinct().collect()}
    assert {r[0] for r in out} == divisions
    assert all(r[2] is None or 0 <= r[2] <= 1 for r in out)
    sub = rows_of(rail_models.tree_per_subdivision(spark, sf01))
    assert sub and all(r[2] >= 700 for r in sub)


def _poisson(u: float, mean: float, max_count: int = 12) -> int:
    cdf, p = 0.0, math.exp(-mean)
    for k in range(max_count):
        cdf += p
        if u < cdf:
            return k
        p *= mean / (k + 1)
    return max_count


def test_bagged_knn_matches_brute_force(spark, sf001):
    rows = rail_models.model_rows(spark, sf001, rail_models.FOUR)
    got = {(r[0]): r[2] for r in rail_models.bagged_knn(spark, sf001).collect()}
    train = [r.asDict() for r in rows.filter(~F.col("is_test")).collect()]
    test = [r.asDict() for r in rows.filter("is_test").collect()]
    bags = knn.bag_features(rail_models.FOUR, 10, 42)
    shares = defaultdict(lambda: defaultdict(float))
    for b, feats in enumerate(bags):
        drawn = []
        for r in train:
            h = int(hashlib.md5(f"42:bag{b}:{r['defect_id']}".encode()).hexdigest()[:8], 16)
            w = _poisson(h / float(1 << 32), 0.5)
            drawn += [r] * w
        for t in test:
            near = sorted(drawn, key=lambda r: (math.sqrt(sum((t[f] - r[f]) * (t[f] - r[f]) for f in feats)),
                                                r["defect_id"]))[:5]
            for label, n in Counter(r["defect_type"] for r in near).items():
                shares[t["defect_id"]][label] += n / len(near) / 10
    for t in test:
        s = shares[t["defect_id"]]
        want = sorted(s.items(), key=lambda kv: (-round(kv[1], 12), kv[0]))[0][0]
        assert got[t["defect_id"]] == want


def test_poisson_thresholds(spark):
    us = [0.0, 0.3, 0.6, 0.61, 0.9, 0.95, 0.99, 0.999]
    df = spark.createDataFrame([(u,) for u in us], "u double")
    got = [r[0] for r in df.select(poisson_count(F.col("u"), 0.5)).collect()]
    assert got == [_poisson(u, 0.5) for u in us]
