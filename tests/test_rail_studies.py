"""Studies and required side tables of the model jobs, checked by properties."""

from __future__ import annotations

import glob
import math
from collections import Counter

from railprobe.operators import evaluation, models, profiling
from railprobe.plans import geometry_profile, rail_models
from railprobe.session import checkpoint_root


def newest(spark, name: str):
    """The table with this name that was written last."""
    root = checkpoint_root(spark).removeprefix("file:")
    return spark.read.parquet(max(glob.glob(f"{root}/{name}-????????????"), key=lambda p: glob.os.stat(p).st_mtime_ns))


def test_side_tables_are_written(spark, sf001):
    pred = rail_models.hierarchical_defect_classifier(spark, sf001).collect()
    right = sum(r["correct"] for r in pred) / len(pred)
    assert math.isclose(newest(spark, "hierarchy-accuracy").first()["accuracy"], right)
    pairs = Counter((r["defect_group"], r["predicted_group"]) for r in pred)
    assert all(pairs[r["actual"], r["predicted"]] == r["n"] for r in newest(spark, "hierarchy-group-confusion").collect())
    first = sorted(r["defect_id"] for r in pred)[:20]
    assert [r["defect_id"] for r in newest(spark, "hierarchy-preview").orderBy("n").collect()] == first

    listed = rail_models.defect_shortlist(spark, sf001).collect()
    assert newest(spark, "shortlist-hit-rate").first()["hits"] == sum(r["hit"] for r in listed)
    for r in newest(spark, "shortlist-type-accuracy").collect():
        right = sum((r["defect_type"] in x["shortlist"]) == (r["defect_type"] == x["defect_type"]) for x in listed)
        assert math.isclose(r["score"], right / len(listed))

    matrix = geometry_profile.numeric_complete_matrix(spark, sf001).first()
    assert newest(spark, "numeric-columns").count() == len(matrix["values"])


def test_merged_regions_and_their_members(spark, sf001):
    groups = {(r[0], r[1]): (r[2], r[3]) for r in rail_models.merge_similar_regions(spark, sf001).collect()}
    distance = {(r[0:2], r[2:4]): r[4] for r in rail_models.region_chi2_distance(spark, sf001).collect()}
    seen = []
    for r in rail_models.region_group_members(spark, sf001).collect():
        members = [tuple(m) for m in r["members"]]
        assert members == sorted(members) and r["regions"] == len(members)
        assert members[0] == (r["group_division"], r["group_sub_division"])
        assert all(groups[m] == members[0] for m in members)
        far = max([d for (a, b), d in distance.items() if a in members and b in members], default=0.0)
        assert math.isclose(r["max_distance"], far, rel_tol=1e-9)
        seen += members
    assert sorted(seen) == sorted(groups)


def test_super_class_confusion(spark, sf01):
    out = rail_models.hierarchy_group_confusion(spark, sf01).collect()
    assert sorted((r[0], r[1]) for r in out) == [(a, b) for a in "BTW" for b in "BTW"]
    true = Counter()
    for r in out:
        true[r[0]] += r["n"]
    right = sum(r["n"] for r in out if r[0] == r[1])
    assert right / sum(true.values()) >= max(true.values()) / sum(true.values()) - 0.05


def test_group_with_one_label(spark):
    rows = spark.createDataFrame([("g", float(i), "x" if i < 8 else "y", i >= 6) for i in range(10)],
                                 "g string, v double, label string, is_test boolean")
    found = models.fit_per_group(rows, ["g"], ["v"], "label", models.decision_tree(3))
    assert [(r.records, r.test_rows, r.classes, r.score) for r in found] == [(10, 4, 2, 0.5)]


def test_summary_of_an_empty_table(spark):
    out = profiling.column_summary(spark.createDataFrame([], "a string, b double"), ["a", "b"]).collect()
    assert sorted(tuple(r) for r in out) == [("a", 0, None), ("b", 0, None)]


def test_rescaled_scores(spark):
    df = spark.createDataFrame([(-2.0,), (0.0,), (2.0,)], "score double")
    assert [r[0] for r in evaluation.rescale(df, "score").orderBy("score").collect()] == [0.0, 0.5, 1.0]
    assert [r[0] for r in evaluation.rescale(df.limit(1), "score").collect()] == [0.0]
