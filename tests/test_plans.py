"""Plan checks and edge inputs: jobs stay in the JVM, and operators accept empty tables."""

from __future__ import annotations

import pytest

from railprobe.operators import cleaning, evaluation, profiling
from railprobe.plans import geometry_profile, rail_profile

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

JOBS = [
    (rail_profile, "cohort_label_histogram"), (rail_profile, "keep_large_groups"), (rail_profile, "encode_first_seen"),
    (rail_profile, "crosstab_year_track"), (rail_profile, "describe_numeric"), (rail_profile, "hexbin_counts"),
    (rail_profile, "approx_column_distinct_count"), (geometry_profile, "column_profile"),
    (geometry_profile, "try_float"), (geometry_profile, "project_lambert"),
    (geometry_profile, "geometry_subdivision_similarity"),
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", JOBS)
def test_no_python_in_plan(spark, sf001, module, name):
    plan = _plan(getattr(module, name)(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_filters_reach_the_scan(spark, sf001):
    plan = _plan(rail_profile.filter_outliers(spark, sf001))
    assert "PushedFilters: [" in plan and "LessThan(size,1000.0)" in plan


def test_projection_is_pruned(spark, sf001):
    plan = _plan(rail_profile.count_by_division(spark, sf001))
    assert "ReadSchema: struct<division:string>" in plan


def test_operators_accept_empty_input(spark, sf001):
    rail = spark.read.parquet(f"{sf001}/rail_defects.parquet").limit(0)
    assert profiling.cohort_label_histogram(cleaning.clean_table(rail), "defect_type", {}).count() == 0
    columns = ["division", "side"]
    assert sorted(map(tuple, profiling.column_profile(rail, columns).collect())) == [(c, 0, None) for c in columns]
    assert sorted(map(tuple, profiling.column_distinct_count(rail, columns).collect())) == [(c, 0) for c in columns]
    assert profiling.describe_numeric(rail, ["size"]).first()["mean"] is None
    assert [r["n"] for r in profiling.numeric_histogram(rail, "age", 4).collect()] == [0, 0, 0, 0]
    assert profiling.hexbin_counts(rail, "size", "mgt").count() == 0
    assert profiling.crosstab_dense(rail, "rolled_year", "track_type").count() == 0
    assert profiling.most_common(rail, "defect_type").count() == 0
    assert profiling.completeness_report(rail).first()["fraction"] is None
    assert evaluation.shortlist_hit_rate(rail.selectExpr("defect_type", "array(defect_type) AS s"),
                                         "defect_type", "s").first()["rows"] == 0


def test_all_null_columns(spark):
    df = spark.createDataFrame([(None, None), (None, float("nan"))], "t string, x double")
    prof = {r["column"]: (r["distinct"], r["missing_fraction"]) for r in profiling.column_profile(df, ["t", "x"]).collect()}
    assert prof == {"t": (1, 1.0), "x": (1, 1.0)}
    assert profiling.describe_numeric(df, ["x"]).first()["missing"] == 2
    assert profiling.label_histogram(df, "t").collect()[0]["n"] == 2


def test_small_cases(spark):
    # Cells made up for the test: a tab before 'a ', and a single space.
    df = spark.createDataFrame([("\ta ",), (" ",)], "c string")
    assert [r[0] for r in cleaning.clean_table(df).collect()] == ["a", None]
    rows = spark.createDataFrame([(999.0, 99.0), (1000.0, 5.0), (5.0, 100.0), (5.0, None)], "size double, age double")
    assert [tuple(r) for r in cleaning.filter_outliers(rows.withColumn("mgt", rows.age)).select("size", "age").collect()] == [(999.0, 99.0)]
    values = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "v string")
    assert profiling.column_missing_fraction(values, ["v"]).first()["missing_fraction"] == 0.25
    assert profiling.column_distinct_count(values, ["v"]).first()["distinct"] == 3
    nums = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (None,)], "x double")
    d = profiling.describe_numeric(nums, ["x"]).first()
    assert (d["mean"], d["variance"], d["missing"]) == (2.0, 1.0, 1)
    hist = spark.createDataFrame([(0.0,), (5.0,), (10.0,)], "x double")
    assert [r["n"] for r in profiling.numeric_histogram(hist, "x", 2).collect()] == [1, 2]


@pytest.mark.parametrize("parts", [1, 7])
def test_same_result_after_repartition(spark, odd, parts):
    from railprobe.operators import features
    from tests.conftest import assert_same_rows, rows_of

    rail = spark.read.parquet(f"{odd}/rail_defects.parquet")
    moved = rail.repartition(parts)
    cases = [
        lambda df: profiling.column_profile(df, ["division", "sub_division", "defect_type", "size"]),
        lambda df: profiling.cohort_label_histogram(cleaning.clean_table(df), "defect_type", {}),
        lambda df: profiling.keep_large_groups(df, ["division", "sub_division"], 700).select("defect_id"),
        lambda df: features.encode_first_seen(df, ["side", "track_type"], "defect_id"),
        lambda df: profiling.top_labels_crosstab(df, "age", "defect_type", 5),
    ]
    for case in cases:
        assert_same_rows(rows_of(case(rail)), rows_of(case(moved)))


def test_cells_of_line_breaks_are_missing(spark):
    cells = spark.createDataFrame([("a", " x\n"), ("b", "\r\n"), ("c", "\f \t")], "id string, cell string")
    assert profiling.completeness_report(cells).first()["complete"] == 1
    assert [r.id for r in cleaning.drop_incomplete(cells).collect()] == ["a"]
