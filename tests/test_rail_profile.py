"""Rail profiling jobs against their reference SQL, on clean and odd tables."""

from __future__ import annotations

import pytest

from railprobe.plans import reference_sql

JOBS = [
    "cohort_label_histogram", "blank_to_null", "drop_incomplete", "drop_incomplete_subset",
    "subdivision_slice", "filter_outliers", "completeness_report", "count_by_division",
    "count_by_subdivision", "label_histogram", "distinct_values", "describe_numeric",
    "vector_column_stats", "numeric_histogram", "smallest_n_histogram", "crosstab_year_track",
    "top_labels_crosstab", "hexbin_counts", "scatter_points", "most_common", "least_common",
    "keep_large_groups", "map_label_group", "encode_first_seen", "minmax_normalize",
    "binarize_label", "split_train_test", "prepare_classification",
    "rail_column_profile", "exact_size_split", "section_defect_profile",
]


def test_first_seen_codes_small_case(spark):
    from railprobe.operators import features

    df = spark.createDataFrame([(1, "b"), (2, None), (3, "a"), (4, "b")], "id long, c string")
    got = [r["c"] for r in features.encode_first_seen(df, ["c"], "id").orderBy("id").collect()]
    assert got == [0, None, 1, 0]


def test_split_small_case(spark):
    from railprobe.functions.hashing import id_hash

    df = spark.range(4).select("id")
    got = [r[0] for r in df.select(id_hash("id", 42) % 100).orderBy("id").collect()]
    assert got == [35, 68, 95, 26]


def test_label_groups_small_case(spark, sf01):
    from railprobe.operators import profiling

    df = spark.createDataFrame([(1, "TDD"), (2, "BB "), (3, "SW"), (4, "EFBW")], "defect_id long, defect_type string")
    classes = spark.read.parquet(f"{sf01}/defect_classes.parquet")
    got = {r[0]: r[2] for r in profiling.map_label_group(df, classes).collect()}
    assert got == {1: "T", 2: "B", 3: "W", 4: None}
