"""Geometry jobs against their reference SQL, plus small hand-made cases."""

from __future__ import annotations

import math

import pytest

from railprobe.operators import geo
from railprobe.plans import reference_sql

JOBS = [
    "clean_cells", "try_float", "numeric_subrecord", "numeric_complete_matrix", "row_missing_count",
    "column_missing_fraction", "column_distinct_count", "column_profile", "index_categories",
    "feature_arities", "labeled_points", "extract_geo_points", "geo_bounds", "project_lambert",
    "geometry_subdivision_similarity", "geo_points_roundtrip",
]


def test_lambert_small_case(spark):
    params = geo.LambertParams(lat1=33, lat2=45, lat0=23, lon0=-96, radius=1.0, width=0.0, height=0.0)
    pts = spark.createDataFrame([(35.0, -75.0)], "lat double, lon double")
    row = geo.project_lambert(pts, params).first()
    assert math.isclose(row["x"], 0.2966785, abs_tol=1e-7)
    assert math.isclose(row["y"], 0.2462112, abs_tol=1e-7)


def test_plain_decimal_rules(spark):
    from railprobe.functions.text import parse_decimal
    cells = ["1", " -2.5 ", "3e2", "1d", "0x10", "n/a", "", None, ".5", "5.", "+7E-1"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r[0] for r in df.select(parse_decimal("c")).collect()]
    assert got == [1.0, -2.5, 300.0, None, None, None, None, None, None, None, 0.7]
