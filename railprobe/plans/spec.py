"""What the jobs know about the two inspection datasets.

The operators take column names and know nothing about railroads; this
spec holds the ids, labels, region keys, feature sets and bounds the
jobs pass to them.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class DatasetSpec:
    table: str
    id_col: str
    label: str
    region: tuple[str, ...]
    numeric: tuple[str, ...] = ()
    categorical: tuple[str, ...] = ()
    sparse: tuple[str, ...] = ()
    feature_sets: dict = field(default_factory=dict)


RAIL_SPEC = DatasetSpec(
    table="rail_defects",
    id_col="defect_id",
    label="defect_type",
    region=("division", "sub_division"),
    numeric=("milepost", "size", "rolled_year", "weight", "mgt", "age", "cum_mgt"),
    categorical=("side", "joint_weld", "track_type", "curve_tang"),
    # joint_weld is mostly missing, so completeness usually ignores it.
    sparse=("joint_weld",),
    feature_sets={
        "six": ("size", "weight", "mgt", "age", "track_type", "curve_tang"),
        "joint": ("size", "mgt", "joint_weld"),
        "four": ("size", "weight", "mgt", "age"),
        "three": ("size", "mgt", "age"),
    },
)

GEOMETRY_SPEC = DatasetSpec(
    table="geometry_exceptions",
    id_col="row_number",
    label="exception_type",
    region=("division", "subdivision"),
    feature_sets={"geometry": ("curve", "event", "frieght_mph_q", "track")},
)

# The vectors the clustering and vector statistics work on, in this order.
RAIL_VECTOR = ("size", "weight", "mgt", "age", "rolled_year", "cum_mgt")

# Split: a row is held out when md5('42:<id>') % 100 < 30.
SPLIT_SEED = 42
TEST_PERCENT = 30

# The division every geometry exception belongs to in the geometry export.
GEOMETRY_DIVISION = "MIDLAND"
