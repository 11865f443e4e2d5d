"""Ingest and export jobs for rail defect records: workbook uploads converted
once, CSV export with a row-number column, LIBSVM lines, and the running
label count stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from railprobe.functions.text import clean_text
from railprobe.operators import features
from railprobe.plans.spec import RAIL_SPEC
from railprobe.session import materialize, scratch_path
from railprobe.sources import csv_sink, libsvm, workbooks
from railprobe.sources.tables import RAIL, WORKBOOKS, read_table, stream_path
from railprobe.streaming import label_counts

# The rail columns of a workbook, in header order, as named after conversion.
WORKBOOK_COLUMNS = ["division", "sub_division", "prefix", "milepost", "track_type", "track_code", "side",
                    "defect_type", "size", "date_found", "car_name", "prepared_by", "curve_tang", "road_master",
                    "joint_weld", "rolled_year", "mill", "weight", "mgt", "age", "cum_mgt"]
WORKBOOK_NUMERIC = ["milepost", "size", "rolled_year", "weight", "mgt", "age", "cum_mgt"]


def workbook_ingest_once(spark: SparkSession, data_dir: str, target: str | None = None,
                         checkpoint: str | None = None) -> DataFrame:
    """Convert every uploaded workbook's Sheet1 into one typed table, once.

    With the same `target` and `checkpoint`, later runs and restarts convert
    only new uploads; by default both are new folders under the checkpoint root.
    """
    target = target or scratch_path(spark, "workbooks")
    checkpoint = checkpoint or f"{target}/_stream"
    return workbooks.ingest_workbooks_once(spark, stream_path(data_dir, WORKBOOKS), target, checkpoint,
                                           WORKBOOK_COLUMNS, WORKBOOK_NUMERIC)


def load_rail_csv(spark: SparkSession, path: str) -> DataFrame:
    """A folder of converted rail defect CSV files as one typed table, dates as dates."""
    kinds = {name: "double" for name in WORKBOOK_NUMERIC} | {"date_found": "date"}
    schema = ", ".join(f"{name} {kinds.get(name, 'string')}" for name in WORKBOOK_COLUMNS)
    return csv_sink.read_typed_csv(spark, path, StructType.fromDDL(schema))


def rail_csv_export(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the rail table as CSV numbered in defect_id order and read it back."""
    df = read_table(spark, data_dir, RAIL)
    out = path or scratch_path(spark, "rail-csv")
    csv_sink.write_numbered_csv(df, out, order_by=RAIL_SPEC.id_col)
    return csv_sink.read_numbered_csv(spark, out, df.schema)


# LIBSVM feature order: indices 1 to 7.
LIBSVM_FEATURES = ["size", "weight", "mgt", "age", "rolled_year", "cum_mgt", "milepost"]


def libsvm_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """(defect_id, line): the label is the position of the stripped defect
    type among the distinct types in ascending order."""
    df = read_table(spark, data_dir, RAIL).withColumn(RAIL_SPEC.label, clean_text(RAIL_SPEC.label))
    labelled = df.filter(F.col(RAIL_SPEC.label).isNotNull())
    codes = features.category_dictionary(labelled, [RAIL_SPEC.label], order="value")
    coded = features.apply_dictionary(labelled, codes, [RAIL_SPEC.label], dtype="double", suffix="_code")
    return coded.select(RAIL_SPEC.id_col,
                        libsvm.libsvm_line(F.col(f"{RAIL_SPEC.label}_code"), LIBSVM_FEATURES).alias("line"))


def libsvm_export(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the LIBSVM lines as a text folder; return (defect_id, line)."""
    lines = materialize(libsvm_lines(spark, data_dir), "libsvm-lines")
    libsvm.write_lines(lines, path or scratch_path(spark, "libsvm"))
    return lines


def scan_libsvm(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Export the LIBSVM lines and read them back as (label, 7 features)."""
    out = path or scratch_path(spark, "libsvm")
    libsvm.write_lines(libsvm_lines(spark, data_dir), out)
    return libsvm.read_libsvm(spark, out, len(LIBSVM_FEATURES))


def label_counts_stream(spark: SparkSession, data_dir: str, output: str | None = None,
                        checkpoint: str | None = None) -> DataFrame:
    """Running count per defect type over the rail table read as a stream.

    With the same `output` and `checkpoint`, a restart resumes from the
    checkpointed state; by default both are new folders.
    """
    output = output or scratch_path(spark, "label-counts")
    checkpoint = checkpoint or f"{output}_stream"
    schema = read_table(spark, data_dir, RAIL).schema
    return label_counts.running_label_counts(spark, stream_path(data_dir, RAIL), schema, RAIL_SPEC.label, output,
                                             checkpoint)
