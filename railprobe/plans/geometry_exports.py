"""Profile of converted geometry CSV exports, read from their raw lines.

This is the profiling run over geometry exports: parse the files (header
and quoting), drop the exported row number, set aside lines with a wrong
cell count, then count rows per division and per subdivision, report
completeness, profile every column (distinct values and missing share) and
count exception types overall, in complete rows and in one subdivision.
All reports come from the parsed rows, which are materialised once so the
raw lines are parsed a single time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railprobe.operators import profiling
from railprobe.plans.spec import GEOMETRY_DIVISION
from railprobe.session import materialize
from railprobe.sources.csv_files import read_export_folder
from railprobe.sources.csv_lines import parse_export_lines
from railprobe.sources.tables import CSV_EXPORTS, read_table

# The columns of an exported geometry exception after its row number, spelled as in the headers.
EXPORT_COLUMNS = [
    "prefix", "location_mp", "location_offset", "exception_date", "exception_type", "status", "header_name", "file_name",
    "car", "heading", "roadmaster", "record_number", "class_ex_c", "class_sv_c", "length", "maxval", "begin_mp",
    "begin_offset", "end_mp", "end_offset_feet", "curve", "event", "event_offset", "frieght_mph_q", "passenger_mph_q",
    "track", "cant_left", "cant_right", "action_date", "authorized_inspector", "approved_date", "approved_by", "latitude",
    "longitude", "engineer_milepost", "crt_s", "division", "subdivision", "error", "priority", "exception_action"]
LABEL = "exception_type"
DIVISION = "division"
SUBDIVISION = "subdivision"


def geometry_export_run(spark: SparkSession, data_dir: str, division: str = GEOMETRY_DIVISION) -> dict[str, DataFrame]:
    """Every report of the export profiling run, as DataFrames."""
    parsed = parse_export_lines(read_table(spark, data_dir, CSV_EXPORTS))
    rows = materialize(parsed.rows, "geometry-export-rows")
    cells = parsed.names
    complete = F.lit(True)
    for c in cells:
        complete = complete & F.col(c).isNotNull()
    top = profiling.busiest_group(rows, [SUBDIVISION])
    in_sub = F.lit(False)
    if top is not None:
        in_sub = (F.col(DIVISION) == F.lit(division)) & (F.col(SUBDIVISION) == F.lit(top[0]))
    return {
        "rows": rows,
        "rejected": parsed.rejected,
        "by_division": profiling.group_counts(rows, [DIVISION]),
        "by_subdivision": profiling.group_counts(rows, [DIVISION, SUBDIVISION]),
        "completeness": profiling.completeness_report(rows, cells),
        "column_profile": profiling.column_profile(rows, cells),
        "label_counts": profiling.cohort_label_histogram(rows, LABEL, {"n_complete": complete,
                                                                       "n_subdivision": in_sub}),
    }


def geometry_export_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every report of the run; return the exception-type counts overall, in complete rows and in the
    busiest subdivision."""
    reports = geometry_export_run(spark, data_dir)
    written = {name: df if name == "rows" else materialize(df, f"geometry-export-{name.replace('_', '-')}")
               for name, df in reports.items()}
    return written["label_counts"]


def load_geometry_csv(spark: SparkSession, path: str) -> DataFrame:
    """A folder of converted geometry CSV files as one all-text table; lines that are no records are written aside."""
    records, aside = read_export_folder(spark, path, EXPORT_COLUMNS)
    materialize(aside, "geometry-csv-set-aside")
    return records
