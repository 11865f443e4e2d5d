"""Readers for the inspection tables stored as parquet.

A data folder holds one parquet table per name: `rail_defects` (typed
rail defect records), `geometry_exceptions` (all-text geometry export with
a `row_number`), `csv_exports` (raw lines of converted CSV files),
`workbooks` (spreadsheet uploads as a binary-file listing) and
`defect_classes` (the defect code list with super-classes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAIL = "rail_defects"
GEOMETRY = "geometry_exceptions"
CSV_EXPORTS = "csv_exports"
WORKBOOKS = "workbooks"
DEFECT_CLASSES = "defect_classes"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """The table's path for a streaming read, whether it is one file or a folder of files.

    A stream takes a plain path for a folder. As a pattern that only this
    table matches, the path may be either.
    """
    path = table_path(data_dir, name)
    return f"{path[:-1]}[{path[-1]}]"


def read_table(spark: SparkSession, data_dir: str, name: str, spread: bool = False) -> DataFrame:
    """Read one table of a data folder.

    A table stored as one large row group scans in a single task, and every
    narrow step after it (cleaning, parsing) would run on one core. With
    `spread`, a scan with fewer splits than the cluster's default
    parallelism is redistributed round-robin; a table with enough splits
    is read as it is, with no extra shuffle.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    if spread:
        target = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < target:
            df = df.repartition(target)
    return df


def text_columns(df: DataFrame, exclude: tuple[str, ...] = ("row_number",)) -> list[str]:
    """Names of the string columns, in table order, without the excluded ones."""
    return [f.name for f in df.schema.fields
            if f.dataType.typeName() == "string" and f.name not in exclude]
