"""Sparse labelled text lines (`label index:value ...`, 1-based indices).

Lines are built with column expressions and written with `write.text`,
because Spark's own LIBSVM writer prints `0.0` labels and keeps zeros of
dense vectors. They are read back with Spark's `libsvm` source.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railprobe.functions.text import format_number, null_nan


def libsvm_line(label: Column, features: list[str]) -> Column:
    """The label, then ' i:v' for each feature that is present and non-zero."""
    parts = [format_number(label)]
    for i, f in enumerate(features, start=1):
        x = null_nan(f)
        parts.append(F.when(x.isNotNull() & (x != 0), F.concat(F.lit(f" {i}:"), format_number(x))).otherwise(""))
    return F.concat(*parts)


def array_line(label: Column, values: Column, n: int) -> Column:
    """The same line from a label and a fixed-length array of values."""
    parts = [format_number(label)]
    for i in range(n):
        x = values[i]
        parts.append(F.when(x.isNotNull() & (x != 0), F.concat(F.lit(f" {i + 1}:"), format_number(x))).otherwise(""))
    return F.concat(*parts)


def write_lines(lines: DataFrame, path: str, col: str = "line") -> None:
    """One text line per row."""
    lines.select(col).write.mode("errorifexists").text(path)


def read_libsvm(spark: SparkSession, path: str, n_features: int) -> DataFrame:
    """(label, features as an n-element array, absent indices 0.0)."""
    df = spark.read.format("libsvm").option("numFeatures", n_features).load(path)
    return df.select(F.col("label"), vector_to_array("features").alias("features"))
