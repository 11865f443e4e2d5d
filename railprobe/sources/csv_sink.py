"""CSV export with a leading row-number column, and reading it back.

The row number follows the order of a key without a global window: rows
are range-partitioned and sorted within partitions by the key, written
once to the checkpoint root with each row's partition index and
increasing id, and numbered from per-partition offsets. Only one count
per partition reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from railprobe.functions.text import null_nan, parse_date
from railprobe.session import materialize

# Reading back: a null value no cell can hold, so an empty quoted cell stays
# an empty string and only an empty unquoted cell is null.
NO_NULL_TEXT = "\u0000"


def number_rows(df: DataFrame, order_by: str, name: str = "row_number") -> DataFrame:
    """Add `name` = 0, 1, 2 ... following `order_by` (ties in any order).

    The range key carries a per-row tiebreaker, so many rows sharing one key
    value (a group of copies) are split across partitions, not sent to one."""
    tied = df.withColumn("_tie", F.monotonically_increasing_id())
    staged = (tied.repartitionByRange(order_by, "_tie").sortWithinPartitions(order_by, "_tie")
              .select(*df.columns, F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid")))
    staged = materialize(staged, "numbered")
    parts = sorted((r["_pid"], r["n"], r["first"]) for r in
                   staged.groupBy("_pid").agg(F.count(F.lit(1)).alias("n"), F.min("_mid").alias("first")).collect())
    shifts, offset = [0] * (parts[-1][0] + 1 if parts else 1), 0
    for pid, n, first in parts:
        shifts[pid] = offset - first
        offset += n
    shift = F.get(F.lit(shifts).cast("array<bigint>"), F.col("_pid"))
    return staged.select((F.col("_mid") + shift).cast("bigint").alias(name), *df.columns)


def write_numbered_csv(df: DataFrame, path: str, order_by: str) -> None:
    """UTF-8 CSV with a header whose first name is empty, then the row
    number and the columns; cells with commas or quotes are quoted, text is
    written as stored (no trimming), null as an empty cell, NaN as NaN."""
    numbered = number_rows(df, order_by).withColumnRenamed("row_number", "")
    (numbered.write.mode("errorifexists").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("encoding", "UTF-8").csv(path))


def read_typed_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a folder of CSV files, each with a header line and a leading row number.

    Columns get their names and types from `schema` by position, whatever the
    headers say; the row number is dropped. Numbers that are missing or NaN,
    dates that are none (see `parse_date`) and empty text are null; other text
    is kept as it is. Cells may hold line breaks, so one task reads a file.
    """
    cells = StructType([StructField(f"_c{i}", StringType()) for i in range(len(schema) + 1)])
    raw = (spark.read.schema(cells).option("header", True).option("escape", '"').option("encoding", "UTF-8")
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .option("multiLine", True).csv(path))

    def typed(cell: str, kind: DataType) -> Column:
        if isinstance(kind, StringType):
            return F.when(F.col(cell) != "", F.col(cell))
        if isinstance(kind, DateType):
            return parse_date(cell)
        number = F.col(cell).try_cast(kind)
        return null_nan(number) if isinstance(kind, (DoubleType, FloatType)) else number

    return raw.select(*[typed(f"_c{i}", f.dataType).alias(f.name) for i, f in enumerate(schema.fields, 1)])


def read_numbered_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by `write_numbered_csv`; `schema` is that of the
    exported table, the leading column becomes `row_number`. Cells may hold
    line breaks, so a file is read by one task, as it was written."""
    full = StructType([StructField("row_number", LongType()), *schema.fields])
    return (spark.read.schema(full).option("header", True).option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", NO_NULL_TEXT).option("encoding", "UTF-8").option("mode", "FAILFAST")
            .option("multiLine", True).csv(path))
