"""A folder of raw CSV exports, each file read by its own header.

Every line of a file is one record, so large files are split over tasks. A
file's first line names its cells, and files may order their columns
differently. The headers make a small table (one row per file) that is joined
to the lines; nothing passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from railprobe.functions.text import clean_text, strip_ws
from railprobe.session import broadcast_if_small, materialize

# A comma and the cell after it. A cell that starts with a quote ends at the next quote that isn't doubled.
CELL = r',(?:"[^"]*+(?:""[^"]*+)*+"[^,]*+|(?!")[^,]*+)'


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """(source_file, line, is_first) for every line of all files below a folder.

    `source_file` is the file's path within the folder.
    """
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    root = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(folder).toUri().getPath()
    full = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    lines = spark.read.option("recursiveFileLookup", True).text(path).select(
        F.substring_index(full, f"{root}/", -1).alias("source_file"), F.col("value").alias("line"),
        (F.col("_metadata.file_block_start") == 0).alias("_opens"), F.monotonically_increasing_id().alias("_at"))
    first = lines.filter("_opens").groupBy("source_file").agg(F.min("_at").alias("_first"))
    return lines.join(broadcast_if_small(first), "source_file").select(
        "source_file", "line", (F.col("_at") == F.col("_first")).alias("is_first"))


def split_cells(line: Column) -> Column:
    """The cells of a CSV line, trimmed, empty as null; null if a quote is not closed."""
    whole = F.concat(F.lit(","), line)
    found = F.regexp_extract_all(whole, F.lit(CELL), F.lit(0))

    def cell(text: Column) -> Column:
        text = F.substr(text, F.lit(2))
        quoted = F.regexp_replace(F.regexp_replace(text, r'(?s)^"(.*)"([^"]*)$', "$1$2"), '""', '"')
        return clean_text(F.when(text.startswith('"'), quoted).otherwise(text))

    complete = F.length(F.array_join(found, "")) == F.length(whole)
    return F.when(complete, F.transform(found, cell))


def read_export_folder(spark: SparkSession, path: str, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """The records of all files below a folder, and the lines that were set aside.

    A record has source_file, row_number (its first cell) and `columns`, each
    the cell under that name in its file's header, or null. Names are compared
    in lower case, with underscores for spaces. Blank lines and repeats of the
    header are skipped. Lines with more or fewer cells than the header, or with
    a quote that is not closed, are set aside as (source_file, line).
    """
    lines = read_lines(spark, path)
    # Written before they are split and once more after, so that neither is done again for every line or name.
    first = materialize(lines.filter("is_first").select("source_file", "line"), "csv-headers")
    headers = materialize(first.select("source_file", split_cells(F.col("line")).alias("header")), "csv-headers")
    names = F.transform("header", lambda name: F.replace(F.lower(name), F.lit(" "), F.lit("_")))
    places = F.array(*[F.array_position(names, F.lit(c)) - 1 for c in columns])
    headers = headers.select("source_file", "header", places.alias("places"))
    lines = lines.withColumn("cells", split_cells(F.col("line")))
    data = (lines.filter(~F.col("is_first") & (strip_ws("line") != "")).join(broadcast_if_small(headers), "source_file")
            .filter(~F.col("cells").eqNullSafe(F.col("header"))))
    fits = F.coalesce(F.size("cells") == F.size("header"), F.lit(False))
    cells = [F.get("cells", F.get("places", F.lit(i)).cast("int")).alias(c) for i, c in enumerate(columns)]
    return (data.filter(fits).select("source_file", F.get("cells", F.lit(0)).alias("row_number"), *cells),
            data.filter(~fits).select("source_file", "line"))
