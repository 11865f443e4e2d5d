"""Parse raw lines of converted CSV exports into typed-as-text rows.

Each file starts with a header line whose first name is empty (the
exported row-number column). Files may be glued together (a second header
inside), hold blank lines, or lines with a wrong number of cells. Lines are
parsed with Spark's CSV reader (`from_csv`, double quotes around cells
holding commas, doubled quotes inside), so the work is a narrow map over
the lines; only the distinct header texts reach the driver.
"""

from __future__ import annotations

import csv
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railprobe.functions.text import clean_text, strip_ws
from railprobe.session import broadcast_if_small

# Quoted text: a doubled quote ends one such stretch and begins the next.
QUOTED_TEXT = r'"[^"]*"'


def header_names(header: str) -> list[str]:
    """Column names of a header line: lower case, spaces and slashes as underscores."""
    names = next(csv.reader([header]))
    return [n.strip().lower().replace(" ", "_").replace("/", "_") for n in names]


def cell_count(line: Column) -> Column:
    """Number of cells in a CSV line: commas outside quoted cells, plus one."""
    unquoted = F.regexp_replace(line, QUOTED_TEXT, "")
    return F.length(unquoted) - F.length(F.regexp_replace(unquoted, ",", "")) + 1


@dataclass
class ParsedLines:
    rows: DataFrame
    rejected: DataFrame
    names: list[str]


def parse_export_lines(lines: DataFrame, file_col: str = "file_name", line_no_col: str = "line_no",
                       line_col: str = "line", drop_index: bool = True) -> ParsedLines:
    """Rows of the data lines of every file, cells stripped, empty as null,
    with `source_file` and `source_line` telling where each row came from.

    A file's first line is its header and names the file's cells, so files
    may order their columns differently; a column that a file lacks is null.
    Lines equal to any header and blank lines are not data. Lines whose cell
    count differs from their header's are set aside in `rejected` with the
    count. The unnamed first cell (the exported row number) is dropped when
    `drop_index`.
    """
    headers = lines.groupBy(file_col).agg(F.min_by(line_col, line_no_col).alias("_header"))
    texts = sorted(r[0] for r in headers.select("_header").distinct().collect() if r[0] is not None)
    layouts = [[name or "row_number" for name in header_names(t)] for t in texts]
    names = list(dict.fromkeys(name for layout in layouts for name in layout))
    if drop_index:
        names = [n for n in names if n != "row_number"]
    width = max(map(len, layouts), default=0)
    places = [(t, len(own), [own.index(n) if n in own else None for n in names]) for t, own in zip(texts, layouts)]
    known = F.broadcast(lines.sparkSession.createDataFrame(places, "_header string, _width int, _place array<int>"))
    data = (lines.filter(strip_ws(line_col) != "")
            .join(known.select(F.col("_header").alias(line_col)), line_col, "left_anti")
            .join(broadcast_if_small(headers), file_col).join(known, "_header")
            .withColumn("_cells", cell_count(F.col(line_col))))
    rejected = data.filter(F.col("_cells") != F.col("_width")).select(file_col, line_no_col, line_col,
                                                                      F.col("_cells").alias("cells"))
    if not names:
        return ParsedLines(data.select(F.col(file_col).alias("source_file"), F.col(line_no_col).alias("source_line")),
                           rejected, names)
    schema = ", ".join(f"`c{i}` string" for i in range(width))
    parsed = (data.filter(F.col("_cells") == F.col("_width"))
              .select(F.col(file_col).alias("source_file"), F.col(line_no_col).alias("source_line"), "_place",
                      F.from_csv(F.col(line_col), schema, {"escape": '"', "maxCharsPerColumn": "-1"}).alias("_r"))
              .withColumn("_r", F.array(*[F.col(f"_r.c{i}") for i in range(width)])))
    rows = parsed.select("source_file", "source_line",
                         *[clean_text(F.get("_r", F.get("_place", F.lit(i)))).alias(n) for i, n in enumerate(names)])
    return ParsedLines(rows, rejected, names)
