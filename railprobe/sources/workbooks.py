"""Spreadsheet uploads (.xlsx) as rows, converted once.

Spark has no Excel source, so workbooks arrive as a binary-file listing
(`path`, `modificationTime`/`modification_time`, `length`, `content`) and are
decoded on the executors by `mapInPandas`: a workbook is a zip archive of
XML parts, read here with `zipfile` and `xml.etree` (shared and inline
strings, absent cells). A workbook cannot be split, so parallelism is
across files.

`ingest_workbooks_once` runs the conversion as a Structured Streaming
query with `trigger(availableNow=True)`: the file source's checkpoint
remembers which listing files were converted, so a later run or a restart
converts only new uploads, and the parquet file sink commits each
micro-batch exactly once. Nothing is deleted or overwritten.
"""

from __future__ import annotations

import io
import re
import sys
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from railprobe.functions.text import parse_decimal

# The decoder runs in Python workers; ship this module's code with the task
# so executors need only the standard library, pandas and pyarrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAIN_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"
CELL_REF = re.compile(r"([A-Z]+)(\d+)")


class WorkbookError(Exception):
    """A file that is not a readable workbook or lacks the wanted sheet."""


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - ord("A") + 1)
    return n - 1


def _text(el) -> str:
    return "".join(t.text or "" for t in el.iter(f"{MAIN_NS}t"))


def read_sheet(content: bytes, sheet: str = "Sheet1") -> list[tuple[int, dict[int, str]]]:
    """(row number, {column index: cell text}) for each row of the named sheet.

    Cell text is the stored value: shared or inline strings as written,
    numbers as their stored digits. Absent cells are absent.
    """
    try:
        z = zipfile.ZipFile(io.BytesIO(content))
        wb = ElementTree.fromstring(z.read("xl/workbook.xml"))
    except (zipfile.BadZipFile, KeyError, ElementTree.ParseError, OSError) as e:
        raise WorkbookError(f"not a workbook: {e}") from e
    target = None
    for s in wb.iter(f"{MAIN_NS}sheet"):
        if s.get("name") == sheet:
            target = s.get(f"{REL_NS}id")
    if target is None:
        raise WorkbookError(f"no sheet named {sheet!r}")
    try:
        rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        part = next(r.get("Target") for r in rels.iter(f"{PKG_REL_NS}Relationship") if r.get("Id") == target)
        part = part.lstrip("/")
        part = part if part.startswith("xl/") else f"xl/{part}"
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            sst = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in sst.iter(f"{MAIN_NS}si")]
        ws = ElementTree.fromstring(z.read(part))
    except (KeyError, StopIteration, ElementTree.ParseError, zipfile.BadZipFile, OSError) as e:
        raise WorkbookError(f"unreadable sheet: {e}") from e
    rows, number = [], 0
    for r in ws.iter(f"{MAIN_NS}row"):
        cells, column = {}, -1
        for c in r.iter(f"{MAIN_NS}c"):
            m = CELL_REF.match(c.get("r", ""))
            # References are optional: a cell without one follows the cell before it.
            column = _column_index(m.group(1)) if m else column + 1
            kind = c.get("t")
            if kind == "inlineStr":
                value = _text(c)
            else:
                v = c.find(f"{MAIN_NS}v")
                if v is None:
                    continue
                value = v.text or ""
                if kind == "s":
                    value = shared[int(value)]
            cells[column] = value
        number = int(r.get("r", number + 1))
        rows.append((number, cells))
    return rows


def column_name(header: str) -> str:
    """Header text to a column name: lower case, spaces and slashes as underscores."""
    return header.strip().lower().replace(" ", "_").replace("/", "_")


def decode_schema(columns: list[str]) -> StructType:
    return StructType([StructField("path", StringType()), StructField("sheet_row", LongType()),
                       *[StructField(c, StringType()) for c in columns], StructField("error", StringType())])


def decode_workbooks(listing: DataFrame, columns: list[str], sheet: str = "Sheet1") -> DataFrame:
    """One row per record per workbook with the named columns as text, plus
    one row per unreadable workbook holding only `path` and `error`.

    Row 1 of the sheet names the columns (matched by `column_name`);
    columns absent from a sheet are null.
    """
    wanted = list(columns)
    schema = decode_schema(wanted)

    names = [f.name for f in schema.fields]
    empty = dict.fromkeys(names)

    def convert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for path, content in zip(batch["path"], batch["content"]):
                try:
                    rows = read_sheet(bytes(content), sheet)
                except WorkbookError as e:
                    out.append({**empty, "path": path, "error": str(e)})
                    continue
                if not rows:
                    continue
                head_no, head = rows[0]
                position = {column_name(v): i for i, v in head.items()}
                for number, cells in rows[1:]:
                    rec = {"path": path, "sheet_row": number, "error": None}
                    for c in wanted:
                        i = position.get(c)
                        rec[c] = cells.get(i) if i is not None else None
                    out.append(rec)
            frame = pd.DataFrame(out, columns=names, dtype=object)
            frame["sheet_row"] = frame["sheet_row"].astype("Int64")
            yield frame

    return listing.select("path", "content").mapInPandas(convert, schema)


def typed_records(decoded: DataFrame, columns: list[str], numeric: list[str]) -> DataFrame:
    """Records with numeric columns parsed (null where they do not parse)."""
    num = set(numeric)
    return decoded.filter(F.col("error").isNull()).select(
        "path", "sheet_row", *[parse_decimal(c).alias(c) if c in num else F.col(c) for c in columns])


def quarantine(decoded: DataFrame) -> DataFrame:
    """Unreadable workbooks with the reason."""
    return decoded.filter(F.col("error").isNotNull()).select("path", F.col("error").alias("reason"))


LISTING_SCHEMA = "path string, modification_time timestamp, length bigint, content binary"


def ingest_workbooks_once(spark: SparkSession, listing_dir: str, target: str, checkpoint: str,
                          columns: list[str], numeric: list[str], sheet: str = "Sheet1",
                          listing_format: str = "parquet", pattern: str | None = None) -> DataFrame:
    """Convert every workbook of the listing not converted before; return the converted table.

    `listing_format` is `parquet` for stored binary-file listings in
    `listing_dir` or `binaryFile` for a folder of workbooks; `pattern`
    (a file-name glob) picks files of the folder. Decoded rows (records and
    unreadable files with their reason) go to `<target>/decoded` through
    Spark's parquet file sink, whose commit log makes each micro-batch
    visible exactly once: files of an interrupted batch are never read, and
    the replayed batch writes new ones. Paths already in the output are
    skipped, so a workbook listed again is not converted twice.
    """
    reader = spark.readStream
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if listing_format == "binaryFile":
        stream = (reader.format("binaryFile").load(listing_dir)
                  .withColumnRenamed("modificationTime", "modification_time"))
    else:
        stream = reader.schema(LISTING_SCHEMA).parquet(listing_dir)
    out = f"{target}/decoded"
    try:
        done = spark.read.parquet(out).select("path").distinct()
        stream = stream.join(done, "path", "left_anti")
    except AnalysisException:
        pass
    query = (decode_workbooks(stream, columns, sheet).writeStream.format("parquet")
             .option("path", out).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return read_converted(spark, target, columns, numeric)


def read_converted(spark: SparkSession, target: str, columns: list[str], numeric: list[str]) -> DataFrame:
    """The converted records written so far (empty when none)."""
    num = set(numeric)
    schema = StructType([StructField("path", StringType()), StructField("sheet_row", LongType()),
                         *[StructField(c, DoubleType() if c in num else StringType()) for c in columns]])
    try:
        decoded = spark.read.parquet(f"{target}/decoded")
    except AnalysisException:
        return spark.createDataFrame([], schema)
    return typed_records(decoded, columns, numeric)


def read_quarantine(spark: SparkSession, target: str) -> DataFrame:
    """Unreadable workbooks seen so far, with the reason."""
    try:
        return quarantine(spark.read.parquet(f"{target}/decoded"))
    except AnalysisException:
        return spark.createDataFrame([], "path string, reason string")
