"""Sources and sinks: round trips, CSV lines, workbooks, LIBSVM, the label stream."""

from __future__ import annotations

import csv
import io
import os
import tempfile
import zipfile
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from railprobe.plans import geometry_exports, rail_ingest, reference_sql
from railprobe.session import scratch_path
from railprobe.sources import libsvm, workbooks
from railprobe.sources.csv_lines import parse_export_lines
from tests.conftest import assert_matches_sql, assert_same_rows, rows_of


@pytest.mark.parametrize("name", ["rail_csv_export", "libsvm_export", "scan_libsvm", "label_counts_stream"])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_job_matches_sql(spark, name, folder, request):
    path = request.getfixturevalue(folder)
    assert_matches_sql(getattr(rail_ingest, name)(spark, path), reference_sql(name), path)


def test_csv_export_files(spark, sf001):
    out = scratch_path(spark, "csv-test")
    rail_ingest.rail_csv_export(spark, sf001, path=out)
    files = [f for f in os.listdir(out) if f.endswith(".csv")]
    assert files
    for f in files:
        first = open(os.path.join(out, f), encoding="utf-8").readline()
        names = next(csv.reader([first]))
        assert names[0] == "" and names[1:4] == ["defect_id", "division", "sub_division"]


def test_libsvm_read_back_writes_same_lines(spark, sf01):
    lines = rail_ingest.libsvm_lines(spark, sf01)
    scanned = rail_ingest.scan_libsvm(spark, sf01)
    again = scanned.select(libsvm.array_line(F.col("label"), F.col("features"), 7).alias("line"))
    assert Counter(r[0] for r in lines.select("line").collect()) == Counter(r[0] for r in again.collect())


def test_libsvm_small_case(spark):
    df = spark.createDataFrame([(0.0, 1.5, None, 0.0, 2.0)], "l double, a double, b double, c double, d double")
    line = df.select(libsvm.libsvm_line(F.col("l"), ["a", "b", "c", "d"])).first()[0]
    assert line == "0 1:1.5 4:2"


def test_label_stream_restart_gives_same_result(spark, odd):
    out = scratch_path(spark, "stream-test")
    ckpt = out + "_ckpt"
    first = rows_of(rail_ingest.label_counts_stream(spark, odd, output=out, checkpoint=ckpt))
    again = rows_of(rail_ingest.label_counts_stream(spark, odd, output=out, checkpoint=ckpt))
    assert_same_rows(first, again)
    assert sum(r[1] for r in first) == spark.read.parquet(f"{odd}/rail_defects.parquet").count()


def test_streams_read_tables_of_many_files(spark, sf001):
    folder = scratch_path(spark, "tables-of-many-files")
    for name in ("rail_defects", "workbooks"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    for job in (rail_ingest.label_counts_stream, rail_ingest.workbook_ingest_once):
        want = rows_of(job(spark, sf001))
        assert want
        assert_same_rows(rows_of(job(spark, folder)), want)


def test_export_lines_match_csv_module(spark, odd):
    run = geometry_exports.geometry_export_run(spark, odd)
    lines = duckdb.connect().execute(
        f"select file_name, line_no, line from '{odd}/csv_exports.parquet' order by 1, 2").fetchall()
    heads = {}
    for f, n, line in lines:
        heads.setdefault(f, line)
    texts = set(heads.values())
    names = [x.strip().lower().replace(" ", "_") for x in next(csv.reader([sorted(texts)[0]]))]
    recs, bad = [], 0
    for f, n, line in lines:
        if line in texts or line.strip(" \t") == "":
            continue
        cells = next(csv.reader([line]))
        if len(cells) != len(names):
            bad += 1
            continue
        recs.append({k: (v.strip(" \t") or None) for k, v in zip(names[1:], cells[1:])})
    assert run["rejected"].count() == bad
    sub = Counter(r["subdivision"] for r in recs if r["subdivision"] is not None)
    top = sorted(sub.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
    want = defaultdict(lambda: [0, 0, 0])
    for r in recs:
        w = want[r["exception_type"]]
        w[0] += 1
        w[1] += all(v is not None for v in r.values())
        w[2] += r["division"] == "MIDLAND" and r["subdivision"] == top
    assert {r[0]: list(r[1:]) for r in run["label_counts"].collect()} == dict(want)
    completeness = run["completeness"].first()
    assert completeness["rows"] == len(recs)


def test_quoted_cells_and_counts(spark):
    lines = spark.createDataFrame(
        [("f", 1, ",A,B,C"), ("f", 2, '1,"x,y",z,"q""t"'), ("f", 3, "2,a,b"), ("f", 4, "   "),
         ("f", 5, ",A,B,C"), ("f", 6, "3,a,b,c,")], "file_name string, line_no long, line string")
    parsed = parse_export_lines(lines)
    assert parsed.names == ["a", "b", "c"]
    assert [tuple(r)[2:] for r in parsed.rows.collect()] == [("x,y", "z", 'q"t')]
    assert sorted(r["line_no"] for r in parsed.rejected.collect()) == [3, 6]


def _workbook(rows: list[list[str | float | None]], sheet: str = "Sheet1") -> bytes:
    """A minimal .xlsx built for the test, with shared strings and absent cells."""
    strings: list[str] = []
    cells_xml = []
    for i, row in enumerate(rows, start=1):
        cells = []
        for j, v in enumerate(row):
            ref = f"{chr(ord('A') + j)}{i}"
            if v is None:
                continue
            if isinstance(v, str):
                strings.append(v)
                cells.append(f'<c r="{ref}" t="s"><v>{len(strings) - 1}</v></c>')
            else:
                cells.append(f'<c r="{ref}"><v>{v}</v></c>')
        cells_xml.append(f'<row r="{i}">{"".join(cells)}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rel = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rel}><sheets><sheet name="{sheet}" sheetId="1" r:id="rId1"/></sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels", '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships"><Relationship Id="rId1" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst {ns}>' + "".join(f"<si><t>{s}</t></si>" for s in strings) + "</sst>")
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet {ns}><sheetData>{"".join(cells_xml)}</sheetData></worksheet>')
    return buf.getvalue()


def test_workbook_ingest_once(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    good = _workbook([["DIVISION", "SUB DIVISION", "SIZE", "CURVE/TANG"], ["AP", "BIG SANDY", 12.5, "C"],
                      ["AP", None, "n/a", " T "]])
    renamed = _workbook([["DIVISION"], ["AP"]], sheet="Sheet 1")
    broken = good[: len(good) // 2]
    listing = spark.createDataFrame(
        [("file:/in/a.xlsx", len(good), bytearray(good)), ("file:/in/b.xlsx", len(renamed), bytearray(renamed)),
         ("file:/in/c.xlsx", len(broken), bytearray(broken))],
        "path string, length long, content binary").withColumn("modification_time", F.current_timestamp())
    listing.select("path", "modification_time", "length", "content").write.parquet(f"{folder}/listing")
    target, ckpt = f"{folder}/out", f"{folder}/ckpt"
    cols, numeric = ["division", "sub_division", "size", "curve_tang"], ["size"]
    out = workbooks.ingest_workbooks_once(spark, f"{folder}/listing", target, ckpt, cols, numeric)
    got = sorted(tuple(r) for r in out.collect())
    assert got == [("file:/in/a.xlsx", 2, "AP", "BIG SANDY", 12.5, "C"), ("file:/in/a.xlsx", 3, "AP", None, None, " T ")]
    again = workbooks.ingest_workbooks_once(spark, f"{folder}/listing", target, ckpt, cols, numeric)
    assert sorted(tuple(r) for r in again.collect()) == got
    bad = {r["path"]: r["reason"] for r in workbooks.read_quarantine(spark, target).collect()}
    assert set(bad) == {"file:/in/b.xlsx", "file:/in/c.xlsx"}


def test_workbook_job_on_table(spark, sf01):
    out = rail_ingest.workbook_ingest_once(spark, sf01)
    assert out.columns[:4] == ["path", "sheet_row", "division", "sub_division"]
    assert out.select("path", "sheet_row").distinct().count() == out.count() > 0
