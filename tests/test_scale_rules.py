"""Long chains, long cells, files with their own headers, and missing group keys."""

from __future__ import annotations

from pyspark.sql import functions as F

from railprobe.operators.components import connected_components
from railprobe.operators.profiling import keep_large_groups
from railprobe.session import scratch_path
from railprobe.sources.csv_lines import parse_export_lines
from railprobe.sources.csv_sink import read_numbered_csv, write_numbered_csv


def test_a_long_chain_is_one_component(spark):
    chain = spark.range(500).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    rows = connected_components(chain.union(spark.createDataFrame([(900, 901), (7, 7), (None, 3)], "a long, b long")),
                                "a", "b").collect()
    assert {r.node: r.component for r in rows} == {**dict.fromkeys(range(501), 0), 900: 900, 901: 900}


def test_export_lines_use_each_files_own_header(spark):
    long_cell = "x" * 100_000
    lines = spark.createDataFrame(
        [("f1", 1, ",type,note"), ("f1", 2, f'1,T1,"{long_cell}, and ""more"""'), ("f1", 3, "2,T2"),
         ("f2", 1, ",note,type"), ("f2", 2, "1,n2,T3"), ("f2", 3, ",note,type"), ("f2", 4, " ")],
        "file_name string, line_no long, line string")
    parsed = parse_export_lines(lines)
    assert sorted((r.source_file, r.type, r.note) for r in parsed.rows.collect()) == [
        ("f1", "T1", f'{long_cell}, and "more"'), ("f2", "T3", "n2")]
    assert [(r.line, r.cells) for r in parsed.rejected.collect()] == [("2,T2", 2)]


def test_a_group_with_a_missing_key_is_kept(spark):
    rows = spark.createDataFrame([(None, i) for i in range(5)] + [("a", 9)], "k string, id int")
    assert keep_large_groups(rows, ["k"], min_rows=5).count() == 5


def test_a_cell_with_a_line_break_survives_csv(spark):
    rows = spark.createDataFrame([(1, "one\ntwo"), (2, "three")], "id long, note string")
    path = scratch_path(spark, "csv-lines")
    write_numbered_csv(rows, path, "id")
    assert [(r.id, r.note) for r in read_numbered_csv(spark, path, rows.schema).orderBy("id").collect()] == [
        (1, "one\ntwo"), (2, "three")]
