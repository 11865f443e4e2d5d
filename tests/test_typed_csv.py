"""Typed loading of a CSV folder."""

from __future__ import annotations

import datetime

from pyspark.sql.types import StructType

from railprobe.sources.csv_sink import read_typed_csv


def test_names_and_types_go_by_position(spark, tmp_path):
    # Two files made up for the test, with different headers and dirty cells.
    (tmp_path / "a.csv").write_text(',SIZE,WHEN,NOTE\n0,1.5,4/5/2011,"a ""b"", c\nd"\n1,NaN,2011-02-30, x \n', encoding="utf-8")
    (tmp_path / "b.csv").write_text(",other,names,here\n0,,04/05/11,é\n1,7,n/a,\n", encoding="utf-8")
    out = read_typed_csv(spark, str(tmp_path), StructType.fromDDL("size double, found date, note string"))
    day = datetime.date(2011, 4, 5)
    assert sorted(map(tuple, out.collect()), key=str) == sorted(
        [(1.5, day, 'a "b", c\nd'), (None, None, " x "), (None, day, "é"), (7.0, None, None)], key=str)
