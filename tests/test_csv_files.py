"""A folder of raw exports whose files have headers of their own."""

from __future__ import annotations

import os
import tempfile

from railprobe.plans.geometry_exports import EXPORT_COLUMNS, load_geometry_csv
from railprobe.sources.csv_files import read_export_folder

# Deliberately untidy lines, made up for the test.
FILES = {
    "a/first file+1.csv": ',PREFIX,LOCATION MP,TRACK\n1,"x, ""y""", 5.0 ,M\n\n   \n,PREFIX,LOCATION MP,TRACK\n2,p,,"unclosed\n'
                          '3,5" rail,1,2\n4,too,many,cells,\n5,few\n1,"x, ""y""", 5.0 ,M\n6,"a" ,b,"c"  \n',
    "b/second.csv": ',Track,prefix,OTHER\r\n7,T,"",o\r\n,PREFIX,LOCATION MP,TRACK\r\n,Track,prefix,OTHER  \r\n',
    "b/only_header.csv": ",PREFIX\n",
    "empty.csv": "",
}


def test_files_are_read_by_their_own_headers(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name, text in FILES.items():
        os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
        with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as f:
            f.write(text)
    records, aside = read_export_folder(spark, folder, ["prefix", "location_mp", "track"])
    first, second = "a/first file+1.csv", "b/second.csv"
    assert sorted(map(tuple, records.collect()), key=str) == sorted([
        (first, "1", 'x, "y"', "5.0", "M"), (first, "1", 'x, "y"', "5.0", "M"), (first, "3", '5" rail', "1", "2"),
        (first, "6", "a", "b", "c"), (second, "7", None, None, "T"),
        (second, None, "LOCATION MP", None, "PREFIX")], key=str)
    assert sorted(map(tuple, aside.collect())) == [
        (first, '2,p,,"unclosed'), (first, "4,too,many,cells,"), (first, "5,few")]
    assert load_geometry_csv(spark, folder).columns == ["source_file", "row_number", *EXPORT_COLUMNS]


def test_large_files_keep_one_header(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(f"{folder}/long.csv", "w") as f:
        f.write(",PREFIX\n" + "".join(f"{i},p{i}\n" for i in range(20_000)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        records, aside = read_export_folder(spark, folder, ["prefix"])
        assert records.rdd.getNumPartitions() > 4
        assert records.filter("prefix = concat('p', row_number)").count() == 20_000 and aside.count() == 0
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
