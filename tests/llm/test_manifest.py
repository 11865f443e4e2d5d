"""Merkle manifests against trees built by hand."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from railprobe.llm.manifest import folded_root, manifest, proof_digest, record_digest

FANOUT = 3


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        now = levels[-1]
        levels.append([sha(*now[i:i + FANOUT]) for i in range(0, len(now), FANOUT)])
    return levels


def siblings(levels, place):
    out = []
    for now in levels[:-1]:
        begin = place // FANOUT * FANOUT
        out += now[begin:place] + now[place + 1:begin + FANOUT]
        place //= FANOUT
    return out


@pytest.fixture(scope="module")
def records(spark):
    # Groups of many, one and three records; null ids, groups and values; repeated rows; a clashing column name.
    rows = [(i * 7 % 31, "many", f"text {i}", 1) for i in range(31)] + [(5, "many", "text again", 1)] * 3
    rows += [(1, "single", "é", 1), (None, None, None, 1), (2, None, "", 1), (None, None, "x", 1)]
    rows += [(i, f"g{i}", "own group", 1) for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, root int").drop("root")
    return docs.withColumn("leaf", record_digest(F.col("doc_id"), F.col("text"))).cache()


def test_digest_of_odd_values(spark):
    df = spark.createDataFrame([(12, "é", None)], "a int, b string, c string")
    assert df.select(record_digest(F.col("a"), F.col("b"), F.col("c"), F.lit(""))).first()[0] == sha("2:12", "2:é", "-0:")


def test_manifest_matches_plain_trees(records):
    groups: dict = {}
    for r in records.collect():
        groups.setdefault(r.source, []).append((r.doc_id is not None, r.doc_id or 0, r.leaf))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: climb([leaf for *_, leaf in sorted(groups[g])]) for g in order}
    top = climb([trees[g][-1][0] for g in order])
    want = []
    for at, g in enumerate(order):
        want += [(leaf, trees[g][-1][0], top[-1][0], sha(*siblings(trees[g], i), *siblings(top, at)))
                 for i, leaf in enumerate(trees[g][0])]
    found = manifest(records, "source", "doc_id", "leaf", fanout=FANOUT)
    assert found.columns == [*records.columns, "subroot", "root", "proof"]
    rows = found.select("leaf", "subroot", "root", proof_digest(F.col("proof")), folded_root(F.col("leaf"), F.col("proof")))
    rows = rows.collect()
    assert sorted(tuple(r)[:4] for r in rows) == sorted(want)
    assert all(r[4] == r.root for r in rows)


def test_altered_record_is_found(records):
    found = manifest(records, "source", "doc_id", "leaf", fanout=FANOUT)
    altered = F.when(F.col("doc_id") == 1, F.sha2(F.lit("other"), 256)).otherwise(F.col("leaf"))
    bad = found.filter(folded_root(altered, F.col("proof")) != F.col("root"))
    assert {r.doc_id for r in bad.collect()} == {1} and bad.count() == records.filter("doc_id = 1").count()


def test_small_and_empty_manifests(records):
    one = records.filter("source = 'single'")
    row = manifest(one, "source", "doc_id", "leaf").first()
    assert row.leaf == row.subroot == row.root and row.proof == []
    assert manifest(records.limit(0), "source", "doc_id", "leaf").count() == 0
