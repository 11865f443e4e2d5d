"""A Merkle manifest of a table: one hash for all records, and a short proof for each.

A record's digest is a leaf. The leaves of a group, in order, form a tree:
every `fanout` consecutive nodes become the hash of their digests, until one
node remains. The nodes that remain of the groups form a last tree in the same
way, and its top is the root of the manifest.

A level is a table of (tree, place, size, node). Its siblings come from `lag`
and `lead` columns with fixed offsets over windows that hold one run of
siblings each, so a tree of any size spreads over all tasks; offsets that a
node's slot or the length of its run rules out are masked. The first child of
each run hashes its parent. Levels are written once, climbing; the proofs are
put together from the top down, so a proof's upper part is made once for all
records below it.

A proof is an array with the digests before and after the node at each level.
Folding a record's digest with its proof gives the root, if neither the record
nor anything else has changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railprobe.session import broadcast_if_small, materialize
from railprobe.sources.csv_sink import number_rows

PROOF = "array<struct<before:string,after:string>>"
NODE = ["_tree", "_place", "_size", "_node"]


def record_digest(*values: Column) -> Column:
    """The SHA-256 of a record's values: `-` for null, else the length in UTF-8 bytes, a colon and the value."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _with_siblings(level: DataFrame, fanout: int) -> DataFrame:
    """Add the run of each node and the digests before and after it in that run."""
    slot = F.pmod("_place", F.lit(fanout))
    length = F.least(F.lit(fanout), F.col("_size") - F.col("_place") + slot)
    run = Window.partitionBy("_tree", "_run").orderBy("_place")
    before = [F.when(slot >= i, F.lag("_node", i).over(run)) for i in range(fanout - 1, 0, -1)]
    after = [F.when(slot + i < length, F.lead("_node", i).over(run)) for i in range(1, fanout)]
    return level.withColumn("_run", F.floor(F.col("_place") / fanout)).withColumns(
        {"_before": F.concat_ws("", *before), "_after": F.concat_ws("", *after)})


def _parents(level: DataFrame, fanout: int) -> DataFrame:
    """The next level, hashed by the first child of each run; trees of one node are complete."""
    first = _with_siblings(level.filter("_size > 1").select(*NODE), fanout).filter(F.pmod("_place", F.lit(fanout)) == 0)
    return first.select("_tree", F.col("_run").alias("_place"), F.ceil(F.col("_size") / fanout).alias("_size"),
                        F.sha2(F.concat("_node", "_after"), 256).alias("_node"))


def _prove(leaves: DataFrame, fanout: int) -> tuple[DataFrame, DataFrame]:
    """`leaves` with a column `_proof`, and (_tree, _top) with the node that remains of each tree."""
    levels, size = [leaves], leaves.agg(F.max("_size")).first()[0] or 0
    while size > 1:
        levels.append(materialize(_parents(levels[-1], fanout), "tree-level"))
        size = -(-size // fanout)
    tops = [level.filter("_size = 1").select("_tree", F.col("_node").alias("_top")) for level in levels]
    proved = levels.pop().withColumn("_proof", F.array().cast(PROOF))
    while levels:
        above = proved.select("_tree", F.col("_place").alias("_run"), F.col("_proof").alias("_above"))
        here = F.array(F.struct(F.col("_before").alias("before"), F.col("_after").alias("after")))
        proof = F.when(F.col("_size") > 1, F.concat(here, "_above")).otherwise(F.array().cast(PROOF))
        level = levels.pop()
        proved = (_with_siblings(level, fanout).join(above, ["_tree", "_run"], "left")
                  .select(*level.columns, proof.alias("_proof")))
        if levels:
            proved = materialize(proved, "tree-proofs")
    top = tops[0]
    for more in tops[1:]:
        top = top.unionByName(more)
    return proved, top


def manifest(records: DataFrame, group: str, order: str, digest: str, fanout: int = 16) -> DataFrame:
    """`records` with the columns subroot, root and proof.

    `digest` names the column with a record's digest. Records of a group
    follow `order`, null first; equal ones follow their digests, so repeated
    records have a place each. Groups are ordered as text, byte by byte, null
    first. Null is a group like others. An empty table has no root and gives
    no rows. Further columns are carried along; names that start with an
    underscore are reserved.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    keyed = records.withColumns({"_tree": tree, "_node": F.col(digest)}).withColumn(
        "_key", F.struct("_tree", order, "_node"))
    placed = materialize(number_rows(keyed, "_key", "_at").drop("_key"), "leaves")
    sizes = placed.groupBy("_tree").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_size"))
    leaves = placed.join(broadcast_if_small(sizes), "_tree").withColumn("_place", F.col("_at") - F.col("_first"))
    proved, subroots = _prove(leaves, fanout)

    ranked = materialize(number_rows(subroots, "_tree", "_place"), "subroots")
    groups = ranked.select(F.lit("").alias("_tree"), "_place", F.lit(ranked.count()).alias("_size"),
                           F.col("_top").alias("_node"), F.col("_tree").alias("_group"))
    groups, root = _prove(groups, fanout)
    tops = groups.join(F.broadcast(root), "_tree").select(
        F.col("_group").alias("_tree"), F.col("_node").alias("subroot"), F.col("_top").alias("root"),
        F.col("_proof").alias("_upper"))
    return proved.join(broadcast_if_small(tops), "_tree").select(
        *records.columns, "subroot", "root", F.concat("_proof", "_upper").alias("proof"))


def folded_root(digest: Column, proof: Column) -> Column:
    """The root that a record's digest leads to with a proof."""
    return F.aggregate(proof, digest, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """The SHA-256 of a proof's digests, level by level, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), ""), 256)
