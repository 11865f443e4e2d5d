"""Region similarity: label distributions, chi-squared distances, merged groups.

* A region's distribution is aggregated to one small map (label -> count
  or share) per region, so a region holding a third of the rows is reduced
  by partial aggregation before any shuffle.
* Pairs of regions are generated from region numbers with
  `explode(sequence(i + 1, R - 1))` and two equi-joins on the region
  number; there is no cross join and no pairing of rows within a label.
  The distance is computed from the two maps with higher-order functions.
* Groups are connected components of the "close" graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railprobe.operators.components import connected_components
from railprobe.session import broadcast_if_small

# Parts into which the partners of one region are dealt.
PAIR_SLICES = 16


def region_distributions(df: DataFrame, region: list[str], label: str, normalize: bool = True) -> DataFrame:
    """One row per region: its keys, `rows`, and `dist`, a map from label to
    count (or share of the region's rows with `normalize=True`)."""
    counts = df.groupBy(*region, label).agg(F.count(F.lit(1)).alias("_n"))
    per = counts.groupBy(*region).agg(
        F.sum("_n").alias("rows"),
        F.map_from_entries(F.collect_list(F.struct(F.col(label), F.col("_n").cast("double")))).alias("_counts"))
    if normalize:
        dist = F.transform_values("_counts", lambda k, v: v / F.col("rows"))
    else:
        dist = F.col("_counts")
    return per.select(*region, F.col("rows").cast("bigint").alias("rows"), dist.alias("dist"))


def number_regions(dists: DataFrame, region: list[str]) -> DataFrame:
    """Add `rid`, 0-based in ascending order of the region keys.

    The window runs over the region table, one row per region.
    """
    w = Window.orderBy(*[F.asc_nulls_first(k) for k in region])
    return dists.withColumn("rid", (F.row_number().over(w) - 1).cast("int"))


def chi2_distance(a: str, b: str):
    """sum over labels in either map of (x - y)^2 / (x + y), absent being 0."""
    keys = F.array_union(F.map_keys(a), F.map_keys(b))

    def step(acc, k):
        x = F.coalesce(F.try_element_at(F.col(a), k), F.lit(0.0))
        y = F.coalesce(F.try_element_at(F.col(b), k), F.lit(0.0))
        return acc + F.when(x + y > 0, F.pow(x - y, 2) / (x + y)).otherwise(F.lit(0.0))

    return F.aggregate(keys, F.lit(0.0), step)


def region_pairs(numbered: DataFrame, region: list[str]) -> DataFrame:
    """Every pair a < b of numbered regions with their chi-squared distance.

    The output has one row per pair by definition; it is generated from
    region numbers and joined to the distribution table by number.
    """
    r = numbered.agg(F.max("rid")).first()[0]
    if r is None:
        schema = ", ".join([f"{k}_a string" for k in region] + [f"{k}_b string" for k in region]
                           + ["rid_a int", "rid_b int", "distance double"])
        return numbered.sparkSession.createDataFrame([], schema)
    small = broadcast_if_small(numbered.select("rid", *region, "dist"))
    pairs = numbered.select(F.col("rid").alias("rid_a"),
                            F.explode(F.sequence(F.col("rid") + 1, F.lit(r))).alias("rid_b"))
    # The numbering leaves one partition; the pairs are dealt out before they are measured.
    pairs = pairs.filter(F.col("rid_b") > F.col("rid_a")).repartition("rid_a", F.pmod("rid_b", F.lit(PAIR_SLICES)))
    a = small.select(F.col("rid").alias("rid_a"), *[F.col(k).alias(f"{k}_a") for k in region],
                     F.col("dist").alias("dist_a"))
    b = small.select(F.col("rid").alias("rid_b"), *[F.col(k).alias(f"{k}_b") for k in region],
                     F.col("dist").alias("dist_b"))
    joined = pairs.join(a, "rid_a").join(b, "rid_b")
    return joined.select(*[f"{k}_a" for k in region], *[f"{k}_b" for k in region], "rid_a", "rid_b",
                         chi2_distance("dist_a", "dist_b").alias("distance"))


def region_chi2_distance(df: DataFrame, region: list[str], label: str, normalize: bool = True) -> DataFrame:
    """Chi-squared distance for every pair of regions (a < b by keys)."""
    numbered = number_regions(region_distributions(df, region, label, normalize), region)
    return region_pairs(numbered, region)


def distances_within(dists: DataFrame, group: str, member: str) -> DataFrame:
    """(group, member_a, member_b, distance) for every ordered pair of members of a group, each with itself too.

    `dists` has one row per member. A pair is measured once and written in both orders.
    """
    a = dists.select(group, F.col(member).alias("_a"), F.col("dist").alias("_dist_a"))
    b = dists.select(group, F.col(member).alias("_b"), F.col("dist").alias("_dist_b"))
    pairs = a.join(b, group).filter("_a <= _b").select(group, "_a", "_b", chi2_distance("_dist_a", "_dist_b").alias("d"))
    entry = lambda x, y: F.struct(F.col(x).alias(f"{member}_a"), F.col(y).alias(f"{member}_b"), F.col("d").alias("distance"))
    return pairs.select(group, F.inline(F.when(F.col("_a") == F.col("_b"), F.array(entry("_a", "_b")))
                                        .otherwise(F.array(entry("_a", "_b"), entry("_b", "_a")))))


def group_members(groups: DataFrame, pairs: DataFrame, region: list[str]) -> DataFrame:
    """Each merged group with its members in key order and the largest distance between any two (0 for one).

    `groups` is the result of `merge_similar_regions`, `pairs` that of `region_pairs`.
    """
    comps = broadcast_if_small(groups.select("rid", "comp"))
    inside = (pairs.join(comps.select(F.col("rid").alias("rid_a"), "comp"), "rid_a")
              .join(comps.select(F.col("rid").alias("rid_b"), F.col("comp").alias("_comp_b")), "rid_b")
              .filter("comp = _comp_b").groupBy("comp").agg(F.max("distance").alias("max_distance")))
    names = [f"group_{k}" for k in region]
    members = groups.groupBy("comp", *names).agg(
        F.count(F.lit(1)).alias("regions"), F.array_sort(F.collect_list(F.struct(*region))).alias("members"))
    return members.join(inside, "comp", "left").select(
        *names, "regions", "members", F.coalesce("max_distance", F.lit(0.0)).alias("max_distance"))


def merge_similar_regions(numbered: DataFrame, pairs: DataFrame, region: list[str],
                          threshold: float) -> DataFrame:
    """Each region with the name of its group: regions are merged when a
    chain of pairs each within `threshold` links them, and a group is named
    by its smallest member in key order."""
    edges = pairs.filter(F.col("distance") <= F.lit(threshold)).select("rid_a", "rid_b")
    linked = connected_components(edges, "rid_a", "rid_b").select(F.col("node").alias("rid"), "component")
    comps = (numbered.select("rid").join(broadcast_if_small(linked), "rid", "left")
             .select("rid", F.coalesce("component", "rid").alias("comp")))
    names = numbered.select(F.col("rid").alias("comp"), *[F.col(k).alias(f"group_{k}") for k in region])
    return (numbered.select("rid", *region).join(comps, "rid")
            .join(broadcast_if_small(names), "comp")
            .select(*region, *[f"group_{k}" for k in region], "rid", "comp"))
