"""Decision trees for many groups of rows, grown together.

One tree per group is one Spark job per group and level when each is fitted by
itself. Here all trees grow at once: a level is one aggregate over (group,
node, feature, bin, label), so the number of jobs depends on the depth alone,
and a group with a third of all rows is summed up by every task that has some.

Values are cut into bins at quantiles of their group, and rows with equal bins
and label become one row with a count, which is all that the levels read. The
best split of a node is the one after which two rows of the same side most
often share a label (the Gini criterion). Sums of squares over labels follow
from running sums over the bins, as built-in window functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railprobe.session import broadcast_if_small, materialize

MAX_BINS = 32
# Least gain in expected label matches, in rows, that justifies a split.
LEAST_GAIN = 1e-6


def _value(features: list[str], of: Column) -> Column:
    return F.get(F.array(*[F.col(f).cast("double") for f in features]), of)


def _binned(rows: DataFrame, group: str, features: list[str], label: str, bins: int) -> tuple[DataFrame, DataFrame]:
    """Counts of (_group, _bins, _label), and the ascending edges of each group's bins."""
    shares = [i / bins for i in range(1, bins)]
    edges = materialize(rows.groupBy(F.col(group).alias("_group")).agg(F.array(*[
        F.array_distinct(F.percentile_approx(F.col(f).cast("double"), shares, 10_000)) for f in features]).alias("_edges")),
        "bin-edges")

    # The bin of a value is the number of edges below it, found by halving; steps as columns stay compiled code.
    found = rows.withColumn("_group", F.col(group)).join(broadcast_if_small(edges), "_group").withColumns(
        {f"_b{i}": F.lit(0) for i in range(len(features))})
    for step in (2 ** i for i in reversed(range((bins - 1).bit_length()))):
        found = found.withColumns({f"_b{i}": F.col(f"_b{i}") + F.when(
            F.col(f).cast("double") > F.get(F.get("_edges", F.lit(i)), F.col(f"_b{i}") + (step - 1)), step).otherwise(0)
            for i, f in enumerate(features)})
    counted = (found.groupBy("_group", *[f"_b{i}" for i in range(len(features))], F.col(label).alias("_label"))
               .agg(F.count(F.lit(1)).alias("_n"))
               .select("_group", F.array(*[f"_b{i}" for i in range(len(features))]).alias("_bins"), "_label", "_n"))
    return materialize(counted, "binned-rows"), edges


def _splits(counted: DataFrame, n_features: int, min_leaf: int) -> DataFrame:
    """(_group, _node, _feature, _bin): the best split of every node that has one; rows up to _bin go left."""
    every = F.explode(F.transform(F.sequence(F.lit(0), F.lit(n_features - 1)), lambda i: F.struct(
        i.alias("_feature"), F.get("_bins", i).alias("_bin"))))
    sums = (counted.select("_group", "_node", "_label", "_n", every.alias("_b"))
            .groupBy("_group", "_node", "_b._feature", "_b._bin", "_label").agg(F.sum("_n").cast("double").alias("c"))
            # A feature of a node has at most bins times labels rows; all that follows stays within it.
            .repartition("_group", "_node", "_feature"))
    of_label = Window.partitionBy("_group", "_node", "_feature", "_label")
    before = F.coalesce(F.sum("c").over(of_label.orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    by_bin = (sums.withColumns({"before": before, "all": F.sum("c").over(of_label)})
              .groupBy("_group", "_node", "_feature", "_bin")
              .agg(F.sum("c").alias("n"), F.sum(F.col("c") * (F.col("c") + 2 * F.col("before"))).alias("squares"),
                   F.sum(F.col("c") * F.col("all")).alias("products")))
    of_feature = Window.partitionBy("_group", "_node", "_feature")
    up_to = of_feature.orderBy("_bin").rowsBetween(Window.unboundedPreceding, 0)
    ran = by_bin.select("_group", "_node", "_feature", "_bin", *[F.sum(c).over(up_to).alias(c) for c in (
        "n", "squares", "products")], F.sum("n").over(of_feature).alias("total"),
        F.sum("products").over(of_feature).alias("whole"))
    right = F.col("total") - F.col("n")
    gain = (F.col("squares") / F.col("n") + (F.col("whole") - 2 * F.col("products") + F.col("squares")) / right
            - F.col("whole") / F.col("total"))
    open_ = ran.filter((F.col("n") >= min_leaf) & (right >= min_leaf)).withColumn("gain", gain)
    # Equal gains go to the first feature and bin, whatever the order of the rows.
    best = F.max(F.struct(F.round("gain", 6).alias("gain"), (-F.col("_feature")).alias("f"), (-F.col("_bin")).alias("b")))
    return (open_.filter(F.col("gain") > LEAST_GAIN).groupBy("_group", "_node").agg(best.alias("s"))
            .select("_group", "_node", (-F.col("s.f")).alias("_feature"), (-F.col("s.b")).alias("_bin")))


def fit_trees(rows: DataFrame, group: str, features: list[str], label: str, max_depth: int = 8,
              min_leaf: int = 5, max_bins: int = MAX_BINS) -> DataFrame:
    """(_group, _tree) with one decision tree for every group of `rows`.

    A tree is an array of nodes; the children of node i are 2 i and 2 i + 1. A
    node has its commonest label (ties to the smaller) and, unless it is a
    leaf, the position of a feature and the largest value that goes left.
    Features are numbers. Rows with a null group, label or feature are left out.
    """
    rows = rows.select(group, label, *features).dropna()
    counted, edges = _binned(rows, group, features, label, max_bins)
    now, levels = counted.withColumn("_node", F.lit(1)), []
    for depth in range(max_depth + 1):
        votes = now.groupBy("_group", "_node", "_label").agg(F.sum("_n").alias("n"))
        nodes = votes.groupBy("_group", "_node").agg(F.min(F.struct((-F.col("n")).alias("n"), "_label"))["_label"].alias("_vote"))
        if depth == max_depth:
            levels.append(nodes.withColumns({"_feature": F.lit(None).cast("int"), "_bin": F.lit(None).cast("int")}))
            break
        splits = broadcast_if_small(_splits(now, len(features), min_leaf))
        levels.append(nodes.join(splits, ["_group", "_node"], "left"))
        side = (F.get("_bins", F.col("_feature")) > F.col("_bin")).cast("int")
        below = now.join(splits, ["_group", "_node"]).select(
            "_group", "_bins", "_label", "_n", (2 * F.col("_node") + side).alias("_node"))
        now = materialize(below, "tree-rows")
        if now.isEmpty():
            break
    every = levels[0]
    for level in levels[1:]:
        every = every.unionByName(level)
    most = F.get(F.get("_edges", F.col("_feature")), F.col("_bin"))
    node = F.struct("_node", F.struct("_feature", most.alias("_most"), F.col("_vote").alias("_label")).alias("_at"))
    packed = every.join(edges, "_group").groupBy("_group").agg(F.map_from_entries(F.collect_list(node)).alias("_nodes"))
    places = F.sequence(F.lit(0), F.array_max(F.map_keys("_nodes")))
    return materialize(packed.select("_group", F.transform(
        places, lambda i: F.try_element_at("_nodes", i)).alias("_tree")), "trees")


def predict_with_trees(rows: DataFrame, trees: DataFrame, group: str, features: list[str], max_depth: int = 8,
                       out: str = "prediction") -> DataFrame:
    """`rows` with `out`, the label that their group's tree predicts; null where a group has no tree."""
    trees = broadcast_if_small(trees)
    joined = rows.join(trees, rows[group] == trees["_group"], "left")

    joined = joined.withColumn("_node", F.lit(1))
    for _ in range(max_depth):
        joined = joined.withColumn("_at", F.get("_tree", F.col("_node"))).withColumn("_node", F.when(
            F.col("_at._feature").isNull(), F.col("_node")).otherwise(
            2 * F.col("_node") + (_value(features, F.col("_at._feature")) > F.col("_at._most")).cast("int")))
    return joined.select(*[rows[c] for c in rows.columns], F.get("_tree", F.col("_node"))["_label"].alias(out))


def score_per_group(rows: DataFrame, group: list[str], features: list[str], label: str, test_flag: str = "is_test",
                    max_depth: int = 8) -> DataFrame:
    """(*group, records, train_rows, test_rows, score): held-out accuracy of each group's own tree.

    The score is null where a group has no train or no test rows.
    """
    keyed = rows.select(*group, label, *features, test_flag, F.to_json(F.struct(*group)).alias("_key"))
    trees = fit_trees(keyed.filter(~F.col(test_flag)), "_key", features, label, max_depth)
    told = predict_with_trees(keyed.filter(test_flag), trees, "_key", features, max_depth)
    hits = told.groupBy("_key").agg(F.count_if(F.col("prediction") == F.col(label)).alias("_hits"))
    sizes = keyed.groupBy("_key", *group).agg(
        F.count(F.lit(1)).alias("records"), F.count_if(~F.col(test_flag)).alias("train_rows"),
        F.count_if(test_flag).alias("test_rows"))
    score = F.when((F.col("train_rows") > 0) & (F.col("test_rows") > 0), F.col("_hits") / F.col("test_rows"))
    return sizes.join(hits, "_key", "left").select(*group, "records", "train_rows", "test_rows", score.alias("score"))
