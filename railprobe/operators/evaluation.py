"""Evaluation of scored rows: accuracy, confusion matrix, shortlist hits,
score histograms, and the majority-per-group baseline predictor.

They take any scored DataFrame, so a rule-based prediction column gives
them an exact SQL oracle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railprobe.session import broadcast_if_small


def majority_by_group(df: DataFrame, group: str, label: str, out: str = "prediction") -> DataFrame:
    """Predict each row's label as the most common label of its group (ties
    by value ascending); rows with a null label do not vote.

    Per-group counts are partially aggregated; the winner per group is one
    small table joined back with a checked broadcast.
    """
    counts = df.filter(F.col(label).isNotNull()).groupBy(group, label).agg(F.count(F.lit(1)).alias("_n"))
    best = counts.groupBy(group).agg(F.min(F.struct((-F.col("_n")).alias("nn"), F.col(label).alias("v"))).alias("_b"))
    best = broadcast_if_small(best.select(F.col(group).alias("_g"), F.col("_b.v").alias(out)))
    return df.join(best, df[group].eqNullSafe(best["_g"]), "left").drop("_g")


def accuracy_and_error(df: DataFrame, label: str, pred: str, by: list[str] | None = None) -> DataFrame:
    """Rows, share where prediction equals label, and its complement, per group."""
    hit = F.coalesce(F.col(label) == F.col(pred), F.lit(False)).cast("double")
    keys = by or []
    out = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.avg(hit).alias("accuracy"))
    return out.select(*keys, "n", "accuracy", (F.lit(1.0) - F.col("accuracy")).alias("error"))


def confusion_matrix(df: DataFrame, actual: str, pred: str, labels: list[str]) -> DataFrame:
    """(actual, predicted, n, share) over every pair of listed labels,
    zero-filled; pairs with either side outside the list are ignored.
    share = n / listed rows with that actual label, null when none."""
    spark = df.sparkSession
    counts = (df.filter(F.col(actual).isin(labels) & F.col(pred).isin(labels))
                .groupBy(F.col(actual).alias("actual"), F.col(pred).alias("predicted"))
                .agg(F.count(F.lit(1)).alias("n")))
    lit = F.array(*[F.lit(v) for v in labels])
    grid = spark.range(1).select(F.explode(lit).alias("actual")).select("actual", F.explode(lit).alias("predicted"))
    full = grid.join(counts, ["actual", "predicted"], "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("bigint"))
    total = F.sum("n").over(Window.partitionBy("actual"))
    return full.select("actual", "predicted", "n", F.try_divide(F.col("n").cast("double"), total).alias("share"))


def shortlist_hit_rate(df: DataFrame, label: str, shortlist: str) -> DataFrame:
    """Rows, rows whose label is in their shortlist, and the share."""
    hit = F.coalesce(F.array_contains(shortlist, F.col(label)), F.lit(False))
    out = df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(hit).alias("hits"))
    return out.select("rows", "hits", F.try_divide(F.col("hits").cast("double"), F.col("rows")).alias("hit_rate"))


def score_histogram(df: DataFrame, score: str, bins: int = 10) -> DataFrame:
    """Counts of a [0, 1] score in `bins` equal bins, the last one closed; zero-filled."""
    spark = df.sparkSession
    b = F.least(F.floor(F.col(score) * bins), F.lit(bins - 1)).cast("int")
    counts = df.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (all_bins.join(F.broadcast(counts), "bin", "left")
            .select("bin", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def score_histograms(df: DataFrame, group: str, groups: list[str], score: str, bins: int = 10) -> DataFrame:
    """(group, bin, n): the histogram of a [0, 1] score in each group, as in `score_histogram`; zero-filled."""
    b = F.least(F.floor(F.col(score) * bins), F.lit(bins - 1)).cast("int")
    counts = df.groupBy(group, b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = df.sparkSession.createDataFrame([(g, i) for g in groups for i in range(bins)], f"{group} string, bin int")
    return grid.join(F.broadcast(counts), [group, "bin"], "left").select(group, "bin", F.coalesce("n", F.lit(0)).alias("n"))


def rescale(df: DataFrame, score: str) -> DataFrame:
    """`df` with a score moved to [0, 1] by its least and largest value; 0 if these are equal."""
    ends = df.agg(F.min(score).alias("_least"), F.max(score).alias("_most"))
    width = F.col("_most") - F.col("_least")
    moved = F.when(width > 0, (F.col(score) - F.col("_least")) / width).otherwise(F.lit(0.0))
    return df.crossJoin(F.broadcast(ends)).withColumn(score, moved).select(df.columns)
