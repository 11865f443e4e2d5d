"""k-means clustering of numeric vectors: best of several random starts,
nearest-centre assignment and cost.

All starts advance together: a pass over the cached distinct vectors moves the
centres of every run, and only the sums of each centre reach the driver.
Assignment uses the centres as literals in a column expression, so scoring a
vector is a narrow map with no join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railprobe.functions.text import null_nan


def complete_vectors(df: DataFrame, cols: list[str], keep: list[str] = ()) -> DataFrame:
    """Rows with every column present (not null, not NaN)."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & null_nan(c).isNotNull()
    return df.filter(cond).select(*keep, *cols)


@dataclass
class KMeansRun:
    seed: int
    cost: float
    centres: list[list[float]]
    sizes: list[int]
    iterations: int


def kmeans_runs(vectors: DataFrame, cols: list[str], k: int = 8, max_iter: int = 20, runs: int = 10,
                seed: int = 42, tolerance: float = 1e-4) -> list[KMeansRun]:
    """Independent runs from random rows, which all advance in the same pass over the distinct vectors.

    A run ends when no centre moves by more than `tolerance`, or after
    `max_iter` passes; one more pass gives the sizes and the cost of the final
    centres, the sum of squared distances. Points between two centres belong to
    the smaller index. A centre without points stays. With fewer than `k`
    distinct vectors there are as many centres as vectors.
    """
    points = (vectors.select(*[F.col(c).cast("double").alias(c) for c in cols])
              .groupBy(*cols).agg(F.count(F.lit(1)).cast("double").alias("_n")).cache())
    centres = random_starts(points, cols, k, runs, seed)
    iterations, moving = np.zeros(runs, dtype=int), np.ones(runs, dtype=bool)
    for _ in range(max_iter if centres.size else 0):
        size, sums, _cost = sums_by_centre(points, cols, centres)
        means = np.where(size[..., None] > 0, sums / np.maximum(size, 1)[..., None], centres)
        moved = np.sqrt(((means - centres) ** 2).sum(axis=2)).max(axis=1)
        centres = np.where(moving[:, None, None], means, centres)
        iterations += moving
        moving &= moved > tolerance
        if not moving.any():
            break
    size, _, cost = sums_by_centre(points, cols, centres)
    points.unpersist()
    return [KMeansRun(seed + i, float(cost[i].sum()), centres[i].tolist(), size[i].astype(int).tolist(), int(iterations[i]))
            for i in range(runs)]


def random_starts(points: DataFrame, cols: list[str], k: int, runs: int, seed: int) -> np.ndarray:
    """Centres (run, centre, component): for each run, `k` distinct vectors drawn by how often they occur."""
    draw = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *cols), 11).cast("double") + 1) / float(1 << 53)
    drawn = points.orderBy(-F.log(draw) / F.col("_n"), *cols).select(*cols).limit(4 * k * runs).collect()
    rows = np.array([tuple(r) for r in drawn], dtype=float).reshape(-1, len(cols))
    return np.stack([rows[np.random.default_rng(seed + i).permutation(len(rows))[:k]] for i in range(runs)])


def sums_by_centre(points: DataFrame, cols: list[str], centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(points, their sums, their squared distances) for the nearest centre, each by run and centre.

    Tasks return one row for each centre, so that little is shuffled.
    """
    runs, k, width = centres.shape
    totals = np.zeros((runs, k, width + 2))
    if not k:
        return totals[..., 0], totals[..., 1:-1], totals[..., -1]

    def add(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = np.zeros((runs, k, width + 2))
        for rows in parts:
            x, n = rows[cols].to_numpy(float), rows["_n"].to_numpy(float)
            for run in range(runs):
                apart = ((x[:, None, :] - centres[run]) ** 2).sum(axis=2)
                near = apart.argmin(axis=1)
                for i, value in enumerate([np.ones(len(x)), *x.T, apart.min(axis=1)]):
                    own[run, :, i] += np.bincount(near, n * value, k)
        run, centre = np.divmod(np.arange(runs * k), k)
        yield pd.DataFrame(own.reshape(runs * k, -1), columns=names).assign(run=run, centre=centre)[["run", "centre", *names]]

    names = [f"s{i}" for i in range(width + 2)]
    found = points.mapInPandas(add, ", ".join(["run int", "centre int", *[f"{n} double" for n in names]]))
    for row in found.groupBy("run", "centre").agg(*[F.sum(n) for n in names]).collect():
        totals[row[0], row[1]] = row[2:]
    return totals[..., 0], totals[..., 1:-1], totals[..., -1]


def best_run(runs: list[KMeansRun]) -> KMeansRun:
    """The run with the smallest cost (earliest on ties)."""
    return min(runs, key=lambda r: (r.cost, r.seed))


def distances_to(centres: list[list[float]], cols: list[str]) -> Column:
    """Array of Euclidean distances from the row's vector to each centre."""
    return F.array(*[F.sqrt(sum((F.col(c) - F.lit(float(v))) * (F.col(c) - F.lit(float(v))) for c, v in zip(cols, centre)))
                     for centre in centres]).cast("array<double>")


def point_error(vectors: DataFrame, centres: list[list[float]], cols: list[str], id_col: str) -> DataFrame:
    """(id, cluster, distance): nearest centre (ties to the smaller index) and the distance to it."""
    d = distances_to(centres, cols)
    return (vectors.select(F.col(id_col), d.alias("_d"))
            .select(id_col, (F.array_position("_d", F.array_min("_d")) - 1).cast("int").alias("cluster"),
                    F.array_min("_d").alias("distance")))


def kmeans_cost(errors: DataFrame) -> DataFrame:
    """Points, sum of distances and sum of squared distances."""
    return errors.agg(F.count(F.lit(1)).alias("points"), F.sum("distance").alias("sum_distance"),
                      F.sum(F.col("distance") * F.col("distance")).alias("sum_squared"))


def centres_frame(spark, run: KMeansRun) -> DataFrame:
    """One row per centre of a run: cluster, centre, size."""
    rows = [(i, c, int(n)) for i, (c, n) in enumerate(zip(run.centres, run.sizes))]
    return spark.createDataFrame(rows, "cluster int, centre array<double>, size bigint")
