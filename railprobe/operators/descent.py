"""Models of few parameters, learned from packed blocks of rows.

Rows are packed once into numeric blocks that stay spread over the cluster.
A pass over them returns one sum of small arrays, for all labels at once, so
that neither the number of passes nor the memory grows with the labels.
"""

from __future__ import annotations

from collections.abc import Callable, Generator
from functools import partial
from operator import add

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Blocks are dealt to this many partitions for each core.
PARTITIONS_PER_CORE = 2
# Where there are many times as many rows, a walk over all of them starts at the minimum for about so many.
FIRST_ROWS = 250_000
# Shares of a step, in the order of choice; those of a group are tried in the same pass, which pays in long tables.
ONE_BY_ONE = [[2.0 ** -i] for i in range(20)]
IN_GROUPS = [[1.0], [2.0 ** -i for i in range(1, 5)], [2.0 ** -i for i in range(5, 20)]]


def numeric_blocks(rows: DataFrame, features: list[str], label: str, labels: list) -> RDD:
    """Pairs (x, y) of arrays: the features of some rows, and the places of their labels in `labels` (-1: none)."""
    wide = len(features)

    def pack(frames):
        for frame in frames:
            if len(frame):
                x = np.ascontiguousarray(frame.iloc[:, :wide].to_numpy(float))
                y = pd.Categorical(frame.iloc[:, wide], categories=labels).codes.astype(np.int32)
                yield pd.DataFrame({"x": [x.tobytes()], "y": [y.tobytes()]})

    def unpack(row):
        return np.frombuffer(row.x).reshape(-1, wide), np.frombuffer(row.y, np.int32)

    partitions = PARTITIONS_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism
    packed = rows.select(*[F.col(f).cast("double").alias(f"_x{i}") for i, f in enumerate(features)],
                         F.col(label).alias("_y")).mapInPandas(pack, "x binary, y binary")
    return packed.repartition(partitions).rdd.map(unpack).persist(StorageLevel.MEMORY_AND_DISK)


def total(blocks: RDD, of_block: Callable) -> np.ndarray:
    """The sum of `of_block(x, y)` over all blocks."""
    return blocks.map(lambda block: of_block(*block)).treeReduce(add)


def every_nth(blocks: RDD, step: int) -> RDD:
    """Every `step`-th row of each block, as one block for each partition."""
    def thin(part):
        kept = [(x[::step], y[::step]) for x, y in part]
        return [tuple(map(np.concatenate, zip(*kept)))] if kept else []

    return blocks.mapPartitions(thin).persist(StorageLevel.MEMORY_AND_DISK)


def descend(x: np.ndarray, max_iter: int, steps: list[list[float]], tol: float = 1e-6, memory: int = 10) -> Generator:
    """Walk to a minimum by L-BFGS: yields lists of points, is sent (value, gradient) of each, and returns the lowest."""
    [(value, slope)] = yield [x]
    past: list[tuple[np.ndarray, np.ndarray]] = []
    values = [value]
    for _ in range(max_iter):
        way, kept = -slope, []
        for step, turn in reversed(past):
            share = step @ way / (step @ turn)
            way = way - share * turn
            kept.append(share)
        if past:
            step, turn = past[-1]
            way = way * (step @ turn / (turn @ turn))
        for (step, turn), share in zip(past, reversed(kept)):
            way = way + step * (share - turn @ way / (step @ turn))
        fall = way @ slope
        if not fall < 0:
            break
        size = 1.0 if past else 1 / max(np.linalg.norm(slope), 1.0)
        for shares in steps:
            points = [x + size * share * way for share in shares]
            found = zip(shares, points, (yield points))
            low = [(at, *told) for share, at, told in found if told[0] <= value + 1e-4 * size * share * fall]
            if low:
                break
        else:
            break
        there, new_value, new_slope = low[0]
        step, turn = there - x, new_slope - slope
        if step @ turn > 1e-12 * (turn @ turn):
            past = [*past, (step, turn)][-memory:]
        x, value, slope = there, new_value, new_slope
        values.append(value)
        if len(values) > 5 and values[-6] - value <= tol * abs(value):
            break
    return x


def descend_together(starts: list[np.ndarray], evaluate: Callable, max_iter: int,
                     steps: list[list[float]]) -> list[np.ndarray]:
    """A minimum for each start; `evaluate(places, points)` gives value and gradient of all points of those that still move at once."""
    walks = [descend(start, max_iter, steps) for start in starts]
    asked = {i: next(walk) for i, walk in enumerate(walks)}
    ends = list(starts)
    while asked:
        places = [i for i, points in asked.items() for _ in points]
        answers = iter(evaluate(np.array(places), np.concatenate(list(asked.values()))))
        for i, points in list(asked.items()):
            try:
                asked[i] = walks[i].send([next(answers) for _ in points])
            except StopIteration as end:
                ends[i] = end.value
                del asked[i]
    return ends


def svm_borders(blocks: RDD, lift: Callable, n_labels: int, max_iter: int, reg: float) -> tuple[np.ndarray, np.ndarray]:
    """Weights (one column per label) and offsets of linear SVMs, each label against the rest.

    They apply to `lift(x)`, which is standardised on the way. The hinge loss
    of all labels comes from the same pass. The borders are those of all rows;
    in a long table the way to them is found with some rows first, so that
    few passes over the whole table are left.
    """
    def moments(x, y):
        z = lift(x)
        return np.vstack([np.full(z.shape[1], len(z)), z.sum(axis=0), (z * z).sum(axis=0)])

    (n, *_), sums, squares = total(blocks, moments)
    mean = sums / n
    spread = np.sqrt(np.maximum(squares / n - mean ** 2, 0))
    spread[spread < 1e-9] = np.inf  # a constant says nothing

    def evaluate(rows, n_rows, places, points):
        # Where in `points` each label is, once for each of the points that it has.
        first = np.searchsorted(places, places)
        turns = np.arange(len(places)) - first
        columns = np.full((turns.max() + 1, n_labels + 1), -1)
        columns[turns, places] = np.arange(len(places))
        borders = points.astype(np.float32)

        def losses(x, y):
            z = np.ones((borders.shape[1], len(x)), np.float32)
            z[:-1] = ((lift(x) - mean) / spread).T
            turn, own = np.nonzero(columns[:, y] >= 0)
            at = (columns[turn, y[own]], own)
            # A row lies on the far side of every border but its own label's.
            short = borders @ z
            short += 1
            short[at] = 2 - short[at]
            np.maximum(short, 0, out=short)
            loss = short.sum(axis=1)
            pull = np.sign(short, out=short)
            pull[at] *= -1
            return np.column_stack([loss, pull @ z.T]).astype(float)

        found = total(rows, losses) / n_rows
        weights = np.column_stack([points[:, :-1], np.zeros(len(points))])
        return [(f[0] + reg / 2 * w @ w, f[1:] + reg * w) for f, w in zip(found, weights)]

    ends = [np.zeros(len(mean) + 1)] * n_labels
    step = int(n // FIRST_ROWS)
    steps = IN_GROUPS if step >= 4 else ONE_BY_ONE
    if step >= 4:
        some = every_nth(blocks, step)
        ends = descend_together(ends, partial(evaluate, some, total(some, lambda x, y: len(x))), max_iter, steps)
        some.unpersist()
    ends = np.array(descend_together(ends, partial(evaluate, blocks, n), max_iter, steps))
    weights = ends[:, :-1] / spread
    return weights.T, ends[:, -1] - weights @ mean


def perceptron_weights(blocks: RDD, layers: list[int], start: np.ndarray, max_iter: int) -> np.ndarray:
    """Weights of a perceptron with sigmoid hidden layers and a softmax output, from `start`, by L-BFGS over all rows.

    They are in the order of `pyspark.ml`: for each layer its matrix by columns, then its offsets.
    """
    def unpacked(weights: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        out, at = [], 0
        for n_in, n_out in zip(layers, layers[1:]):
            end = at + n_in * n_out
            out.append((weights[at:end].reshape(n_in, n_out).T, weights[end:end + n_out, None]))
            at = end + n_out
        return out

    n = total(blocks, lambda x, y: len(x))

    def evaluate(_, points):
        steps = [unpacked(p.astype(np.float32)) for p in points]

        def losses(x, y):
            own = (y, np.arange(len(y)))
            told = []
            for step in steps:
                seen = [x.T.astype(np.float32)]
                for matrix, offset in step[:-1]:
                    seen.append((1 + np.tanh((matrix @ seen[-1] + offset) / 2)) / 2)
                matrix, offset = step[-1]
                pull = matrix @ seen[-1] + offset
                pull -= pull.max(axis=0)
                loss = -pull[own].sum(dtype=float)
                np.exp(pull, out=pull)
                whole = pull.sum(axis=0)
                loss += np.log(whole).sum(dtype=float)
                pull /= whole
                pull[own] -= 1
                slopes = []
                for (matrix, _), below in zip(reversed(step), reversed(seen)):
                    slopes = [(below @ pull.T).ravel(), pull.sum(axis=1), *slopes]
                    pull = matrix.T @ pull * below * (1 - below)
                told.append(np.concatenate([[loss], *slopes]).astype(float))
            return np.array(told)

        return [(f[0], f[1:]) for f in total(blocks, losses) / n]

    return descend_together([start], evaluate, max_iter, ONE_BY_ONE)[0]
