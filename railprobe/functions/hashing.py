"""Deterministic row assignment from a hash of the record id.

`randomSplit` changes with partitioning even when seeded, so train/test
membership and bootstrap draws are derived from the id alone: the same
record lands on the same side on every run, every cluster size and after
any task retry, and identical copies of a record stay together.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def id_hash(id_col: str | Column, seed: int | str = 42) -> Column:
    """First eight hex digits of md5('<seed>:<id>') as an unsigned integer."""
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    digest = F.md5(F.concat(F.lit(f"{seed}:"), c.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def is_test_row(id_col: str | Column, seed: int | str = 42, test_percent: int = 30) -> Column:
    """True for the held-out share of rows: hash % 100 below the percentage."""
    return (id_hash(id_col, seed) % 100) < test_percent


def unit_draw(id_col: str | Column, seed: int | str) -> Column:
    """A uniform number in [0, 1) drawn from the id hash."""
    return id_hash(id_col, seed).cast("double") / float(1 << 32)


def poisson_count(u: Column, mean: float, max_count: int = 12) -> Column:
    """Turn a uniform draw into a Poisson(mean) count by inverse CDF.

    This is the distributed form of drawing rows with replacement: each row
    appears `count` times, so a bag holds about `mean` times the rows.
    """
    expr = F.lit(max_count)
    thresholds = []
    cdf = 0.0
    p = math.exp(-mean)
    for k in range(max_count):
        cdf += p
        thresholds.append((k, cdf))
        p *= mean / (k + 1)
    for k, bound in reversed(thresholds):
        expr = F.when(u < F.lit(bound), F.lit(k)).otherwise(expr)
    return expr
