"""Perceptrons that learn from packed blocks of rows."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import MultilayerPerceptronClassifier

from railprobe.operators import models


def test_a_long_table_is_learned_in_packed_passes(spark, monkeypatch):
    """Spark's own fit sees one row at most, and all rows decide what is predicted."""
    draw = np.random.default_rng(3)
    points = draw.normal(0, 1, (900, 2))
    rows = spark.createDataFrame([(i, float(a), float(b), "left" if a + b < -0.5 else "right" if a + b > 0.5 else "middle",
                                   i % 3 == 0) for i, (a, b) in enumerate(points)],
                                 "id int, a double, b double, label string, is_test boolean")
    seen, fit = [], MultilayerPerceptronClassifier.fit
    monkeypatch.setattr(MultilayerPerceptronClassifier, "fit", lambda est, df: seen.append(df.count()) or fit(est, df))
    monkeypatch.setattr(models, "PACKED_FROM", 100)
    told = models.train_and_score(rows, ["a", "b"], "label", models.perceptron((5, 2), max_iter=60), "id", standardize=True)
    n, accuracy = models.held_out_accuracy(told, "label")
    assert n == 300 and accuracy > 0.9
    assert seen and max(seen) <= 1
