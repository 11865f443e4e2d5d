"""Bounded samples of labelled texts, on which classifiers are fitted."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railprobe.session import broadcast_if_small


def training_texts(labelled: DataFrame, label: str, per_class: int, class_bytes: int) -> pd.DataFrame:
    """(label, text): up to `per_class` whole texts of each value of `label`, drawn by a hash of id and text.

    Texts of any length are drawn. If those of a class hold more than
    `class_bytes` bytes together, its longest ones are left out, but never the
    last one. So a class that only has long texts is learned, and the driver
    receives at most `class_bytes`, or one text, for each class. Rows without a
    label or text are not drawn; equal rows count once.
    """
    known = labelled.filter(F.col(label).isNotNull() & F.col("text").isNotNull()).select(
        F.col(label).alias("label"), "text", F.xxhash64("doc_id", "text").alias("draw"))
    sizes = broadcast_if_small(known.groupBy("label").agg(F.count(F.lit(1)).alias("n")))
    # Small draws are enough: about twice the texts wanted, however many rows a class has.
    share = F.shiftrightunsigned("draw", 11).cast("double") / float(1 << 53)
    near = known.join(sizes, "label").filter(share * F.col("n") < 2 * per_class + 50).dropDuplicates(["label", "draw"])
    turn = F.row_number().over(Window.partitionBy("label").orderBy(F.shiftrightunsigned("draw", 11), "draw"))
    size = F.octet_length("text").cast("long") + 1
    drawn = near.withColumn("turn", turn).filter(F.col("turn") <= per_class).withColumn("size", size)
    held = F.sum("size").over(Window.partitionBy("label").orderBy("size", "draw").rowsBetween(
        Window.unboundedPreceding, Window.currentRow))
    kept = drawn.withColumn("held", held).filter((F.col("held") <= class_bytes) | (F.col("held") == F.col("size")))
    return kept.select("label", "text", "draw").toPandas().sort_values(["draw", "label"], ignore_index=True)[["label", "text"]]
