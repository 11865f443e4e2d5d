"""Session set-up and the few execution helpers every job shares.

* `checkpoint_root` reads the shared folder the cluster names in
  `spark.checkpoint.dir`; jobs write intermediate tables and model folders
  under it, never to a machine-local temporary folder.
* `materialize` writes a DataFrame there and reads it back, cutting the
  lineage so a lost executor costs a re-read, not a recomputation.
* `broadcast_if_small` broadcasts a dimension only after measuring it.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest dimension that joins may broadcast; above it they shuffle.
BROADCAST_MAX_BYTES = 64 << 20


def build_session(master: str = "local[*]", app: str = "railprobe", shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None, extra: dict | None = None) -> SparkSession:
    """A session with adaptive execution on and the web UI off."""
    b = (SparkSession.builder.master(master).appName(app)
         .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
         .config("spark.sql.adaptive.skewJoin.enabled", "true")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.sql.execution.arrow.pyspark.enabled", "true")
         .config("spark.ui.enabled", "false")
         .config("spark.ui.showConsoleProgress", "false"))
    if checkpoint_dir:
        b = b.config("spark.checkpoint.dir", checkpoint_dir)
    for k, v in (extra or {}).items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Taken from `spark.checkpoint.dir` (or an already set checkpoint folder
    of the context); the context is pointed at it so `DataFrame.checkpoint`
    works. When neither is configured, a local session uses a folder under
    `spark.sql.warehouse.dir`. A cluster session is refused: its warehouse
    may be a machine-local folder, which other executors cannot read.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if root is None and current is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        root = f"{warehouse}/_checkpoints"
    if current is None:
        sc.setCheckpointDir(root)
        current = sc.getCheckpointDir()
    return (root or current).rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write `df` as parquet under the checkpoint root and read it back."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    # Read with the written schema: partition values are not re-typed.
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def materialize_all(reports: dict[str, DataFrame], run: str) -> dict[str, DataFrame]:
    """Write every report of a run as a table named `<run>-<report>-...` and read them back."""
    return {name: materialize(df, f"{run}-{name}".replace("_", "-")) for name, df in reports.items()}


def broadcast_if_small(dim: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Write a dimension out once, measure it, and hint a broadcast if it is small.

    The measure is the length of its rows as JSON text, an upper estimate of
    their size in memory. Above `max_bytes` the join is left to the planner
    (sort-merge or shuffled hash), so a dimension that grows with the data
    never lands whole on every executor.
    """
    dim = materialize(dim, "dimension")
    size = dim.select(F.sum(F.octet_length(F.to_json(F.struct(*dim.columns))))).first()[0]
    return F.broadcast(dim) if (size or 0) <= max_bytes else dim
