"""Running count of records per label, kept up to date while rows arrive.

A Structured Streaming aggregation over a folder of parquet files: the
counts live in the checkpointed state store, and each micro-batch writes
the complete current table as a new version (`batch=<id>/attempt=<uuid>`);
nothing is overwritten. Readers take the latest batch. A restart with the
same checkpoint resumes from the committed offsets and state, giving the
same final table; a replayed batch writes an identical new attempt.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from railprobe.functions.text import clean_text


def running_label_counts(spark: SparkSession, source_dir: str, schema: StructType, label: str,
                         output: str, checkpoint: str, pattern: str | None = None,
                         files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream over everything available, then return the counts table.

    All files that are there form one micro-batch unless `files_per_trigger`
    limits it. The label is stripped with empty as null (a null label is its own row).
    """
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    counts = (reader.parquet(source_dir).select(clean_text(label).alias(label))
              .groupBy(label).count().withColumnRenamed("count", "n"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("errorifexists").parquet(f"{output}/batch={batch_id}/attempt=run-{uuid.uuid4().hex}")

    query = (counts.writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return latest_counts(spark, output, label)


def latest_counts(spark: SparkSession, output: str, label: str) -> DataFrame:
    """The counts of the latest published batch (one attempt of it)."""
    versions = spark.read.parquet(output)
    last = versions.agg(F.max("batch")).first()[0]
    first_attempt = versions.filter(F.col("batch") == last).agg(F.min("attempt")).first()[0]
    return (versions.filter((F.col("batch") == last) & (F.col("attempt") == first_attempt))
            .select(label, "n"))
