"""The jobs of this subpackage over a folder of tables, one function per result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railprobe.llm import (
    decontamination,
    interpolated_lm,
    jaccard_join,
    language_id,
    mixing,
    nearest_neighbours,
    quality,
    sharding,
    simhash_dedup,
    token_files,
    toxicity,
)
from railprobe.llm.text import id_fold
from railprobe.session import broadcast_if_small, scratch_path
from railprobe.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents", spread=True)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that lie in ten consecutive words of a benchmark item, and which items."""
    found = decontamination.contamination(
        _documents(spark, data_dir), read_table(spark, data_dir, "benchmark"), window=10, slop=1)
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "n_near_items")


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard of eight, balanced by bytes over virtual slots."""
    placed = sharding.shard_records(_documents(spark, data_dir), scratch_path(spark, "slot-map"), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("position").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """A training run over all documents, with small sources read up to twice."""
    docs = _documents(spark, data_dir).select("doc_id", "source", "text")
    return mixing.mix(docs, max_repetitions=2.0).select(
        "doc_id", "source", mixing.token_count(F.col("text")).alias("n_tokens"), "weight", "pass", "place")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product."""
    return nearest_neighbours.nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def language_model_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability of every document under a model of four fifths of them."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    held_out = id_fold(F.col("doc_id"), 5) == 1
    scored = interpolated_lm.score_texts(docs, ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def _labelled(spark: SparkSession, data_dir: str, docs: DataFrame, label: str) -> DataFrame:
    """Labelled documents outside the fold that is held out."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", label).filter(id_fold(F.col("doc_id"), 5) != 0)
    return docs.join(broadcast_if_small(labels), "doc_id")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is toxic, learned from four fifths of the labels."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    model = toxicity.fit_toxicity(_labelled(spark, data_dir, docs, "toxic"))
    scored = docs.select("doc_id", toxicity.toxicity(docs, model).alias("score"))
    return scored.select("doc_id", (id_fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The expected quality grade of each document and whether it is probably good enough to keep."""
    docs = _documents(spark, data_dir).select("doc_id", "text")
    model = quality.fit_quality(_labelled(spark, data_dir, docs, "quality"), "quality")
    graded = docs.select("doc_id", quality.quality(docs, model, wanted=1).alias("grade"))
    return graded.select("doc_id", (id_fold(F.col("doc_id"), 5) == 0).alias("held_out"), "grade.expected_grade",
                         F.col("grade.tail_probability").alias("score"),
                         (F.col("grade.tail_probability") >= 0.5).cast("int").alias("predicted"))


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of those with a known one."""
    docs = _documents(spark, data_dir).select("doc_id", "text", "lang")
    held_out = id_fold(F.col("doc_id"), 4) == 2
    model = language_id.fit_languages(docs.filter(~held_out))
    found = docs.select("doc_id", "text").withColumn("found", language_id.language(docs, model))
    return found.select("doc_id", held_out.alias("held_out"), F.col("found.lang").alias("lang_pred"),
                        "found.score", "found.bits_per_byte")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and its group of near duplicates."""
    found = simhash_dedup.near_duplicates(_documents(spark, data_dir), shingle_words=3, max_distance=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def token_id_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token ids, read the files back and return each document's digest."""
    path = scratch_path(spark, "token-files")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)
    # The writer deals the documents out by id, so they need no spreading before it.
    token_files.write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer)
    return token_files.read_token_files(path, spark)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of documents that share nine tenths of their three-word shingles, for every document."""
    return jaccard_join.linked_texts(_documents(spark, data_dir), words_each=3, similarity="0.9")
