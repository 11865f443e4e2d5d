"""From raw documents to token files, in stages.

Each stage takes (spark, docs, folder of the tables) and returns a DataFrame,
which is written as a table and read again as the next stage's documents. All
but the last return the columns of `documents`:

1. language: texts whose language cannot be told, as they have no letter, go
2. near duplicates: one document of each group stays
3. benchmark passages: documents that repeat ten words of a test item go
4. mix: small sources are repeated up to twice
5. token files: what is left is written as token ids in the order of the mix,
   which keeps the readings of a document apart; the result describes them

Rows with null or empty texts have no language and go in the first stage. Any
further columns of the documents are carried along.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railprobe.llm import decontamination, language_id, mixing, simhash_dedup, token_files
from railprobe.llm.jobs import TOKENIZER
from railprobe.llm.text import id_fold
from railprobe.session import broadcast_if_small, materialize, scratch_path
from railprobe.sources.tables import read_table


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """`docs` without those whose doc_id is in `ids`; texts move only if `ids` is too long to broadcast."""
    gone = broadcast_if_small(ids.select("doc_id").distinct())
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def recognised_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language was told, however short or unusual their text is."""
    model = language_id.fit_languages(docs.filter(id_fold(F.col("doc_id"), 4) != 2))
    return docs.filter(language_id.language(docs, model)["lang"] != language_id.UNKNOWN)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates; one row if that id is repeated."""
    found = materialize(simhash_dedup.near_duplicates(docs, shingle_words=3, max_distance=3), "near-duplicates")
    repeated = materialize(found.filter("doc_id = component_id").groupBy("doc_id").count().filter("count > 1"),
                           "repeated-ids")
    kept = without(docs, found.filter("doc_id != component_id").select("doc_id").union(repeated.select("doc_id")))
    once = docs.join(broadcast_if_small(repeated.select("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(once.select(docs.columns))


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without ten consecutive words of a benchmark item."""
    found = decontamination.contamination(docs, read_table(spark, data_dir, "benchmark"), window=10)
    return without(docs, found.filter("n_hit > 0"))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, those of small sources up to twice."""
    # The row travels as one value, so that no column of it meets one that the mix adds.
    whole = docs.select("doc_id", "source", "text", F.struct(*docs.columns).alias("_row"))
    return mixing.mix(whole, max_repetitions=2.0).select("_row.*")


def as_token_files(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token files of all documents in the order of the mix, described by (doc_id, start, n_tokens, ids_crc32)."""
    path, tokenizer = scratch_path(spark, "token-files"), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    # Encoded first, since ids take less room than texts in the shuffles that follow.
    ordered = mixing.in_order_again(token_files.with_packed_ids(docs, tokenizer), content="packed_ids")
    token_files.write_token_files(ordered, path, tokenizer, order="place")
    return token_files.read_token_files(path, spark)


STAGES = [
    ("language", recognised_language),
    ("near duplicates", one_of_near_duplicates),
    ("benchmark passages", without_benchmark_passages),
    ("mix", mixed_sources),
    ("token files", as_token_files),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table `documents` of a folder."""
    docs = read_table(spark, data_dir, "documents", spread=True)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
