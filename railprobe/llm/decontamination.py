"""Benchmark passages in training documents, by a positional inverted index.

The index stores a posting (term, document, position) for every place where a
document has a word of the test set.

A search opens with the rarest words of every test window. The positions in
their lists, less the word's offset in the test item, say where the item would
have to begin in a document; a beginning counts if all of these lists have it.
The lists of the item's other words, adjusted by their own offsets, are
intersected with the beginnings that remain; runs of consecutive words are the
matches. A common word is therefore looked up only at places that rare words
have already named, however long its own list is.

With `slop`, the same search also returns proximity matches: windows whose
words all occur within `slop` places of where the phrase would have them, as
seen from the rarest word.

Everything runs as built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railprobe.llm.text import alphanumeric_words, count_words
from railprobe.session import broadcast_if_small, materialize


def test_terms(items: DataFrame) -> DataFrame:
    """(item_key, item_id, offset, n_words, term) for every word of the test items.

    Rows with equal item_id and text are one item. Items without a word have no row.
    """
    words = items.select("item_id", alphanumeric_words(F.col("text")).alias("words")).distinct()
    keyed = words.select(F.xxhash64("item_id", "words").alias("item_key"), "item_id",
                         F.size("words").alias("n_words"), F.posexplode("words").alias("offset", "term"))
    return materialize(keyed, "test-terms")


def build_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Write the postings (term, doc_id, pos) of the documents' words that `terms` has."""
    vocabulary = broadcast_if_small(terms.select("term").distinct())
    words = docs.select("doc_id", F.posexplode(alphanumeric_words(F.col("text"))).alias("pos", "term"))
    return materialize(words.join(vocabulary, "term").select("term", "doc_id", "pos"), "postings")


def rarest_terms(terms: DataFrame, index: DataFrame, window: int, lists: int = 2) -> DataFrame:
    """(item_key, choice, needed, turn, offset, term): the `lists` rarest words of each window of each item.

    Windows with the same rarest words are one `choice`; `turn` 0 is the
    rarest, `needed` the number of words. A window with a word that no
    document has cannot occur and is left out.
    """
    counts = index.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    last_start = F.greatest(F.col("n_words") - window, F.lit(0))
    starts = F.sequence(F.greatest(F.col("offset") - (window - 1), F.lit(0)), F.least("offset", last_start))
    words = (terms.join(counts, "term", "left")
             .select("item_key", F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "term").alias("word"),
                     F.explode(starts).alias("start"))
             .groupBy("item_key", "start").agg(F.sort_array(F.collect_list("word")).alias("words")))
    rarest = words.filter(F.col("words")[0]["n"] > 0).select("item_key", F.slice("words", 1, lists).alias("rarest"))
    return rarest.distinct().select(
        "item_key", F.xxhash64("rarest").alias("choice"), F.size("rarest").alias("needed"),
        F.posexplode("rarest").alias("turn", "word")).select(
        "item_key", "choice", "needed", "turn", "word.offset", "word.term")


def phrase_matches(index: DataFrame, terms: DataFrame, window: int = 10, slop: int = 0) -> DataFrame:
    """Places where documents hold `window` consecutive words of a test item.

    Returns (doc_id, item_id, start, end, exact): the first and last position
    of a run of matching words. An item of fewer words matches as a whole.
    With `slop`, runs of words in proximity are returned besides, as exact =
    false; such a run includes the exact one, and its places are those that
    the phrase would take.
    """
    near = F.sequence(F.lit(-slop), F.lit(slop))
    opening = rarest_terms(terms, index, window).withColumn(
        "offset", F.explode(F.when(F.col("turn") == 0, F.array("offset")).otherwise(
            F.transform(near, lambda d: F.col("offset") + d))))
    begins = (index.join(broadcast_if_small(opening), "term")
              .groupBy("doc_id", "item_key", "choice", "needed", (F.col("pos") - F.col("offset")).alias("begin"))
              .agg(F.bit_or(F.expr("shiftleft(1, turn)")).alias("met"))
              .filter(F.bit_count("met") == F.col("needed")).select("doc_id", "item_key", "begin").distinct())
    begins = materialize(begins, "beginnings")
    items = broadcast_if_small(terms)
    drift = F.explode(near)
    due = (begins.join(items, "item_key")
           .select("doc_id", "item_key", "item_id", "n_words", "begin", "offset", "term", drift.alias("drift"))
           .withColumn("pos", F.col("begin") + F.col("offset") + F.col("drift")))
    lists = index.join(broadcast_if_small(begins.select("doc_id").distinct()), "doc_id", "left_semi")
    met = due.join(lists, ["doc_id", "term", "pos"], "left_semi")
    place = ["doc_id", "item_key", "item_id", "n_words", "begin"]
    met = met.groupBy(*place, "offset").agg(F.min(F.abs("drift")).alias("drift"))
    kinds = F.array(F.lit(True), F.lit(False)) if slop else F.array(F.lit(True))
    met = met.withColumn("exact", F.explode(kinds)).filter("NOT exact OR drift = 0")
    order = Window.partitionBy(*place, "exact").orderBy("offset")
    runs = (met.withColumn("run", F.col("offset") - F.row_number().over(order))
            .groupBy(*place, "exact", "run").agg(F.min("offset").alias("first"), F.max("offset").alias("last")))
    return (runs.filter(F.col("last") - F.col("first") + 1 >= F.least("n_words", F.lit(window)))
            .select("doc_id", "item_id", (F.col("begin") + F.col("first")).alias("start"),
                    (F.col("begin") + F.col("last")).alias("end"), "exact"))


def contamination(docs: DataFrame, items: DataFrame, window: int = 10, slop: int = 0) -> DataFrame:
    """For every document, how much of it repeats test items.

    Returns doc_id, n_words, n_hit (words inside an exact match), item_ids
    (items with an exact match, as sorted text) and n_near_items (items with
    a match in proximity; 0 without `slop`). A null text has no words. Rows
    that share a doc_id share their hits; rows without one have none. An item
    without an item_id counts for n_hit only. Other columns are not read.
    """
    terms = test_terms(items)
    found = materialize(phrase_matches(build_index(docs, terms), terms, window, slop), "matches")
    places = found.filter("exact").select("doc_id", F.explode(F.sequence("start", "end")).alias("pos")).distinct()
    hit = places.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_hit"))
    by_doc = found.groupBy("doc_id").agg(
        F.sort_array(F.collect_set(F.when(F.col("exact"), F.col("item_id").cast("string")))).alias("item_ids"),
        F.count_distinct(F.when(~F.col("exact"), F.col("item_id"))).alias("n_near_items"))
    result = broadcast_if_small(by_doc.join(hit, "doc_id", "left"))
    words = docs.select("doc_id", count_words(F.col("text")).alias("n_words"))
    return words.join(result, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        F.coalesce("n_near_items", F.lit(0)).alias("n_near_items"))
