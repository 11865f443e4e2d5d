"""Mixing sources by temperature.

The weight of a source is its share of all tokens raised to an exponent
between 0 and 1, then normalised: 1 keeps the natural mix, 0 weighs all sources
alike. The exponent is found by bisection, as the flattest mix in which no
source is repeated too often, or as the one that has a wanted entropy.

The weights become a budget of tokens per source and are realised in blocks. A
source's documents are hashed into blocks; every pass over the source takes
the blocks in a new permutation, and the last pass stops when the budget is
spent. Each block gets its place in the run, so that any stretch of the run has
about the wanted mix.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railprobe.session import broadcast_if_small, materialize

BLOCKS = 1024
EXPONENTS_AT_ONCE = 31


def _measures(sources: DataFrame, exponents: list[float]) -> list[tuple[float, float]]:
    """(entropy in nats, repetitions of the smallest source) of the mix for each exponent.

    Repetitions are counted as passes per pass over the largest source.
    """
    logs = F.log(F.col("tokens") / F.col("most"))
    sums = [F.struct(F.sum(F.exp(e * logs)), F.sum(e * logs * F.exp(e * logs))) for e in exponents]
    row = sources.agg(F.min(logs), *sums).first()
    out = []
    for e, (z, weighted) in zip(exponents, row[1:]):
        out.append((math.log(z) - weighted / z, math.exp((e - 1) * row[0])))
    return out


def fit_exponent(sources: DataFrame, max_repetitions: float = 2.0, entropy: float | None = None) -> float:
    """The smallest exponent that keeps to `max_repetitions`, or that has `entropy` at most.

    `sources` has the tokens of each source and `most`, those of the largest.
    Both measures fall as the exponent grows. A pass over the table tries
    many exponents between the bounds, so a few passes end the bisection.
    """
    low, high = 0.0, 1.0
    fits = lambda m: m[1] <= max_repetitions * (1 + 1e-9) if entropy is None else m[0] <= entropy
    if fits(_measures(sources, [low])[0]):
        return low
    for _ in range(5):
        step = (high - low) / (EXPONENTS_AT_ONCE + 1)
        tried = [low + step * i for i in range(1, EXPONENTS_AT_ONCE + 1)]
        good = [e for e, m in zip(tried, _measures(sources, tried)) if fits(m)]
        high = good[0] if good else high
        low = high - step
    return high


def mixing_weights(sized: DataFrame, max_repetitions: float = 2.0, entropy: float | None = None) -> DataFrame:
    """(source, tokens, weight, passes) for each source of `sized` (source, n_tokens).

    `passes` is how often the run goes through the source: once for the most
    natural of the sources, more for those that weigh more than their share.
    """
    totals = sized.groupBy("source").agg(F.sum("n_tokens").alias("tokens")).filter("tokens > 0")
    totals = materialize(totals, "source-tokens")
    most = totals.agg(F.max("tokens")).first()[0]
    totals = totals.withColumn("most", F.lit(most).cast("long"))
    exponent = fit_exponent(totals, max_repetitions, entropy) if most else 1.0
    raised = totals.withColumn("raised", F.exp(exponent * F.log(F.col("tokens") / F.col("most"))))
    every = raised.agg(F.sum("raised")).first()[0] or 1.0
    return raised.select("source", "tokens", (F.col("raised") / every).alias("weight"),
                         (F.col("raised") * F.col("most") / F.col("tokens")).alias("passes"))


def _draw(*of: Column | str) -> Column:
    """A uniform number in [0, 1) from a hash."""
    return F.shiftrightunsigned(F.xxhash64(*of), 11).cast("double") / float(1 << 53)


def token_count(text: Column) -> Column:
    """Words between white space, and one end, which every document has."""
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"\s+"), "")
    return (F.size(words) + 1).cast("long")


def in_blocks(docs: DataFrame, seed: int = 42, blocks: int = BLOCKS) -> DataFrame:
    """`docs` with the columns _source and _block that its turns are joined on."""
    return docs.withColumns({"_source": F.col("source"),
                             "_block": F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(blocks)).cast("int")})


def block_turns(sized: DataFrame, max_repetitions: float = 2.0, entropy: float | None = None,
                seed: int = 42) -> DataFrame:
    """(_source, _block, weight, pass, place): every time that a block is read.

    `sized` has _source, _block and n_tokens of each document. `place`, in
    [0, 1), orders the run.
    """
    weights = mixing_weights(sized.withColumnRenamed("_source", "source"), max_repetitions, entropy)
    owned = sized.groupBy("_source", "_block").agg(F.sum("n_tokens").alias("block_tokens"))
    turns = (owned.join(broadcast_if_small(weights), F.col("_source").eqNullSafe(F.col("source")))
             .select("_source", "_block", "block_tokens", "tokens", "weight", "passes",
                     F.explode(F.sequence(F.lit(1), F.ceil("passes").cast("int"))).alias("pass")))
    turns = turns.withColumn("done", passes_done(seed))
    # The last block is read if more than half of it is within the budget.
    return turns.filter("pass = 1 OR done < passes").select("_source", "_block", "weight", "pass", place().alias("place"))


def passes_done(seed: int) -> Column:
    """Passes over the source that are done halfway through a block; every pass has its own order of blocks."""
    order = Window.partitionBy("_source", "pass").orderBy(_draw(F.lit(seed), "_source", "pass", "_block"), "_block")
    middle = F.sum("block_tokens").over(order) - F.col("block_tokens") / 2
    return F.col("pass") - 1 + middle / F.col("tokens")


def place() -> Column:
    """Where in the run, in [0, 1), a block is read, so that its source is spread evenly over the whole run."""
    return F.least(F.col("done") / F.col("passes"), F.lit(1 - 1e-9))


def mix(docs: DataFrame, max_repetitions: float = 2.0, entropy: float | None = None,
        seed: int = 42, blocks: int = BLOCKS) -> DataFrame:
    """The mixed run: the rows of `docs`, each as often as it is read.

    Adds weight (of the source), pass and place, a number in [0, 1) by which
    the run is ordered; columns of `docs` with these names are replaced. No
    document is left out, and none is read more than `max_repetitions` times,
    rounded up. Null is a source of its own. Null and empty texts have one
    token, their end. Equal rows are separate documents.
    """
    placed = in_blocks(docs.drop("weight", "pass", "place"), seed, blocks)
    sized = materialize(placed.select("_source", "_block", token_count(F.col("text")).alias("n_tokens"))
                        .groupBy("_source", "_block").agg(F.sum("n_tokens").alias("n_tokens")), "block-tokens")
    turns = broadcast_if_small(block_turns(sized, max_repetitions, entropy, seed)).select(
        F.col("_source").alias("_of_source"), F.col("_block").alias("_of_block"), "weight", "pass", "place")
    return placed.join(turns, F.col("_source").eqNullSafe(F.col("_of_source"))
                       & (F.col("_block") == F.col("_of_block"))).drop("_source", "_block", "_of_source", "_of_block")


def in_order_again(mixed: DataFrame, seed: int = 42, blocks: int = BLOCKS, content: str = "text") -> DataFrame:
    """(doc_id, text, place) for the rows of a mix of which only doc_id, source and text were kept.

    `content` is a column that is given back in place of the text, so that texts need not be shuffled.

    The equal rows of a document are its passes. Their places follow from the
    sizes of all blocks, as in `mix`, but sizes are in bytes.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1

    def numbered(*carried: str) -> DataFrame:
        # Equal rows are counted before they are shuffled and told apart after it, so that a text moves once.
        rows = in_blocks(mixed.select("doc_id", "source", F.xxhash64("text").alias("_text"), size.alias("_bytes"), *carried),
                         seed, blocks)
        counted = rows.groupBy("doc_id", "_source", "_block", "_text", "_bytes", *carried).agg(F.count(F.lit(1)).alias("_n"))
        return counted.withColumn("pass", F.explode(F.sequence(F.lit(1), F.col("_n").cast("int"))))

    owned = materialize(numbered().groupBy("_source", "_block", "pass").agg(F.sum("_bytes").alias("block_tokens")),
                        "block-bytes")
    sources = owned.groupBy("_source").agg(
        F.sum(F.when(F.col("pass") == 1, F.col("block_tokens"))).alias("tokens"), F.sum("block_tokens").alias("all_tokens"))
    turns = (owned.join(broadcast_if_small(sources.withColumnRenamed("_source", "source")),
                        F.col("_source").eqNullSafe(F.col("source")))
             .withColumn("passes", F.col("all_tokens") / F.col("tokens")).withColumn("done", passes_done(seed)))
    turns = broadcast_if_small(turns.select(F.col("_source").alias("_of_source"), F.col("_block").alias("_of_block"),
                                            F.col("pass").alias("_of_pass"), place().alias("place")))
    return numbered(content).join(turns, F.col("_source").eqNullSafe(F.col("_of_source")) & (F.col("_block") == F.col("_of_block"))
                         & (F.col("pass") == F.col("_of_pass"))).select("doc_id", content, "place")
