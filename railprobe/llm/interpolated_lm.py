"""Scoring texts with a word-pair language model by deleted interpolation.

The probability of a word after its predecessor mixes three estimates: how
often the pair was seen after that predecessor, how often the word was seen at
all, and one share for every known word. The mixture depends on how often the
predecessor was seen; its weights are learned by expectation-maximisation on
documents whose own counts are deleted from the statistics.

The counts cover every training document, and no task or broadcast holds them
all. Documents are packed into blocks of words. A block asks for the counts of
its distinct words and pairs, in one request for each of many key ranges; a
range adds up the requests of all blocks and answers each. A frequent word is
one key in a request, however often the block has it, so no range is hot.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railprobe.llm.text import LOWER_ASCII
from railprobe.llm.word_hashes import hashed_words
from railprobe.session import materialize

BLOCK_BYTES = 12 << 20
TOKENS_AT_ONCE = 1 << 18  # of a block, when its tokens are looked up; more if one text has more
KEYS_PER_RANGE = 2_000_000
END = np.uint64(0x5D4E9F2C8B7A6135)  # the end of a text, and the predecessor of its first word
PAIR = np.uint64(0x9E3779B97F4A7C15)
CONTEXT_BUCKETS = 24
STEPS_PER_BIT = 4
NEVER = -99 * STEPS_PER_BIT  # the rounded estimate of what was not seen


def pack(a: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(a.tobytes())


def unpack(b: bytes, kind) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(b), dtype=kind)


def tokens_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts as 64-bit hashes, an END after each text, and the tokens of each text."""
    words, sizes = hashed_words(texts)
    tokens = np.full(len(words) + len(texts), END, dtype=np.uint64)
    tokens[np.arange(len(words)) + np.repeat(np.arange(len(texts)), sizes)] = words
    return tokens, sizes + 1


def pack_blocks(docs: DataFrame, training: Column) -> DataFrame:
    """Write the documents as blocks of words: (block, doc_ids, training, sizes, words, tokens)."""

    def blocks(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, number = TaskContext.get().partitionId(), 0
        held: list[tuple] = []
        size = 0

        def block() -> pd.DataFrame:
            tokens, sizes = tokens_of([t for _, t, _ in held])
            words, place = np.unique(tokens, return_inverse=True)
            return pd.DataFrame([{
                "block": (part << 32) + number, "doc_ids": [i for i, _, _ in held], "training": [k for _, _, k in held],
                "sizes": sizes, "words": words.tobytes(), "tokens": pack(place.astype("<u4"))}])

        for rows in parts:
            for doc_id, text, known in zip(rows["doc_id"], rows["text"], rows["training"]):
                held.append((doc_id, (text or "").encode("utf-8", "replace").translate(LOWER_ASCII), known))
                size += len(held[-1][1])
                if size >= BLOCK_BYTES:
                    yield block()
                    held, size, number = [], 0, number + 1
        if held:
            yield block()

    rows = docs.filter("doc_id IS NOT NULL").select("doc_id", "text", training.alias("training"))
    return materialize(rows.mapInPandas(blocks, "block long, doc_ids array<long>, training array<boolean>, "
                                                "sizes array<int>, words binary, tokens binary"), "word-blocks")


class Tokens(NamedTuple):
    """Some whole texts of a block: the text of each token, and the places of its word, predecessor and pair."""
    text: np.ndarray
    word: np.ndarray
    before: np.ndarray
    pair: np.ndarray


class Block:
    """The tokens of a block, and the distinct keys whose counts it needs, in the order of its requests."""

    def __init__(self, row, ranges: int):
        self.sizes, self.doc_ids = np.asarray(row.sizes), row.doc_ids
        self.training = np.asarray(row.training, dtype=bool)
        self.words = np.frombuffer(row.words, dtype=np.uint64)
        self.word = unpack(row.tokens, "<u4")
        self.before = np.concatenate([[np.searchsorted(self.words, END)], self.word[:-1]]).astype("<u4")
        pairs = self.words[self.before]
        pairs *= PAIR
        pairs += self.words[self.word]
        order = np.argsort(pairs)
        pairs = pairs[order]
        new = np.diff(pairs, prepend=~pairs[:1]) != 0
        self.pair = np.empty(len(pairs), dtype=np.uint32)
        self.pair[order] = np.cumsum(new, dtype=np.uint32) + np.uint32(len(self.words) - 1)
        self.keys = np.concatenate([self.words, pairs[new]])
        del order, pairs, new
        in_range = (self.keys % np.uint64(ranges)).astype(np.uint32)
        self.order = np.argsort(in_range, kind="stable").astype(np.uint32)
        self.ends = np.cumsum(np.bincount(in_range, minlength=ranges))

    def parts(self, training_only: bool = False) -> Iterator[Tokens]:
        """The tokens of all texts, or of the training texts, some whole texts at a time."""
        ends = np.cumsum(self.sizes)
        part = (ends - self.sizes) // TOKENS_AT_ONCE
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(ends)]
        for i, j in pairwise(cuts):
            begin, end = int(ends[i] - self.sizes[i]), int(ends[j - 1])
            text = np.repeat(np.arange(i, j), self.sizes[i:j])
            found = Tokens(text, *(x[begin:end].astype(np.int64) for x in (self.word, self.before, self.pair)))
            yield Tokens(*(x[self.training[text]] for x in found)) if training_only else found

    def own_counts(self) -> np.ndarray:
        """How often the block's training documents have each key."""
        counts = np.zeros(len(self.keys), dtype=np.int64)
        for part in self.parts(training_only=True):
            counts += np.bincount(part.word, minlength=len(counts))
            counts += np.bincount(part.pair, minlength=len(counts))
        return counts.astype("<u4")

    def answered(self, answers: pd.DataFrame) -> np.ndarray:
        """The training count of each key."""
        counts = np.empty(len(self.keys), dtype=np.int64)
        counts[self.order] = np.concatenate([unpack(c, "<u4") for c in answers.sort_values("range")["counts"]])
        return counts


def count_keys(blocks: DataFrame, ranges: int) -> DataFrame:
    """(block, range, counts, known_words): the corpus-wide training counts that each block needs."""

    def requests(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in parts:
            for row in rows.itertuples():
                b = Block(row, ranges)
                keys, counts, is_word = b.keys[b.order], b.own_counts()[b.order], b.order < len(b.words)
                cut = list(zip(np.concatenate([[0], b.ends[:-1]]), b.ends))
                yield pd.DataFrame({"range": np.arange(ranges, dtype=np.int32), "block": row.block,
                                    "keys": [keys[i:j].tobytes() for i, j in cut],
                                    "counts": [pack(counts[i:j]) for i, j in cut],
                                    "n_words": [int(is_word[i:j].sum()) for i, j in cut]})

    def answer(rows: pd.DataFrame) -> pd.DataFrame:
        keys = [np.frombuffer(k, dtype=np.uint64) for k in rows["keys"]]
        distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.bincount(place, np.concatenate([unpack(c, "<u4") for c in rows["counts"]]), len(distinct))
        ends = np.cumsum([len(k) for k in keys])
        is_word = np.zeros(len(distinct), dtype=bool)
        for end, k, n in zip(ends, keys, rows["n_words"]):  # words come first in a request
            is_word[place[end - len(k):end - len(k) + n]] = True
        known = np.zeros(len(rows), dtype=np.int64)
        known[0] = (is_word & (total > 0)).sum()
        return pd.DataFrame({"block": rows["block"], "range": rows["range"], "known_words": known, "counts": [
            pack(total[place[end - len(k):end]].astype("<u4")) for end, k in zip(ends, keys)]})

    asked = blocks.mapInPandas(requests, "range int, block long, keys binary, counts binary, n_words int")
    return materialize(asked.groupBy("range").applyInPandas(
        answer, "block long, range int, known_words long, counts binary"), "key-counts")


def _bucket(context: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(np.maximum(context, 0) + 1).astype(np.int64), CONTEXT_BUCKETS - 1)


def _own(doc: np.ndarray, key: np.ndarray) -> np.ndarray:
    """For each token, how often its document has its key."""
    _, place, n = np.unique(doc * (key.max(initial=0) + 1) + key, return_inverse=True, return_counts=True)
    return n[place]


def deleted_estimates(blocks: DataFrame, answers: DataFrame, ranges: int, tokens: int) -> pd.DataFrame:
    """How many training tokens have which estimates once their own document's counts are deleted.

    Estimates are rounded to quarter bits, so the table stays small however
    many tokens it describes. It covers every training token.
    """
    steps = -NEVER + 1

    def estimates(block: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        b = Block(next(block.itertuples()), ranges)
        count, n = b.answered(counts), np.zeros(CONTEXT_BUCKETS * steps**2, dtype=np.int64)
        for t in b.parts(training_only=True):
            own, size = _own(t.text, t.word), b.sizes[t.text]
            # Every text ends with END, once, which is also the predecessor of the next one's first word.
            left = count[t.before] - np.concatenate([[1], own])[:len(own)]
            with np.errstate(divide="ignore"):
                seen = [np.log2((count[t.pair] - _own(t.text, t.pair)) / np.maximum(left, 1)),
                        np.log2((count[t.word] - own) / np.maximum(tokens - size, 1))]
            below = [-np.maximum(s * STEPS_PER_BIT, NEVER).round().astype(np.int64) for s in seen]
            place, times = np.unique((_bucket(left) * steps + below[0]) * steps + below[1], return_counts=True)
            n[place] += times
        found = np.flatnonzero(n)
        return pd.DataFrame({"bucket": found // steps**2, "pair": -(found // steps % steps), "word": -(found % steps),
                             "n": n[found]})

    found = (blocks.groupBy("block").cogroup(answers.groupBy("block"))
             .applyInPandas(estimates, "bucket int, pair int, word int, n long"))
    return found.groupBy("bucket", "pair", "word").agg(F.sum("n").alias("n")).toPandas()


def fit_weights(table: pd.DataFrame, known_words: int, rounds: int = 50) -> np.ndarray:
    """The weights of the pair, word and uniform estimates for each bucket of predecessors."""
    weights = np.full((CONTEXT_BUCKETS, 3), 1 / 3)
    bucket, n = table["bucket"].to_numpy(int), table["n"].to_numpy(float)
    p = np.stack([*(np.where(table[c] <= NEVER, 0, np.exp2(table[c] / STEPS_PER_BIT)) for c in ("pair", "word")),
                  np.full(len(table), 1 / (known_words + 1))], axis=1)
    for _ in range(rounds):
        share = weights[bucket] * p
        share *= (n / share.sum(axis=1))[:, None]
        # One token for each estimate keeps all weights above zero.
        sums = np.stack([np.bincount(bucket, share[:, k], CONTEXT_BUCKETS) for k in range(3)], axis=1) + 1
        weights = sums / sums.sum(axis=1, keepdims=True)
    return weights


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Score every document with a model of those for which `training` is true.

    Returns doc_id, n_tokens and n_known (tokens, and those that training
    documents have), train_tokens, base_score (single words with half a count
    added) and score, both as log10 probabilities of the whole text. A null
    or empty text has one token, its end. Rows without a doc_id are left out;
    rows that share one are scored separately.
    """
    blocks = pack_blocks(docs, training)
    sized = blocks.select(F.inline(F.arrays_zip("sizes", "training")))
    every, tokens = sized.agg(F.sum("sizes"), F.sum(F.when(F.col("training"), F.col("sizes")))).first()
    every, tokens = every or 0, tokens or 0
    ranges = max(1, -(-2 * every // KEYS_PER_RANGE))
    answers = count_keys(blocks, ranges)
    known_words = answers.agg(F.sum("known_words")).first()[0] or 0
    weights = fit_weights(deleted_estimates(blocks, answers, ranges, tokens), known_words)

    def score(block: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
        b = Block(next(block.itertuples()), ranges)
        count, sums = b.answered(counts), np.zeros((3, len(b.sizes)))
        for t in b.parts():
            before, word = count[t.before], count[t.word]
            w = weights[_bucket(before)]
            p = (w[:, 0] * count[t.pair] / np.maximum(before, 1) + w[:, 1] * word / max(tokens, 1)
                 + w[:, 2] / (known_words + 1))
            base = np.log10((word + 0.5) / (tokens + 0.5 * (known_words + 1)))
            for total, x in zip(sums, (word > 0, base, np.log10(p))):
                total += np.bincount(t.text, x, len(total))
        return pd.DataFrame({"doc_id": b.doc_ids, "n_tokens": b.sizes, "n_known": sums[0].astype(np.int64),
                             "train_tokens": tokens, "base_score": sums[1], "score": sums[2]})

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(
        score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double")
