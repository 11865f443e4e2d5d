"""Token ids in compressed plane files.

Documents are encoded in ascending order of doc_id, or of another column. Their ids are cut into
blocks of a fixed size, and a block is transposed: its first plane has the
first byte (or bit) of every id, the next plane the second, and so on. The high
planes of small ids hold almost only zeros, so each plane, compressed by
itself, takes little room.

The files are Parquet tables with one row per segment. A segment is a run of
whole documents; its row has the index (the documents, their lengths, the
first id of each block) beside the planes, so that a reader takes the blocks it
needs. Spark writes and commits them like any table, on any file system, and a
repeated task leaves no second copy.
"""

from __future__ import annotations

import re
import struct
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

BLOCK_IDS = 1 << 16
SEGMENT_IDS = 1 << 20
PIECES_KEPT = 600_000
# Texts that are in a worker's memory as Python values at the same time.
TEXTS_AT_ONCE = 256
# Letters that are composed already and that lower-case one by one. Others, such
# as a capital I with a dot, may become a letter and a mark.
LATIN = "A-Za-zÀ-ÖØ-öø-ÿ"
LATIN_WORD = re.compile(f"[{LATIN}]+")
# Such a letter or a digit before a stop always ends a token, so white space may be put there.
BEFORE_STOP = re.compile(f"(?<=[0-9{LATIN}])(?=[.,])")
STOP_AFTER_SIGN = re.compile(f"(?<![0-9{LATIN} ])[.,]")
FILE_SCHEMA = ("part int, segment int, doc_ids array<long>, n_tokens array<int>, n_ids long, "
               "blocks array<struct<first_id: long, n_ids: int, planes: array<binary>>>")


def byte_characters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable bytes stand for themselves, the others for the characters from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class Pieces(dict):
    """Ids of the text pieces met so far, as bytes; pieces that are not kept are encoded again."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer, self.model, self.characters = tokenizer, tokenizer.model, byte_characters()

    def __missing__(self, piece: str) -> bytes:
        if LATIN_WORD.fullmatch(piece):  # one word, whose form the vocabulary's model takes as it is
            word = piece.lower()
            if word != piece:
                return self[word]
            known = word if word.isascii() else word.encode().decode("latin-1").translate(self.characters)
            ids = [token.id for token in self.model.tokenize(known)]
        else:
            ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        packed = struct.pack(f"<{len(ids)}I", *ids)
        if len(self) < PIECES_KEPT:
            self[piece] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """The ids of a text. The tokenizer drops white space and never joins across it."""
        if STOP_AFTER_SIGN.search(text):
            text = BEFORE_STOP.sub(" ", text)
        else:  # the same, for most texts, in less time
            text = text.replace(".", " .").replace(",", " ,")
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def to_planes(ids: np.ndarray, unit: str) -> list[bytes]:
    """One compressed plane for each byte or bit of 32-bit ids, lowest first."""
    columns = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if unit == "bit":
        columns = np.unpackbits(columns, axis=1, bitorder="little")
        planes = [np.packbits(columns[:, i], bitorder="little") for i in range(32)]
    else:
        planes = [np.ascontiguousarray(columns[:, i]) for i in range(4)]
    pack = zstandard.ZstdCompressor(level=3)
    return [pack.compress(p.tobytes()) for p in planes]


def from_planes(planes: list[bytes], n: int) -> np.ndarray:
    """The ids of a block of `n` ids."""
    unpack = zstandard.ZstdDecompressor()
    raw = [np.frombuffer(unpack.decompress(p), dtype=np.uint8) for p in planes]
    if len(raw) == 32:
        bits = np.stack([np.unpackbits(p, count=n, bitorder="little") for p in raw], axis=1)
        return np.packbits(bits, axis=1, bitorder="little").view("<u4").ravel()
    return np.stack(raw, axis=1).copy().view("<u4").ravel()


def _shared_tokenizer(spark: SparkSession, tokenizer_file: str) -> tuple[Broadcast, int]:
    """The tokenizer for all workers, and the number of its ids."""
    with open(tokenizer_file, encoding="utf-8") as f:
        text = f.read()
    return spark.sparkContext.broadcast({"tokenizer": text}), Tokenizer.from_str(text).get_vocab_size()


def _pieces(shared: Broadcast) -> Pieces:
    """The pieces of this worker, kept for its later tasks."""
    own = shared.value
    if "pieces" not in own:
        own["pieces"] = Pieces(Tokenizer.from_str(own["tokenizer"]))
    return own["pieces"]


def packed_in_parts(texts: pa.Array, encode: Callable[[str], bytes], width: int) -> Iterator[pa.Array]:
    """The packed ids of `texts`, a few texts at a time, so that a batch of long texts needs little memory."""
    for start in range(0, len(texts), TEXTS_AT_ONCE):
        yield pa.array([bytes([width]) + np.frombuffer(encode(text.as_py() or ""), "<u4").astype(f"<u{width}").tobytes()
                        for text in texts[start:start + TEXTS_AT_ONCE]], pa.binary())


def with_packed_ids(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """`docs` with the ids of their texts as the binary column `packed_ids`, for `write_token_files`.

    They take a fraction of the room of the texts, so documents that are
    shuffled before they are written should be encoded first. The first byte
    is the width of an id.
    """
    shared, n_ids = _shared_tokenizer(docs.sparkSession, tokenizer_file)
    width = 2 if n_ids <= 1 << 16 else 4

    @F.arrow_udf("binary")
    def pack(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = _pieces(shared)
        for texts in parts:
            yield from packed_in_parts(texts, pieces.encode, width)

    return docs.withColumn("packed_ids", pack("text"))


def unpacked(packed: bytes) -> bytes:
    """Ids of `with_packed_ids` as 32-bit integers."""
    return np.frombuffer(packed, f"<u{packed[0]}", offset=1).astype("<u4").tobytes()


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 1, unit: str = "byte",
                      order: str = "doc_id") -> None:
    """Encode the texts of `docs` (doc_id, text), each with `end_id` after it, and write them to `path`.

    The tokenizer lower-cases, splits words from other characters and codes
    them by bytes; texts are encoded piece by piece on that ground.

    Documents stand in ascending `order`, a column of `docs`. Rows that are
    equal in it follow each other, ordered by doc_id and text; those without a
    value come first. A null text is empty. `unit` is "byte" or "bit". Further
    columns are not written. Documents with `packed_ids` need no text.
    """
    shared, _ = _shared_tokenizer(docs.sparkSession, tokenizer_file)
    content = "packed_ids" if "packed_ids" in docs.columns else "text"
    end = np.array([end_id], dtype="<u4").tobytes()

    def segment(part: int, number: int, doc_ids: list[int], texts: list[bytes]) -> dict:
        ids = np.frombuffer(b"".join(texts), dtype="<u4")
        blocks = [{"first_id": at, "n_ids": len(ids[at:at + BLOCK_IDS]), "planes": to_planes(ids[at:at + BLOCK_IDS], unit)}
                  for at in range(0, len(ids), BLOCK_IDS)]
        return {"part": part, "segment": number, "doc_ids": doc_ids, "n_tokens": [len(t) // 4 for t in texts],
                "n_ids": len(ids), "blocks": blocks}

    def encode(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = TaskContext.get().partitionId()
        ids_of = unpacked if content == "packed_ids" else _pieces(shared).encode
        doc_ids, texts, size, number = [], [], 0, 0
        for rows in parts:
            for doc_id, text in zip(rows["doc_id"], rows[content]):
                doc_ids.append(None if doc_id is None else int(doc_id))
                texts.append(ids_of(text or "") + end)
                size += len(texts[-1]) // 4
                if size >= SEGMENT_IDS:
                    yield pd.DataFrame([segment(part, number, doc_ids, texts)])
                    doc_ids, texts, size, number = [], [], 0, number + 1
        if doc_ids:
            yield pd.DataFrame([segment(part, number, doc_ids, texts)])

    kept = docs.select("doc_id", content, F.col(order).alias("_order"))
    ordered = kept.repartitionByRange("_order", "doc_id").sortWithinPartitions("_order", "doc_id", content)
    # Ids go to and from Python as text: beside a null, pandas would round large ones.
    ordered = ordered.select(F.col("doc_id").cast("string"), content)
    # Spark's own compression would find nothing left to gain.
    ordered.mapInPandas(encode, FILE_SCHEMA).write.option("compression", "none").parquet(path)


def read_token_files(path: str, spark: SparkSession) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in the files at `path`.

    `start` counts the ids of all documents before it; `ids_crc32` is the
    CRC-32 of the document's ids as little-endian 32-bit integers.
    """
    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    index = files.select("part", "segment", "n_ids")
    earlier = (Window.unboundedPreceding, -1)
    parts = index.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(*earlier)), F.lit(0)).alias("before"))
    within = F.sum("n_ids").over(Window.partitionBy("part").orderBy("segment").rowsBetween(*earlier))
    first = index.withColumn("within", F.coalesce(within, F.lit(0))).join(parts, "part").select(
        "part", "segment", (F.col("before") + F.col("within")).alias("first"))

    def decode(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in parts:
            for row in rows.itertuples():
                ids = np.concatenate([from_planes(list(b["planes"]), b["n_ids"]) for b in row.blocks])
                ends = np.cumsum(row.n_tokens, dtype=np.int64)
                starts = ends - row.n_tokens
                yield pd.DataFrame({
                    "part": row.part, "segment": row.segment, "doc_id": row.doc_ids, "offset": starts,
                    "n_tokens": np.asarray(row.n_tokens, dtype=np.int64),
                    "ids_crc32": [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts, ends)]})

    read = files.select("part", "segment", F.col("doc_ids").cast("array<string>"), "n_tokens", "blocks").mapInPandas(
        decode, "part int, segment int, doc_id string, offset long, n_tokens long, ids_crc32 long")
    return read.join(first, ["part", "segment"]).select(
        F.col("doc_id").cast("long"), (F.col("first") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")
