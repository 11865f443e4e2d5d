"""Shards of near-equal size over fixed virtual slots.

Records are hashed into thousands of slots, whose number never changes. A small
map says which shard owns each slot. Balancing needs only the bytes of each
slot: slots move from the fullest shard to the emptiest until no move brings
two shards closer together. Each edit of the map is a new version; a record
moves only if its slot does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railprobe.session import materialize

SLOTS = 8192


def slot_records(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """(doc_id, size, text_crc32, virtual_slot) for every record.

    `size` is the text's length in bytes plus one for its end; a null text has no bytes.
    """
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    ).withColumn("virtual_slot", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(slots)).cast("int"))


def rebalance(owner: list[int], sizes: list[int], shards: int) -> list[int]:
    """A new map of slots to shards 0 to `shards` - 1, changed from `owner` as little as balance allows.

    `sizes` has the bytes of each slot. Slots of shards that are no longer
    wanted move first.
    """
    owned: list[set[int]] = [set() for _ in range(shards)]
    load = [0] * shards
    homeless = []
    for slot, shard in enumerate(owner):
        if shard < shards:
            owned[shard].add(slot)
            load[shard] += sizes[slot]
        else:
            homeless.append(slot)
    for slot in sorted(homeless, key=lambda s: -sizes[s]):
        to = load.index(min(load))
        owned[to].add(slot)
        load[to] += sizes[slot]
    while True:
        full, empty = load.index(max(load)), load.index(min(load))
        gap = load[full] - load[empty]
        movable = [s for s in owned[full] if 0 < sizes[s] < gap]
        if not movable:
            break
        slot = min(movable, key=lambda s: (abs(2 * sizes[s] - gap), s))
        owned[full].remove(slot)
        owned[empty].add(slot)
        load[full] -= sizes[slot]
        load[empty] += sizes[slot]
    new = [0] * len(owner)
    for shard, own in enumerate(owned):
        for slot in own:
            new[slot] = shard
    return new


def write_map(spark: SparkSession, path: str, version: int, owner: list[int]) -> None:
    """Add a version of the slot map to the table at `path`."""
    spark.createDataFrame(list(enumerate(owner)), "virtual_slot int, shard int").coalesce(1).write.mode(
        "errorifexists").parquet(f"{path}/version={version}")


def read_map(spark: SparkSession, path: str, version: int) -> list[int]:
    """One version of the slot map; its length is the fixed number of slots."""
    rows = spark.read.parquet(f"{path}/version={version}").orderBy("virtual_slot").collect()
    return [r.shard for r in rows]


def slot_sizes(records: DataFrame, slots: int = SLOTS) -> list[int]:
    """Bytes in each slot: one number per slot, whatever the number of records."""
    sizes = [0] * slots
    for slot, size in records.groupBy("virtual_slot").agg(F.sum("size")).collect():
        sizes[slot] = size
    return sizes


def shard_records(docs: DataFrame, map_path: str, shards: int = 8, slots: int = SLOTS) -> DataFrame:
    """Put every record into a shard; the shards' bytes are near equal.

    Version 0 of the map at `map_path` deals the slots in turn, version 1 is
    balanced by bytes. Returns doc_id, size, text_crc32, virtual_slot, shard
    and position, the record's place in its shard, counted from 0 without a
    gap. Null texts are records of size 1; equal rows are separate records.
    """
    spark = docs.sparkSession
    records = materialize(slot_records(docs, slots), "slot-records")
    write_map(spark, map_path, 0, [s % shards for s in range(slots)])
    write_map(spark, map_path, 1, rebalance(read_map(spark, map_path, 0), slot_sizes(records, slots), shards))
    # One row per slot: where the slot's records begin in its shard.
    counts = records.groupBy("virtual_slot").agg(F.count(F.lit(1)).alias("n"))
    owner = spark.read.parquet(f"{map_path}/version=1")
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    first = owner.join(counts, "virtual_slot").select(
        "virtual_slot", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    turn = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32")) - 1
    return (records.withColumn("turn", turn).join(F.broadcast(first), "virtual_slot")
            .select("doc_id", "size", "text_crc32", "virtual_slot", "shard",
                    (F.col("first") + F.col("turn")).alias("position")))
