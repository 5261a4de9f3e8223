"""Shards of near-equal bytes over fixed virtual slots.

Every row hashes to one of a few thousand slots for good. Bytes and rows are
summed per slot, and a small map says which shard holds which slot. Only this
map is edited when shards are added or have drifted apart, and each edit is a
new version, so a reader can stay on the version with which it began.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratum.sources.io import Records

SLOTS = 4096


def in_slots(rows: DataFrame, key: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """Add the slot of each row as ``virtual_slot``. A null key has a slot like any other key."""
    return rows.withColumn("virtual_slot", F.pmod(F.xxhash64(key), F.lit(slots)).cast("int"))


def slot_loads(rows: DataFrame, size: str = "size") -> DataFrame:
    """Bytes and rows of each slot that has rows; never more rows than slots."""
    return rows.groupBy("virtual_slot").agg(F.sum(size).alias("bytes"), F.count("*").alias("rows"))


def first_map(loads: dict[int, int], shards: int, slots: int = SLOTS) -> dict[int, int]:
    """Give the heaviest slot that is left to the lightest shard, and so on; slots without rows count as one byte."""
    heap, out = [(0, s) for s in range(shards)], {}
    for slot in sorted(range(slots), key=lambda s: (-loads.get(s, 0), s)):
        held, shard = heapq.heappop(heap)
        out[slot] = shard
        heapq.heappush(heap, (held + max(loads.get(slot, 0), 1), shard))
    return out


def rebalanced(old: dict[int, int], loads: dict[int, int], shards: int) -> dict[int, int]:
    """Edit a map for new loads or more shards: slots leave shards above the mean, heaviest first, and no others move."""
    out, held = dict(old), [0] * shards
    for slot, shard in old.items():
        held[shard] += loads.get(slot, 0)
    mean = sum(held) / shards
    for slot in sorted(old, key=lambda s: (-loads.get(s, 0), s)):
        size, shard = loads.get(slot, 0), out[slot]
        to = min(range(shards), key=lambda s: (held[s], s))
        if size and held[shard] - size >= mean and held[to] + size <= max(mean, held[shard] - size):
            held[shard] -= size
            held[to] += size
            out[slot] = to
    return out


def slot_map(maps: Records, loads: dict[int, int], shards: int, slots: int = SLOTS) -> dict[int, int]:
    """The stored map, edited for these loads and shards and stored as a new version if that moves a slot; the first time a new one."""
    stored = {int(slot): int(shard) for slot, shard in maps.read().items()}
    fits = len(stored) == slots and max(stored.values()) < shards
    found = rebalanced(stored, loads, shards) if fits else first_map(loads, shards, slots)
    if found != stored:
        maps.write({str(slot): str(shard) for slot, shard in found.items()})
    return found


def place_in_shards(rows: DataFrame, slot_map: dict[int, int], loads: DataFrame, order: list[str]) -> DataFrame:
    """Add each row's ``shard`` and its place there, ``slot``, from 0 without gaps. Rows are numbered within virtual slots, not whole shards."""
    spark = rows.sparkSession
    shards = spark.createDataFrame(sorted(slot_map.items()), "virtual_slot int, shard int")
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    begins = loads.join(F.broadcast(shards), "virtual_slot").select("virtual_slot", "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("begins"))
    numbered = rows.withColumn("number", F.row_number().over(Window.partitionBy("virtual_slot").orderBy(*order)) - 1)
    return numbered.join(F.broadcast(begins), "virtual_slot").withColumn("slot", (F.col("begins") + F.col("number")).cast("long")).drop("begins", "number")


def shard_documents(docs: DataFrame, maps: str, shards: int = 8, slots: int = SLOTS) -> DataFrame:
    """Spread documents over shards of near-equal bytes by the slot map that ``maps`` holds.

    A document's size is its UTF-8 bytes plus one; a null text has none. Repeated
    rows have places of their own. A second run on grown data moves only the slots
    that even out the shards.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = in_slots(docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")), slots=slots)
    loads = docs.sparkSession.createDataFrame(slot_loads(rows).collect(), "virtual_slot int, bytes long, rows long")
    found = slot_map(Records(docs.sparkSession, maps), {r.virtual_slot: r.bytes for r in loads.collect()}, shards, slots)
    placed = place_in_shards(rows, found, loads, ["doc_id", "text_crc32", "size"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
