"""Balanced shards of a corpus by fixed virtual slots.

Every record is hashed into one of a few thousand slots for good. A stored,
versioned map says which shard holds each slot. Rebalancing edits the map so
that shards get near equal bytes; records never change their slot, and a new
version moves only the slots it has to.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOTS = 8192


def slot_of(id_col: str, text_crc_col: str, slots: int = SLOTS) -> Column:
    """Virtual slot of a record, from its id and its content's checksum."""
    return F.pmod(F.xxhash64(id_col, text_crc_col), F.lit(slots)).cast("int")


def rebalance(loads: dict[int, int], shard_of: dict[int, int], shards: int) -> dict[int, int]:
    """Edits a slot-to-shard map so that the shards' loads are near equal.

    Slots of shards that hold more than their share are given up, largest first
    where they fit the surplus, and go one by one to the emptiest shard. Small
    slots then trade places while that narrows the gap. Unknown slots are new.
    """
    goal = sum(loads.values()) / shards
    held: dict[int, list[int]] = {s: [] for s in range(shards)}
    free = [slot for slot in loads if shard_of.get(slot, -1) not in held]
    for slot in loads:
        if shard_of.get(slot, -1) in held:
            held[shard_of[slot]].append(slot)
    total = {s: sum(loads[x] for x in own) for s, own in held.items()}
    for shard, own in held.items():
        for slot in sorted(own, key=lambda x: (-loads[x], x)):
            if total[shard] - loads[slot] >= goal or (total[shard] > goal and loads[slot] <= 2 * (total[shard] - goal)):
                total[shard] -= loads[slot]
                free.append(slot)
    after = {slot: shard_of[slot] for slot in loads if slot not in set(free)}
    emptiest = [(t, s) for s, t in total.items()]
    heapq.heapify(emptiest)
    for slot in sorted(free, key=lambda x: (-loads[x], x)):
        load, shard = heapq.heappop(emptiest)
        after[slot] = shard
        heapq.heappush(emptiest, (load + loads[slot], shard))
    return after


def assign_shards(
    records: DataFrame, id_col: str, text_col: str, map_path: str, shards: int = 8, slots: int = SLOTS
) -> DataFrame:
    """(``id_col``, size, text_crc32, virtual_slot, shard, slot, map_version) of every record.

    ``size`` is the text's UTF-8 bytes plus one; a null text counts as none.
    ``slot`` numbers the records of each shard from zero without gaps.
    The slot map is kept under ``map_path`` as one Parquet folder per version:
    version 0 deals the slots out evenly, and each call that finds the bytes out
    of balance adds the next version. The map has at most ``slots`` rows.
    """
    spark = records.sparkSession
    sized = records.select(
        F.col(id_col).alias("id"),
        (F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + 1).alias("size"),
        F.crc32(F.coalesce(F.col(text_col), F.lit(""))).alias("text_crc32"),
    ).withColumn("virtual_slot", slot_of("id", "text_crc32", slots))
    loads = sized.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("records"))
    # One row per slot, whatever the corpus holds.
    stored = {r["virtual_slot"]: (r["bytes"], r["records"]) for r in loads.collect()}
    versions = _versions(records, map_path)
    if versions:
        version = versions[-1]
        held = {r["virtual_slot"]: r["shard"] for r in spark.read.parquet(_folder(map_path, version)).collect()}
    else:
        version, held = 0, {slot: slot % shards for slot in range(slots)}
        _store(records, map_path, version, held, stored)
    edited = held | rebalance({s: b for s, (b, _) in stored.items()}, held, shards)
    if edited != held:
        version, held = version + 1, edited
        _store(records, map_path, version, held, stored)
    # Records before each slot in its shard: slots of a shard stand in slot order.
    before, start = dict.fromkeys(range(shards), 0), {}
    for slot in sorted(stored):
        start[slot] = before[held[slot]]
        before[held[slot]] += stored[slot][1]
    places = spark.createDataFrame(
        [(slot, held[slot], start[slot]) for slot in stored], "virtual_slot int, shard int, first long"
    )
    within = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("id", "text_crc32")) - 1
    return (
        sized.withColumn("within", within)
        .join(F.broadcast(places), "virtual_slot")
        .select(
            F.col("id").alias(id_col),
            "size",
            "text_crc32",
            "virtual_slot",
            "shard",
            (F.col("first") + F.col("within")).alias("slot"),
            F.lit(version).alias("map_version"),
        )
    )


def _folder(map_path: str, version: int) -> str:
    return f"{map_path.rstrip('/')}/version={version:06d}"


def _versions(df: DataFrame, map_path: str) -> list[int]:
    """Complete versions of the map, oldest first."""
    spark = df.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(map_path)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    done = [s.getPath() for s in fs.listStatus(path)]
    done = [p for p in done if fs.exists(spark._jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))]
    return sorted(int(p.getName().split("=")[1]) for p in done)


def _store(df: DataFrame, map_path: str, version: int, held: dict[int, int], loads: dict) -> None:
    rows = [(slot, shard, int(loads.get(slot, (0, 0))[0])) for slot, shard in sorted(held.items())]
    table = df.sparkSession.createDataFrame(rows, "virtual_slot int, shard int, bytes long")
    table.coalesce(1).write.mode("overwrite").parquet(_folder(map_path, version))
