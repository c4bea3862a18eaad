"""Shards of near-equal size through a fixed number of virtual slots.

Records hash into slots once and for ever; a small versioned map says which shard holds each slot.
Rebalancing and growing write a new version of the map that moves as few slots as needed, so most
records stay where they are.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from larkspur.session import cut_lineage, fresh_folder

SLOTS = 4096


def record_size() -> Column:
    """UTF-8 bytes of the text, plus one."""
    return (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")


def virtual_slot(slots: int = SLOTS) -> Column:
    """The slot of a record: a hash of its id and text, so that rows under one id spread out."""
    return F.pmod(F.xxhash64("doc_id", "text"), F.lit(slots)).cast("int")


def slot_sizes(records: DataFrame, slots: int = SLOTS) -> dict[int, int]:
    """Bytes held by each slot in use: at most ``slots`` figures."""
    rows = records.groupBy(virtual_slot(slots).alias("virtual_slot")).agg(F.sum(record_size()).alias("bytes"))
    return {row.virtual_slot: row.bytes for row in rows.collect()}


def rebalanced(sizes: dict[int, int], shards: int, current: dict[int, int] | None = None,
               slots: int = SLOTS, slack: float = 0.01) -> dict[int, int]:
    """A slot-to-shard map with near-equal bytes that keeps the slots of ``current`` where it can.

    A shard gives up slots, the smallest first, only while it holds more than its share and
    ``slack``. Loose slots then go, the largest first, to the emptiest shard.
    """
    share = sum(sizes.values()) / shards * (1 + slack)
    kept, loads = {}, [0] * shards
    for slot in sorted(range(slots), key=lambda slot: (-sizes.get(slot, 0), slot)):
        shard = (current or {}).get(slot)
        if shard is not None and shard < shards and loads[shard] + sizes.get(slot, 0) <= share:
            kept[slot] = shard
            loads[shard] += sizes.get(slot, 0)
    heap = [(load, shard) for shard, load in enumerate(loads)]
    heapq.heapify(heap)
    for slot in sorted(set(range(slots)) - set(kept), key=lambda slot: (-sizes.get(slot, 0), slot)):
        load, shard = heapq.heappop(heap)
        kept[slot] = shard
        heapq.heappush(heap, (load + sizes.get(slot, 0), shard))
    return kept


def store_map(spark: SparkSession, slot_map: dict[int, int], folder: str, version: int) -> None:
    """Write a version of the map; an existing version is never overwritten."""
    rows = spark.createDataFrame(sorted(slot_map.items()), "virtual_slot int, shard int")
    rows.coalesce(1).write.mode("error").parquet(f"{folder}/version={version}")


def load_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    """One version of a stored map: ``virtual_slot`` and ``shard``."""
    return spark.read.parquet(f"{folder}/version={version}")


def assign(records: DataFrame, slot_map: DataFrame, slots: int = SLOTS) -> DataFrame:
    """All records with ``virtual_slot`` and ``shard``; columns of these names are replaced.

    The map has one row per slot, which bounds what is broadcast.
    """
    return (records.drop("shard").withColumn("virtual_slot", virtual_slot(slots))
            .join(F.broadcast(slot_map), "virtual_slot"))


def build_map(records: DataFrame, shards: int, slots: int = SLOTS) -> DataFrame:
    """Weigh the slots of the records and store the first version of their map in a new folder."""
    spark, folder = records.sparkSession, fresh_folder(records.sparkSession, "slot-map")
    store_map(spark, rebalanced(slot_sizes(records, slots), shards, slots=slots), folder, 1)
    return load_map(spark, folder, 1)


def shard_places(documents: DataFrame, shards: int = 8, slots: int = SLOTS) -> DataFrame:
    """Shard of every document and its place in that shard, counted from 0 without gaps.

    Places are numbered inside each virtual slot and shifted by the rows of the shard's earlier
    slots, so no shard is ever gathered in one task. Null texts weigh one byte; an empty table
    gives no rows.
    """
    rows = cut_lineage(assign(documents.select("doc_id", "text"), build_map(documents, shards, slots), slots).select(
        "doc_id", record_size().alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        "shard", "virtual_slot"))
    counts = rows.groupBy("shard", "virtual_slot").count()
    earlier = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("virtual_slot", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
    inside = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return (rows.withColumn("place", F.row_number().over(inside) - 1).join(F.broadcast(starts), "virtual_slot")
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                    (F.col("start") + F.col("place")).cast("long").alias("slot"),
                    F.lit(None).cast("int").alias("grown_shard"), "virtual_slot"))
