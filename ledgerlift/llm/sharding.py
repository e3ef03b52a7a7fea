"""Sharding by virtual slots: records hash into fixed slots, and a small map gives each slot a shard.

Slots never change; only the map does. It is versioned, and a rebalance edits
it so that few slots move. All of it is DataFrame code.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerlift.session import stable, work_path

N_SHARDS = 24
N_SLOTS = 4096
RECORD_OVERHEAD = 8


def record_bytes(text: str = "text") -> Column:
    """The UTF-8 bytes of a record's text (none if it is missing), plus a fixed overhead."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + RECORD_OVERHEAD).cast("long")


def virtual_slot(key: str = "doc_id", n_slots: int = N_SLOTS) -> Column:
    """The fixed virtual slot of a record. Its size takes part, so a key that repeats doesn't fill one slot."""
    return F.pmod(F.xxhash64(F.col(key), record_bytes()), F.lit(n_slots)).cast("int")


def balance_slots(slot_bytes: DataFrame, n_shards: int = N_SHARDS, current: DataFrame | None = None) -> DataFrame:
    """A slot-to-shard map (``virtual_slot``, ``shard``) with near-equal bytes for each shard.

    ``slot_bytes`` holds ``virtual_slot`` and ``bytes``. Largest first, a slot
    stays where the ``current`` map has it if that shard has room; any other
    slot goes to the emptiest shard. The slots are folded up in one row, whose
    size the number of slots bounds.
    """
    slots = slot_bytes.select("virtual_slot", "bytes")
    slots = slots.join(F.broadcast(current.select("virtual_slot", F.col("shard").alias("home"))), "virtual_slot", "left") if current is not None \
        else slots.withColumn("home", F.lit(None).cast("int"))
    n = F.lit(n_shards)
    packed = slots.where("bytes > 0").agg(F.sort_array(F.collect_list(F.struct(
        F.col("home").isNull().alias("homeless"), (-F.col("bytes")).alias("order"), "virtual_slot", "bytes", "home"))).alias("slots"),
        (F.sum("bytes") / n).alias("fair"))

    def place(state: Column, slot: Column) -> Column:
        emptiest = F.array_position(state["loads"], F.array_min(state["loads"])).cast("int") - 1
        has_room = (slot["home"] < n) & (F.get(state["loads"], slot["home"]) + slot["bytes"] <= F.col("fair"))
        chosen = F.array(F.when(has_room, slot["home"]).otherwise(emptiest))
        return F.get(F.transform(chosen, lambda shard: F.struct(
            F.transform(state["loads"], lambda load, i: load + F.when(i == shard, slot["bytes"]).otherwise(F.lit(0).cast("long"))).alias("loads"),
            F.concat(state["placed"], F.array(F.struct(slot["virtual_slot"].alias("virtual_slot"), shard.alias("shard")))).alias("placed"))), F.lit(0))

    start = F.struct(F.array_repeat(F.lit(0).cast("long"), n).alias("loads"),
                     F.array().cast("array<struct<virtual_slot:int,shard:int>>").alias("placed"))
    return packed.select(F.inline(F.aggregate("slots", start, place)["placed"]))


def write_slot_map(slot_map: DataFrame, path: str, version: int) -> DataFrame:
    """Store a version of the map beside the earlier ones, and return it as stored."""
    slot_map.coalesce(1).write.parquet(f"{path}/version={version}")
    return read_slot_map(slot_map.sparkSession, path, version)


def read_slot_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    return spark.read.schema("virtual_slot int, shard int").parquet(f"{path}/version={version}")


def place_records(slotted: DataFrame, slot_map: DataFrame, order: list[str]) -> DataFrame:
    """Add ``shard`` and ``slot``, the record's place in its shard, gapless from 0, to slotted records.

    Places are counted within each virtual slot and then moved on by the sizes
    of the shard's earlier slots, so no task sees a whole shard.
    """
    ahead = W.partitionBy("shard").orderBy("virtual_slot").rowsBetween(W.unboundedPreceding, -1)
    offsets = slotted.groupBy("virtual_slot").agg(F.count("*").alias("n")).join(F.broadcast(slot_map), "virtual_slot") \
        .select("virtual_slot", "shard", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("ahead"))
    place = F.row_number().over(W.partitionBy("virtual_slot").orderBy(*order))
    return slotted.withColumn("slot", place).join(F.broadcast(offsets), "virtual_slot") \
        .withColumn("slot", (F.col("slot") - 1 + F.col("ahead")).cast("long")).drop("ahead")


def slot_sizes(slotted: DataFrame) -> DataFrame:
    return slotted.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"))


def shard_of_documents(docs: DataFrame, map_path: str, n_shards: int = N_SHARDS, n_slots: int = N_SLOTS) -> DataFrame:
    """The shard and place of each document: ``doc_id``, ``size``, ``text_crc32``, ``virtual_slot``, ``shard``, ``slot``.

    ``docs`` needs ``doc_id`` and ``text``; the first version of the slot map is
    written to ``map_path``. Shards come out near equal in bytes, as far as
    single records allow. A missing text counts as an empty one, a missing id as
    a key like any other; repeated rows each get a place of their own, and an
    empty table gives an empty result.
    """
    slotted = stable(docs.select(
        "doc_id", record_bytes().alias("size"), F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        virtual_slot(n_slots=n_slots).alias("virtual_slot")), "slotted-documents")
    slot_map = write_slot_map(balance_slots(slot_sizes(slotted), n_shards), map_path, 1)
    return place_records(slotted, slot_map, ["doc_id", "size", "text_crc32"])


def with_shards(docs: DataFrame, map_path: str, n_shards: int = N_SHARDS, n_slots: int = N_SLOTS) -> DataFrame:
    """``docs`` with the column ``shard``; one of that name is replaced.

    Cases are those of ``shard_of_documents``. The text passes through without a shuffle.
    """
    slotted = docs.select(virtual_slot(n_slots=n_slots).alias("virtual_slot"), record_bytes().alias("size"))
    slot_map = write_slot_map(balance_slots(slot_sizes(slotted), n_shards), map_path, 1)
    own = docs.select(F.struct("*").alias("document"), virtual_slot(n_slots=n_slots).alias("virtual_slot"))
    placed = own.join(F.broadcast(slot_map.withColumnRenamed("shard", "own_shard")), "virtual_slot")
    return placed.select("document.*", "own_shard").drop("shard").withColumnRenamed("own_shard", "shard")


def new_map_path(spark: SparkSession) -> str:
    """A new place for slot maps in the session's working folder."""
    return work_path(spark, "slot_maps", uuid.uuid4().hex)


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard and place, with near-equal bytes in each shard."""
    placed = shard_of_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), new_map_path(spark))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
