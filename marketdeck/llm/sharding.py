"""Sharding by fixed virtual slots.

Documents are hashed into a fixed number of slots, many more than there are shards. Only the
slots are dealt to shards, by a small versioned map. The map is packed by the bytes that each
slot holds, and later versions edit it: growing by a shard moves a few slots into the new shard
and leaves every other document where it is.

The map and the slot totals have one row per slot (4,096 unless told otherwise), which bounds
what is collected and broadcast whatever the size of the corpus.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketdeck.llm.storage import keep, unused_name
from marketdeck.session import run_folder
from marketdeck.streaming.microbatch import path_exists

SLOTS = 4096
RECORD_OVERHEAD = 8  # bytes that a shard file spends on each document besides its text


def record_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text plus the record overhead; a NULL text has none."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + RECORD_OVERHEAD


def slot_of(key: Column, text: Column, slots: int = SLOTS) -> Column:
    """The virtual slot of a document. The text takes part so that rows without a key, or with
    a repeated one, spread over the slots."""
    return F.pmod(F.xxhash64(key, text), F.lit(slots)).cast("int")


def pack_slots(totals: dict[int, int], shards: int, slots: int = SLOTS) -> dict[int, int]:
    """The first map: largest slot first, each to the shard with the fewest bytes."""
    heap = [(0, shard) for shard in range(shards)]
    out = {}
    for slot in sorted(range(slots), key=lambda s: (-totals.get(s, 0), s)):
        filled, shard = heapq.heappop(heap)
        out[slot] = shard
        heapq.heappush(heap, (filled + totals.get(slot, 0), shard))
    return out


def rebalance(slot_map: dict[int, int], totals: dict[int, int], shards: int,
              tolerance: float = 0.01) -> dict[int, int]:
    """Edit a map for ``shards`` shards, moving few slots.

    Slots leave the fullest shard for the emptiest one, the largest that fits first, until all
    shards are within ``tolerance`` of the mean or no move narrows the gap. Slots of shards that
    no longer exist move first.
    """
    out = dict(slot_map)
    filled = {shard: 0 for shard in range(shards)}
    held = defaultdict(list)
    homeless = []
    for slot, shard in sorted(out.items()):
        if shard >= shards:
            homeless.append(slot)
        else:
            filled[shard] += totals.get(slot, 0)
            held[shard].append(slot)
    for slot in sorted(homeless, key=lambda s: (-totals.get(s, 0), s)):
        shard = min(filled, key=lambda k: (filled[k], k))
        out[slot] = shard
        filled[shard] += totals.get(slot, 0)
        held[shard].append(slot)
    mean = sum(filled.values()) / shards
    while True:
        full = max(filled, key=lambda k: (filled[k], -k))
        empty = min(filled, key=lambda k: (filled[k], k))
        gap = filled[full] - filled[empty]
        if filled[full] <= mean * (1 + tolerance) and filled[empty] >= mean * (1 - tolerance):
            return out
        fits = [s for s in held[full] if 0 < totals.get(s, 0) <= gap / 2]
        if not fits:
            return out
        slot = max(fits, key=lambda s: (totals.get(s, 0), -s))
        held[full].remove(slot)
        held[empty].append(slot)
        filled[full] -= totals.get(slot, 0)
        filled[empty] += totals.get(slot, 0)
        out[slot] = empty


def write_map(spark: SparkSession, folder: str, version: int, slot_map: dict[int, int]) -> None:
    """Store one version of the map beside the earlier ones."""
    rows = [(int(slot), int(shard)) for slot, shard in sorted(slot_map.items())]
    spark.createDataFrame(rows, "virtual_slot int, shard int").coalesce(1) \
        .write.parquet(f"{folder}/version={version}")


def read_map(spark: SparkSession, folder: str, version: int) -> dict[int, int]:
    rows = spark.read.parquet(f"{folder}/version={version}").collect()
    return {r.virtual_slot: r.shard for r in rows}


def next_map(spark: SparkSession, totals: dict[int, int], shards: int, slots: int, folder: str | None) -> dict[int, int]:
    """The map for the present bytes per slot, stored as the next version in ``folder``.

    The latest version there is edited, which leaves most documents where they are. Without one, or
    if it has another number of slots, slots are dealt anew.
    """
    folder, latest, slot_map = folder or run_folder(spark, "slot_map"), 0, None
    if path_exists(spark, folder):
        latest = spark.read.parquet(folder).agg(F.max("version")).first()[0]
        slot_map = read_map(spark, folder, latest)
    if slot_map is not None and len(slot_map) == slots:
        slot_map = rebalance(slot_map, totals, shards)
    else:
        slot_map = pack_slots(totals, shards, slots)
    write_map(spark, folder, latest + 1, slot_map)
    return slot_map


def slot_totals(docs: DataFrame, slot: str, size: str) -> dict[int, int]:
    """Bytes per slot, summed before the shuffle; one row per slot reaches the driver."""
    return {r[0]: r[1] for r in docs.groupBy(slot).agg(F.sum(size)).collect()}


def _map_frame(spark: SparkSession, slot_map: dict[int, int], slot: str, shard: str) -> DataFrame:
    return F.broadcast(spark.createDataFrame(list(slot_map.items()), f"`{slot}` int, `{shard}` int"))


def shard_documents(docs: DataFrame, shards: int, slots: int = SLOTS, key: str = "doc_id",
                    text: str = "text", map_folder: str | None = None) -> DataFrame:
    """Every column of ``docs`` with the shard of each document, at near equal bytes per shard.

    The texts are not shuffled: each row looks its slot up in the broadcast map. Where ``map_folder``
    holds a map from an earlier run, it is edited and stored as the next version, so documents stay
    in their shards but for the slots that even out the bytes. The default is a new folder of this
    run. NULL texts count no
    bytes, repeated rows stay together, and an empty table gives an empty result. The added
    column is named ``shard``, or ``shard_`` if the input has a column of that name.
    """
    spark = docs.sparkSession
    slot, size, shard = (unused_name(docs, n) for n in ("virtual_slot", "record_size", "shard"))
    placed = docs.withColumn(slot, slot_of(F.col(key), F.col(text), slots))
    totals = slot_totals(placed.select(slot, record_bytes(F.col(text)).alias(size)), slot, size)
    slot_map = next_map(spark, totals, shards, slots, map_folder)
    return placed.join(_map_frame(spark, slot_map, slot, shard), slot).select(*docs.columns, shard)


def shard_positions(docs: DataFrame, shards: int, slots: int = SLOTS, map_folder: str | None = None) -> DataFrame:
    """Where each document lies: its shard and its place among the shard's documents.

    Places are counted in two steps, rows within a virtual slot and slots within a shard, so no
    task sorts a whole shard. Returns doc_id, size, text_crc32, virtual_slot, shard and the
    gapless position. A NULL text has the checksum of no bytes. ``map_folder`` is as for
    ``shard_documents``.
    """
    spark = docs.sparkSession
    sized = keep(docs.select(
        "doc_id", record_bytes(F.col("text")).alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit(""))).cast("long").alias("text_crc32"),
        slot_of(F.col("doc_id"), F.col("text"), slots).alias("virtual_slot")), "record_sizes")
    held = {r[0]: (r[1], r[2]) for r in sized.groupBy("virtual_slot")
            .agg(F.sum("size"), F.count(F.lit(1))).collect()}
    slot_map = next_map(spark, {s: b for s, (b, _) in held.items()}, shards, slots, map_folder)
    before, starts = defaultdict(int), []
    for slot, shard in sorted(slot_map.items()):
        starts.append((slot, shard, before[shard]))
        before[shard] += held.get(slot, (0, 0))[1]
    starts = F.broadcast(spark.createDataFrame(starts, "virtual_slot int, shard int, start long"))
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size")
    return sized.withColumn("place", F.row_number().over(within)).join(starts, "virtual_slot") \
        .select("doc_id", "size", "text_crc32", "virtual_slot", "shard",
                (F.col("start") + F.col("place") - 1).alias("position"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The 24 shards of the documents table, at near equal bytes."""
    placed = shard_positions(spark.read.parquet(f"{root}/documents.parquet"), shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("position").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
                         "virtual_slot")
