"""Even shards of a corpus that stay put as it grows.

Documents are hashed into ``SLOTS`` virtual slots, once and for all. A small stored
map says which shard holds each slot. When documents were added and a shard holds
too many bytes, the map is edited: slots leave the shards above the mean and go to
the emptiest ones, and every other document stays where it is. Each edit is a new
version of the map, so readers of an older one are not disturbed.

Documents without a key are hashed by their text. Equal rows lie in one slot and get
places of their own. NULL texts have no bytes, and a table without rows has an even
map. Only the bytes of each slot reach the driver.
"""

from __future__ import annotations

import hashlib
import heapq

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paidtrail.llm.words import read_texts
from paidtrail.session import checkpoint_dir, tables_dir
from paidtrail.sources.store import publish_version, read_published

SHARDS = 40
SLOTS = 4096
#: Parts of a slot, so that the places in a shard are numbered by many tasks.
CELLS = 64
#: A document takes this many bytes besides its text.
ROW_BYTES = 16
#: A map is edited once a shard exceeds the mean by this share.
TOLERANCE = 0.005
#: Places of equal rows are written out in blocks of this many.
_BLOCK = 1 << 16


def balance(load: np.ndarray, owner: np.ndarray, shards: int, tolerance: float = TOLERANCE) -> np.ndarray:
    """The shard of each slot after as few moves as even shards need; slots without one have owner -1.

    Slots of shards that no longer exist are placed anew.
    """
    owner = np.where(owner < shards, owner, -1)
    placed, mean = owner >= 0, load.sum() / shards
    held = np.bincount(owner[placed], load[placed], minlength=shards)
    if placed.all() and held.max() <= mean * (1 + tolerance):
        return owner
    for slot in range(len(load)):  # large and small ones alike, since small ones fill the gaps
        shard = owner[slot]
        if shard >= 0 and load[slot] and held[shard] - load[slot] >= mean:
            held[shard] -= load[slot]
            owner[slot] = -1
    for shard in np.flatnonzero(held > mean * (1 + tolerance)):  # what is left above the mean is less than a slot
        own = np.flatnonzero(owner == shard)
        slot = own[np.argmin(np.where(load[own] > 0, load[own], np.inf))]
        held[shard] -= load[slot]
        owner[slot] = -1
    emptiest = [(float(size), shard) for shard, size in enumerate(held)]
    heapq.heapify(emptiest)
    free = np.flatnonzero(owner < 0)
    for slot in free[np.argsort(-load[free], kind="stable")]:
        size, shard = heapq.heappop(emptiest)
        owner[slot] = shard
        # Slots without bytes take turns too, for the documents that they will get.
        heapq.heappush(emptiest, (size + max(float(load[slot]), 1e-3), shard))
    return owner


def _records(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Distinct (key, size, checksum) with their slot and cell, and how many rows are equal in them."""
    raw = F.coalesce(F.col(text), F.lit("")).cast("binary")
    rows = docs.select(F.col(key).alias("key"), (F.octet_length(raw) + ROW_BYTES).cast("bigint").alias("size"),
                       F.crc32(raw).alias("crc"))
    hashed: Column = F.when(F.col("key").isNull(), F.xxhash64("crc", "size")).otherwise(F.xxhash64("key"))
    return (rows.groupBy("key", "size", "crc").agg(F.count("*").alias("n"))
            .withColumn("slot", F.pmod(hashed, F.lit(SLOTS)).cast("int"))
            .withColumn("cell", F.pmod(F.xxhash64("key", "crc", F.lit(1)), F.lit(CELLS)).cast("int")))


def edited_map(records: DataFrame, location: str, shards: int) -> DataFrame:
    """The newest version of the slot map at ``location``, edited first if it is missing or uneven."""
    spark = records.sparkSession
    load, owner = np.zeros(SLOTS), np.full(SLOTS, -1)
    for slot, size in records.groupBy("slot").agg(F.sum(F.col("size") * F.col("n"))).collect():
        load[slot] = size
    stored = read_published(spark, location)
    if stored is not None:
        for slot, shard in stored.select("slot", "shard").collect():
            owner[slot] = shard
    edited = balance(load, owner, shards)
    if stored is None or (edited != owner).any():
        rows = list(zip(range(SLOTS), edited.tolist(), load.astype(np.int64).tolist()))
        publish_version(spark.createDataFrame(rows, "slot int, shard int, bytes bigint").coalesce(1), location)
    return read_published(spark, location)


def sharded(docs: DataFrame, location: str, shards: int = SHARDS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's shard and its place there, counted from 0 without gaps.

    Columns: the key, ``size`` and ``text_crc32`` of the text, ``shard``, ``place``
    and ``virtual_slot``. ``location`` keeps the versions of the slot map.
    """
    checkpoint_dir(docs.sparkSession)
    records = _records(docs, key, text).checkpoint()  # small rows, so that texts are read once
    slots = edited_map(records, location, shards).select("slot", "shard")
    cells = (records.groupBy("slot", "cell").agg(F.sum("n").alias("rows")).join(F.broadcast(slots), "slot")
             .withColumn("start", F.coalesce(F.sum("rows").over(
                 Window.partitionBy("shard").orderBy("slot", "cell").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
             .drop("rows"))
    within = Window.partitionBy("slot", "cell").orderBy("key", "size", "crc").rowsBetween(Window.unboundedPreceding, -1)
    first = F.col("start") + F.coalesce(F.sum("n").over(within), F.lit(0))
    return (records.join(F.broadcast(cells), ["slot", "cell"])  # SLOTS * CELLS rows at most
            .withColumn("first", first)
            .withColumn("block", F.explode(F.sequence(F.lit(0), (F.col("n") - 1).cast("bigint"), F.lit(_BLOCK))))
            .select(F.col("key").alias(key), "size", F.col("crc").alias("text_crc32"), "shard",
                    F.explode(F.sequence(F.col("first") + F.col("block"),
                                         F.col("first") + F.least(F.col("block") + _BLOCK, "n") - 1)).alias("place"),
                    F.col("slot").alias("virtual_slot")))


def run_sharding(spark: SparkSession, folder: str) -> DataFrame:
    """Documents dealt into shards of nearly equal bytes.

    The slot map is kept for each folder, so documents move only if the folder's
    contents changed and a shard outgrew the others.
    """
    name = hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:16]
    return sharded(read_texts(spark, folder), f"{tables_dir(spark)}/shard-maps/{name}").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")
