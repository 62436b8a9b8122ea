"""Placement of rows on shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table of prime
size, and the shards take turns claiming their next free slot. All shards end up
with almost equally many slots, and adding or removing a shard moves few of them.
The table has a fixed size, so it can be broadcast and a row finds its shard in
constant time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.workspace import documents

SLOTS = 65_537
SHARDS = tuple(f"shard-{i:04d}" for i in range(256))


def lookup_table(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """Number of the shard that owns each slot; ``slots`` must be a prime above the shards."""
    if not 0 < len(shards) < slots or any(slots % i == 0 for i in range(2, int(slots**0.5) + 1)):
        raise ValueError("the number of slots must be a prime larger than the number of shards")
    if len(set(shards)) < len(shards):
        raise ValueError("shard names must differ")
    next_slot, step = [], []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        next_slot.append(int.from_bytes(digest[:8], "big") % slots)
        step.append(int.from_bytes(digest[8:16], "big") % (slots - 1) + 1)
    owner = [-1] * slots
    left = slots
    while left:
        for i in range(len(shards)):
            at = next_slot[i]
            while owner[at] >= 0:
                at = (at + step[i]) % slots
            owner[at] = i
            next_slot[i] = (at + step[i]) % slots
            left -= 1
            if not left:
                break
    return owner


def place(df: DataFrame, key: str, shards: Sequence[str] = SHARDS, slots: int = SLOTS) -> DataFrame:
    """``df`` with ``slot`` and ``shard``, which depend on ``key`` alone.

    Rows without a key are spread by all their values. Equal keys share a shard;
    columns named ``slot`` or ``shard`` are replaced.
    """
    spark = df.sparkSession
    table = spark.createDataFrame(
        [(i, shards[s]) for i, s in enumerate(lookup_table(shards, slots))], "_slot int, _shard string"
    )
    df = df.drop("slot", "shard")
    spread = F.when(F.col(key).isNull(), F.xxhash64(*df.columns)).otherwise(F.xxhash64(key))
    placed = df.withColumn("slot", F.pmod(spread, F.lit(slots)).cast("int"))
    return placed.join(F.broadcast(table), F.col("slot") == F.col("_slot")).drop("_slot").withColumnRenamed("_shard", "shard")


def write_shards(placed: DataFrame, path: str) -> None:
    """One folder per shard; rows of a shard are spread over the writers and stay in few files."""
    placed.write.partitionBy("shard").parquet(path)


def run_shard_documents(spark: SparkSession, source: str) -> DataFrame:
    """Slot and shard of every document."""
    return place(documents(spark, source), "doc_id").select("doc_id", "slot", "shard", "n_chars")
