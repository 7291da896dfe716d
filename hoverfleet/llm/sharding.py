"""Placing rows on shards by a lookup table that all shards filled in turns.

Every shard has its own order of preference over the slots of a prime-sized table. Shards take
turns claiming the first free slot they prefer, as often as their weight says. A key hashes to a
slot and the slot names the shard: placement takes constant time, shards get even shares, and
adding or removing one moves little besides its own rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoverfleet.llm.tables import read_table

#: Slots of the table; a prime, so that every stride visits all of them. It bounds the broadcast.
SLOTS = 65_537
SHARDS = {f"shard-{k:03d}": 1 for k in range(64)}


def fill_table(shards: Mapping[str, int], slots: int = SLOTS) -> list[str]:
    """The shard of every slot.

    ``shards`` maps names to whole weights of 1 or more: the turns taken in each round. Names are
    taken in sorted order, so the table depends on nothing else.
    """
    if not shards or min(shards.values()) < 1 or sum(shards.values()) > slots // 100:
        raise ValueError(f"shards need weights of 1 or more that add up to {slots // 100} at most")
    if slots < 3 or any(slots % k == 0 for k in range(2, int(slots**0.5) + 1)):
        raise ValueError("the number of slots must be a prime")
    turns = []
    for name in sorted(shards):
        digest = hashlib.sha256(name.encode()).digest()
        at, stride = int.from_bytes(digest[:8]) % slots, int.from_bytes(digest[8:16]) % (slots - 1) + 1
        turns.append([name, at, stride, shards[name]])
    owner: list[str | None] = [None] * slots
    free = slots
    while free:
        for turn in turns:
            name, at, stride, weight = turn
            for _ in range(min(weight, free)):
                while owner[at] is not None:
                    at = (at + stride) % slots
                owner[at] = name
                free -= 1
            turn[1] = at
    return owner


def assign_shards(df: DataFrame, keys: list[str], shards: Mapping[str, int] = SHARDS, slots: int = SLOTS) -> DataFrame:
    """``df`` with its ``slot`` and ``shard`` (columns of these names are replaced).

    Rows with equal keys go to one shard; a null key counts as a value of its own. The table of
    slots is broadcast: it has ``slots`` rows, whatever the size of ``df``.
    """
    table = df.sparkSession.createDataFrame(list(enumerate(fill_table(shards, slots))), "slot int, shard string")
    kept = [c for c in df.columns if c not in ("slot", "shard")]
    # The hash skips nulls, so their places are hashed too.
    known = [F.col(k).isNull() for k in keys]
    placed = df.withColumn("slot", F.pmod(F.xxhash64(*keys, *known), F.lit(slots)).cast("int")).select(*kept, "slot")
    return placed.join(F.broadcast(table), "slot").select(*kept, "slot", "shard")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, by its id."""
    return assign_shards(read_table(spark, data_dir, "documents").select("doc_id"), ["doc_id"])
