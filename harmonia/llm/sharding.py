"""Balanced shard placement by a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a prime-sized table and the
shards take turns, each claiming its next free slot, until the table is full. A row's
shard is the slot of its key's hash: one lookup. Adding or removing a shard moves few rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Prime, and over 100 slots for each of up to 600 shards: shares differ by under one percent.
TABLE_SIZE = 65_537


def lookup_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[int]:
    """The index of the shard that owns each slot; ``size`` must be prime and over the shard count."""
    if not shards or len(set(shards)) < len(shards):
        raise ValueError("shard names must be given and distinct")
    if size < len(shards) or any(size % k == 0 for k in range(2, int(size**0.5) + 1)):
        raise ValueError("size must be a prime of at least the number of shards")
    orders = []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        first = int.from_bytes(digest[:8], "big") % size
        step = int.from_bytes(digest[8:16], "big") % (size - 1) + 1 if size > 2 else 1
        orders.append([first, step])
    table, free = [-1] * size, size
    while free:
        for shard, order in enumerate(orders):
            while table[order[0]] >= 0:
                order[0] = (order[0] + order[1]) % size
            table[order[0]] = shard
            free -= 1
            if not free:
                break
    return table


def assign_shards(rows: DataFrame, key: str, shards: Sequence[str], size: int = TABLE_SIZE) -> DataFrame:
    """Add ``slot`` and ``shard`` to every row; columns of these names are replaced.

    Equal keys, NULL included (slot 0), share a shard; the key should be unique enough that no
    value holds a large part of the rows. Only the table of ``size`` slots is broadcast.
    """
    spark = rows.sparkSession
    owners = spark.createDataFrame(
        [(slot, shards[owner]) for slot, owner in enumerate(lookup_table(shards, size))],
        "__slot int, __shard string")
    slot = F.when(F.col(key).isNull(), 0).otherwise(
        F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(size))).cast("int")
    kept = [c for c in rows.columns if c.lower() not in ("slot", "shard")]
    return (rows.withColumn("__slot", slot).join(F.broadcast(owners), "__slot")
            .select(*kept, F.col("__slot").alias("slot"), F.col("__shard").alias("shard")))
