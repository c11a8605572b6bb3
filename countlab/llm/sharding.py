"""Even, stable placement of rows on shards by a permutation-filled lookup table.

Every shard has its own preference order of the table's slots.  The shards
take turns, each claiming the first free slot it prefers, until the table is
full; so all get equally many slots, and adding or removing a shard moves few
of them.  A row's slot is the hash of its key; the table is broadcast.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

# A prime, well above a hundred times the number of shards.
TABLE_SLOTS = 65_537
SHARDS = 64


def lookup_table(shards: list[str], slots: int = TABLE_SLOTS) -> list[int]:
    """Number of the shard that holds each slot; ``slots`` must be prime."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("name between one shard and as many as there are slots, each once")
    if slots < 2 or any(slots % k == 0 for k in range(2, int(slots ** 0.5) + 1)):
        raise ValueError(f"the number of slots must be prime, not {slots}")
    table, filled = [-1] * slots, 0
    places, steps = [], []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        places.append(int.from_bytes(digest[:8]) % slots)
        steps.append(int.from_bytes(digest[8:16]) % (slots - 1) + 1)
    while True:
        for shard, step in enumerate(steps):
            while table[places[shard]] >= 0:
                places[shard] = (places[shard] + step) % slots
            table[places[shard]] = shard
            filled += 1
            if filled == slots:
                return table


def assign_shards(df: DataFrame, key: Column | str, shards: list[str], slots: int = TABLE_SLOTS) -> DataFrame:
    """Add ``slot`` and ``shard`` to every row, replacing columns of these names.

    Equal keys share a shard; a null key counts as a value of its own.  All
    rows are kept, and none is shuffled.
    """
    key = F.col(key) if isinstance(key, str) else key
    slot = F.pmod(F.xxhash64(F.coalesce(key.cast("string"), F.lit("\0"))), F.lit(slots)).cast("int")
    filled = ",".join(map(str, lookup_table(shards, slots)))
    table = (df.sparkSession.range(1)
             .select(F.posexplode(F.split(F.lit(filled), ",")).alias("slot", "number"))
             .select("slot", F.element_at(F.array(*map(F.lit, shards)), F.col("number").cast("int") + 1).alias("shard")))
    placed = df.withColumn("slot", slot).drop("shard")
    return placed.join(F.broadcast(table), "slot").select(*placed.columns, "shard")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its shard."""
    return assign_shards(spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", [f"shard-{k:03d}" for k in range(SHARDS)])
