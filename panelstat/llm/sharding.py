"""Dealing documents to shards through a lookup table that barely changes with the shards.

Every shard has its own order of preference over the slots of a table whose
size is a prime.  Shards take turns claiming the best slot still free until the
table is full, so each gets the same number of slots, give or take one.  A
document's key hashes to a slot, and the slot names the shard.  When a shard is
added or goes, few slots change hands, so few documents move.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Slots of the table.  It should be a prime, and a hundred times the number of shards or more.
SLOTS = 65_537


def _preference(shard: str, slots: int) -> tuple[int, int]:
    """Where a shard's order of preference begins, and the step from one slot to the next."""
    digest = hashlib.sha256(shard.encode()).digest()
    return int.from_bytes(digest[:8], "big") % slots, int.from_bytes(digest[8:16], "big") % (slots - 1) + 1


def lookup_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The number of the shard that owns each slot.

    ``slots`` must be a prime, so that every shard's steps reach all slots.
    Shards take turns by name, so the order of ``shards`` doesn't change who
    owns a slot.
    """
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("shards need different names, and no more of them than slots")
    if slots < 2 or any(slots % k == 0 for k in range(2, int(slots**0.5) + 1)):
        raise ValueError(f"{slots} slots: not a prime")
    turns = [[*_preference(shards[k], slots), k] for k in sorted(range(len(shards)), key=shards.__getitem__)]
    owner = [-1] * slots
    left = slots
    while left:
        for turn in turns:
            if not left:
                break
            slot, step, shard = turn
            while owner[slot] >= 0:
                slot = (slot + step) % slots
            owner[slot] = shard
            turn[0] = slot
            left -= 1
    return owner


def assign_shards(docs: DataFrame, shards: list[str], key: Column | str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """``docs`` with ``slot`` (int) and ``shard`` (its name) by the hash of ``key``.

    Rows with the same key go to the same shard, whatever their other columns
    hold.  A row whose key is null goes by its text instead, so such rows
    spread as well.  ``docs`` needs ``text`` for this; columns named ``slot``
    and ``shard`` are replaced.  The table of :data:`SLOTS` numbers is the only
    thing sent to the tasks, and nothing is shuffled.
    """
    key = F.col(key) if isinstance(key, str) else key
    owners = F.from_json(F.lit(json.dumps(lookup_table(shards, slots))), "array<int>")
    table = docs.sparkSession.range(1).select(F.posexplode(owners).alias("slot", "owner"))
    table = table.select("slot", F.element_at(F.lit(shards), F.col("owner") + 1).alias("shard"))
    slot = F.pmod(F.when(key.isNull(), F.xxhash64("text")).otherwise(F.xxhash64(key)), F.lit(slots)).cast("int")
    placed = docs.withColumn("slot", slot)
    return placed.drop("shard").join(F.broadcast(table), "slot").select(*[c for c in placed.columns if c not in ("slot", "shard")], "slot", "shard")
