"""Consistent sharding with a permutation-based lookup table (Maglev hashing; Eisenbud et al., 2016).

Slot counts differ by at most one between shards, and adding or removing a shard reassigns little
more than that shard's share of the rows. Assigning a row takes one hash and one lookup in the
broadcast table, with no shuffle and no Python on the executors.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import cycle, islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, posexplode, split, xxhash64

# Must be prime. About 100 slots per shard keep the shards balanced to within 1%.
TABLE_SLOTS = 65_537
# Caps the broadcast table at about a million rows of two small integers.
MAX_TABLE_SLOTS = 1_048_583


def assign_shards(
    df: DataFrame,
    shards: int | Iterable[int],
    key: Sequence[str] = ("doc_id",),
    slots: int = TABLE_SLOTS,
) -> DataFrame:
    """Add each row's lookup table ``slot`` and ``shard``, based only on its ``key`` columns.

    ``shards`` is a shard count or the IDs of the active shards. Every row is returned exactly once. Rows with
    equal keys, including nulls, go to the same shard, so use a high-cardinality key to avoid skew. Text is
    not read unless it is part of the key, and empty input gives empty output.
    Other columns are preserved, except that output columns overwrite any of the same name.
    """
    shard_by_slot = build_lookup_table(
        range(shards) if isinstance(shards, int) else shards, slots
    )
    shard_array = split(lit(",".join(map(str, shard_by_slot))), ",").cast("array<int>")
    lookup_df = df.sparkSession.range(1, numPartitions=1).select(
        posexplode(shard_array).alias("slot", "shard")
    )
    df_with_slot = df.withColumn(
        "slot", pmod(xxhash64(*key), lit(slots)).cast("int")
    ).drop("shard")
    return df_with_slot.join(
        broadcast(lookup_df), df_with_slot["slot"] == lookup_df["slot"]
    ).drop(lookup_df["slot"])


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the result of :func:`assign_shards` as Parquet, partitioned by shard. ``path`` must not already exist.

    Spark coalesces small shards into one task and splits large shards across several tasks.
    """
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def build_lookup_table(shards: Iterable[int], slots: int = TABLE_SLOTS) -> list[int]:
    """Return the shard ID for each slot, assigning each shard its next preferred free slot in round-robin order."""
    shards = sorted(set(shards))
    if not 2 <= slots <= MAX_TABLE_SLOTS or any(
        slots % factor == 0 for factor in range(2, math.isqrt(slots) + 1)
    ):
        raise ValueError(
            f"The number of slots must be a prime of at most {MAX_TABLE_SLOTS}, not {slots}"
        )
    if not 1 <= len(shards) <= slots:
        raise ValueError(
            f"There must be between 1 and {slots} shards, not {len(shards)}"
        )
    shard_by_slot: list[int | None] = [None] * slots
    round_robin = cycle(
        [(shard, _iter_slot_preferences(shard, slots)) for shard in shards]
    )
    for shard, preferences in islice(round_robin, slots):
        shard_by_slot[
            next(slot for slot in preferences if shard_by_slot[slot] is None)
        ] = shard
    return shard_by_slot


def _iter_slot_preferences(shard: int, slots: int) -> Iterator[int]:
    """Iterate over all slots in the shard's preference order. Any step covers every slot because ``slots`` is prime."""
    digest = hashlib.sha256(f"shard-{shard}".encode()).digest()
    offset = int.from_bytes(digest[:8]) % slots
    step = int.from_bytes(digest[8:16]) % (slots - 1) + 1
    return ((offset + i * step) % slots for i in range(slots))
