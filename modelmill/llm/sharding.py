"""Consistent sharding with Maglev hashing (Eisenbud et al. 2016).

Each shard ranks the slots of a prime-sized lookup table in an order determined only by its name.
Shards are then assigned their most preferred free slot in round-robin order. Slots are evenly
distributed, assigning a key takes one lookup, and adding or removing a shard remaps few other keys.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import cycle, islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64
from xxhash import xxh64_intdigest

from modelmill.functions.columns import column
from modelmill.runtime import create_local_dataframe
from modelmill.sources.versions import replacing

DEFAULT_SLOTS = 65_537
MAX_SLOTS = 2_000_000
MAX_NAME_BYTES = 64


@dataclass(frozen=True)
class ShardTable:
    """Lookup table that maps each slot to a shard name."""

    owners: tuple[str, ...]

    @classmethod
    def fill(cls, shards: Iterable[str], slots: int = DEFAULT_SLOTS) -> "ShardTable":
        """Distribute a prime number of slots across the named shards, regardless of input order.

        Slot counts differ by at most one, so 100 slots per shard keeps the skew within 1%.
        """
        names = sorted(set(shards))
        if not 1 <= len(names) <= slots <= MAX_SLOTS:
            raise ValueError(f"there must be 1 <= shards <= slots <= {MAX_SLOTS:,}")
        if slots < 2 or any(slots % d == 0 for d in range(2, math.isqrt(slots) + 1)):
            raise ValueError(f"the number of slots must be prime, which {slots} is not")
        if any(len(name.encode()) > MAX_NAME_BYTES for name in names):
            raise ValueError(f"a shard's name may have {MAX_NAME_BYTES} bytes at most")
        owners = [None] * slots
        round_robin = cycle(
            [(name, iter_preferred_slots(name, slots)) for name in names]
        )
        for name, preferred_slots in islice(round_robin, slots):
            owners[next(slot for slot in preferred_slots if owners[slot] is None)] = (
                name
            )
        return cls(tuple(owners))

    def place(self, df: DataFrame, *key: str) -> DataFrame:
        """Add `slot` and `shard` columns without a shuffle.

        Rows with equal `key` columns (null-safe) go to the same shard. To spread a hot key, add a
        key column that distinguishes its rows. All rows are preserved, and empty input gives empty
        output. Existing `slot` and `shard` columns are replaced.
        """
        lookup_df = create_local_dataframe(
            df.sparkSession, enumerate(self.owners), "slot int, shard string"
        )
        slot = pmod(xxhash64(*map(column, key)), lit(len(self.owners))).cast("int")
        slotted_df = df.withColumn("slot", slot).drop("shard")
        sharded_df = slotted_df.join(
            broadcast(lookup_df), slotted_df["slot"] == lookup_df["slot"]
        )
        return sharded_df.drop(lookup_df["slot"])

    def moved_share(self, other: "ShardTable") -> float:
        """Return the fraction of keys that change shard between two tables of the same size."""
        changed = sum(
            old != new for old, new in zip(self.owners, other.owners, strict=True)
        )
        return changed / len(self.owners)


def iter_preferred_slots(shard: str, slots: int) -> Iterator[int]:
    """Yield slots in the shard's preference order. Any stride covers all, as `slots` is prime."""
    offset = xxh64_intdigest(shard, seed=1) % slots
    stride = xxh64_intdigest(shard, seed=2) % (slots - 1) + 1
    return ((offset + i * stride) % slots for i in range(slots))


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write rows as Parquet partitioned by shard, and return the written data.

    Overwrites any previous output at `path`. Large shards are written by multiple tasks.
    """
    with replacing(sharded_df.sparkSession, path, "placement") as staging_path:
        sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(
            staging_path
        )
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)
