"""Shuffle many tiny records between shards in compressed batches ("parcels"), one Spark row each.

One row per record would cost several times the record's size and far more in processing time.
Parcels stay large only while each shard's fan-out is small, so with more than `MAX_FAN_OUT` shards
records are routed in several hops, each of which resolves one digit of the destination shard.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from modelmill.llm.ragged import to_byte_strings, run_offsets

PARCELS_SCHEMA = "shard long, parcel binary"
MAX_FAN_OUT = 8192


@dataclass(frozen=True)
class Routes:
    """Multi-hop shuffle routing between `fan_out ** hops` shards.

    Each record is one column of a uint32 matrix. Its first field is the destination shard. Its
    second field is delta-encoded, so it should be ascending within each sender's records.
    """

    fan_out: int
    hops: int

    @classmethod
    def between(cls, min_shards: int, max_fan_out: int = MAX_FAN_OUT) -> "Routes":
        """Return the routing with the fewest hops that covers at least `min_shards` shards."""
        hops = 1
        while max_fan_out**hops < min_shards:
            hops += 1
        return cls(math.ceil(min_shards ** (1 / hops)), hops)

    @property
    def shards(self) -> int:
        return self.fan_out**self.hops

    def send(self, source_shard: int, records: np.ndarray, hop: int = 1) -> pa.Table:
        """Partition `records` by their next shard after `source_shard` and compress into parcels."""
        modulus = self.fan_out**hop
        digits = (records[0] % modulus // (modulus // self.fan_out)).astype(np.uint16)
        order = np.argsort(digits, kind="stable")
        records, offsets = records.take(order, axis=1), run_offsets(digits[order])
        compress = zstandard.ZstdCompressor(level=1).compress
        parcels = [
            compress(_to_byte_planes(records[:, start:end]))
            for start, end in pairwise(offsets.tolist())
        ]
        next_shards = (
            records[0, offsets[:-1]].astype(np.int64) % modulus
            + source_shard // modulus * modulus
        )
        return pa.table(
            {"shard": next_shards, "parcel": pa.array(parcels, pa.binary())}
        )

    def deliver(self, parcels_df: DataFrame, num_fields: int) -> DataFrame:
        """Route parcels from `send` through the remaining hops, so `shard` is their destination."""

        def forward_parcels(hop, shard_key, parcels):
            return self.send(
                shard_key[0].as_py(), unpack_records(parcels, num_fields), hop
            )

        for hop in range(2, self.hops + 1):
            parcels_df = parcels_df.groupBy("shard").applyInArrow(
                partial(forward_parcels, hop), PARCELS_SCHEMA
            )
        return parcels_df


def unpack_records(parcels: pa.Table, num_fields: int) -> np.ndarray:
    """Decompress and decode the parcels into a single matrix of records."""
    decompress = zstandard.ZstdDecompressor().decompress
    chunks = [np.zeros((num_fields, 0), "<u4")]
    for parcel in to_byte_strings(parcels["parcel"]):
        planes = np.frombuffer(decompress(parcel), np.uint8).reshape(4, num_fields, -1)
        records = np.stack(planes, axis=2).view("<u4")[:, :, 0]
        records[1] = records[1].cumsum(dtype=np.uint32)
        chunks.append(records)
    return np.hstack(chunks)


def _to_byte_planes(records: np.ndarray) -> bytes:
    """Delta-encode the second field and group bytes by significance to improve compression."""
    records = records.astype("<u4", order="C")
    records[1, 1:] = np.diff(records[1])
    return records.view(np.uint8).reshape(-1, 4).T.copy().tobytes()
