"""Run vectorized NumPy code on a DataFrame, either to append columns or to compute array sums."""

import gc
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from itertools import chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import RDD, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import BinaryType, IntegerType, StructType

from modelmill.functions.arrow import deserialize, from_numpy, rebatch, serialize
from modelmill.runtime import cached_rdd, target_task_count

VALUES_PER_CHUNK = 1 << 18
MAX_COLLECT_BYTES = 128 << 20
MAX_ITERATIVE_COLLECT_BYTES = 1 << 19
FAN_IN = 64
BLOCK_ROWS = 16_384
BLOCK_BYTES = 4 << 20
REBALANCE_BLOCK_ROWS = 1024

_CHUNK_SCHEMA = (
    StructType()
    .add("piece", IntegerType())
    .add("source", IntegerType())
    .add("raw", BinaryType())
)


def append_columns(
    df: DataFrame,
    compute_fn: Callable[[pa.RecordBatch], Sequence[np.ndarray]],
    schema: str,
    *,
    drop: Sequence[str] = (),
    batch_rows: int = 4096,
) -> DataFrame:
    """Append the columns in `schema`, computed per batch by `compute_fn`, without a shuffle."""
    passthrough_fields = [field for field in df.schema if field.name not in drop]
    output_schema = StructType([*passthrough_fields, *StructType.fromDDL(schema)])

    def transform_batches(batches):
        for batch in rebatch(batches, batch_rows):
            columns = [
                *(batch[field.name] for field in passthrough_fields),
                *map(from_numpy, compute_fn(batch)),
            ]
            yield pa.record_batch(columns, names=output_schema.names)

    return df.mapInArrow(transform_batches, output_schema)


def freeze_worker_gc() -> None:
    """Exclude a worker's imported objects from the garbage collection that runs after every task.

    That collection otherwise accounts for a third of the runtime of short passes.
    """
    if not gc.get_freeze_count():
        gc.freeze()


def sum_partitions(
    df: DataFrame,
    n_partitions: int,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: tuple[int, ...],
    dtype: type = np.float64,
) -> np.ndarray:
    """Apply `partition_fn` to each partition and sum the resulting fixed-shape arrays."""

    def compute_keyed_partial(batches):
        return [(TaskContext.get().partitionId(), partition_fn(batches))]

    return sum_arrays_in_order(df, n_partitions, compute_keyed_partial, shape, dtype)


def sum_arrays_in_order(
    df: DataFrame,
    n_sources: int,
    partials_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[tuple[int, np.ndarray]]],
    shape: tuple[int, ...],
    dtype: type = np.float64,
    *,
    iterative: bool = False,
    output_dtype: type | None = None,
) -> np.ndarray:
    """Sum the arrays from `partials_fn` in a deterministic order based only on their source IDs.

    Arrays are transferred in chunks. While the `n_sources` arrays together are too large to
    collect, executors tree-reduce them in groups of `FAN_IN`, which bounds memory per process.
    Set `iterative` for sums repeated throughout a fit to apply a much lower collect limit. If the
    executors complete the sum, they cast it to the narrower `output_dtype` to reduce transfer size.
    """

    def emit_chunks(batches):
        freeze_worker_gc()
        for source_id, partial_sum in partials_fn(batches):
            values = np.asarray(partial_sum, dtype).ravel()
            for chunk_id, start in enumerate(range(0, len(values), VALUES_PER_CHUNK)):
                yield _make_chunk_batch(
                    chunk_id, source_id, values[start : start + VALUES_PER_CHUNK]
                )

    def make_reducer(result_dtype):
        def sum_group(key, group):
            sorted_chunks = group.sort_by("source")["raw"]
            values = sum(np.frombuffer(raw.as_buffer(), dtype) for raw in sorted_chunks)
            return pa.table(
                _make_chunk_batch(
                    key[0].as_py(), key[1].as_py(), values.astype(result_dtype)
                )
            )

        return sum_group

    total = np.zeros(math.prod(shape), dtype)
    final_dtype = output_dtype or dtype
    chunks = df.mapInArrow(emit_chunks, _CHUNK_SCHEMA)
    transfer_dtype = dtype
    while n_sources > 1 and n_sources * total.nbytes > (
        MAX_ITERATIVE_COLLECT_BYTES if iterative else MAX_COLLECT_BYTES
    ):
        n_sources = math.ceil(n_sources / FAN_IN)
        transfer_dtype = final_dtype if n_sources == 1 else dtype
        bucketed = chunks.withColumn("target", col("source") % n_sources)
        chunks = bucketed.groupBy("piece", "target").applyInArrow(
            make_reducer(transfer_dtype), _CHUNK_SCHEMA
        )
    collected = chunks.toArrow()
    for i in np.argsort(collected["source"].to_numpy(), kind="stable").tolist():
        start, raw = (
            collected["piece"][i].as_py() * VALUES_PER_CHUNK,
            collected["raw"][i],
        )
        total[start : start + VALUES_PER_CHUNK] += np.frombuffer(
            raw.as_buffer(), transfer_dtype
        )
    return total.reshape(shape).astype(final_dtype, copy=False)


def _make_chunk_batch(
    chunk_id: int, source_id: int, values: np.ndarray
) -> pa.RecordBatch:
    columns = [np.int32([chunk_id]), np.int32([source_id]), [values.tobytes()]]
    return pa.record_batch(columns, _CHUNK_SCHEMA.names)


@dataclass(frozen=True)
class ArrowBlockCache:
    """A DataFrame cached as serialized Arrow batches to avoid row conversion on repeated passes.

    Passes skip query planning, and each worker processes one block at a time.
    """

    spark: SparkSession
    packed: RDD

    def sum(
        self, block_fn: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, ...]
    ) -> np.ndarray:
        """Apply `block_fn` to every block and sum the results in a single pass."""

        def sum_partition(partition_id, blocks):
            freeze_worker_gc()
            partial_sum = np.zeros(shape)
            for (block,) in blocks:
                partial_sum += block_fn(deserialize(block))
            for chunk_id, start in enumerate(offsets):
                yield (chunk_id, partition_id), partial_sum.ravel()[
                    start : start + offsets.step
                ]

        total = np.zeros(math.prod(shape))
        offsets = range(0, len(total), VALUES_PER_CHUNK)
        n_sources = self.packed.getNumPartitions()
        chunks = self.packed.mapPartitionsWithIndex(sum_partition)
        while n_sources > 1 and n_sources * total.nbytes > MAX_ITERATIVE_COLLECT_BYTES:
            n_sources = math.ceil(n_sources / FAN_IN)
            chunks = _merged(chunks, len(offsets), n_sources)
        for (chunk_id, _), values in sorted(chunks.collect(), key=itemgetter(0)):
            total[offsets[chunk_id] : offsets[chunk_id] + offsets.step] += values
        return total.reshape(shape)


def _merged(chunks: RDD, count: int, n_targets: int) -> RDD:
    """Reduce ((chunk_id, source_id), values) in key order to `n_targets` sums for each of `count` chunks."""

    def sum_partition(partition_id, records):
        yield divmod(partition_id, n_targets), sum(
            values for _, values in sorted(records, key=itemgetter(0))
        )

    partitioned = chunks.partitionBy(
        count * n_targets, lambda key: key[0] * n_targets + key[1] % n_targets
    )
    return partitioned.mapPartitionsWithIndex(sum_partition)


def pack_blocks(
    df: DataFrame,
    block_rows: int = BLOCK_ROWS,
    preprocess_fn: Callable[[pa.RecordBatch], pa.RecordBatch] = lambda batch: batch,
) -> DataFrame:
    """Apply `preprocess_fn` and serialize the result, with up to `block_rows` rows per binary `block`.

    Blocks of wide rows hold fewer rows, to stay around `BLOCK_BYTES`.
    """

    def serialize_batches(batches):
        preprocessed = map(preprocess_fn, filter(len, batches))
        if (first_batch := next(preprocessed, None)) is None:
            return
        max_rows_by_size = (
            BLOCK_BYTES * first_batch.num_rows // max(first_batch.nbytes, 1)
        )
        for batch in rebatch(
            chain([first_batch], preprocessed),
            max(min(block_rows, max_rows_by_size), 1),
        ):
            yield pa.record_batch({"block": [serialize(batch)]})

    return df.mapInArrow(serialize_batches, "block binary")


def pack_balanced_blocks(
    df: DataFrame,
    n_partitions: int,
    block_rows: int,
    preprocess_fn: Callable[[pa.RecordBatch], pa.RecordBatch],
) -> DataFrame:
    """Pack blocks into `n_partitions` balanced partitions, even if filtering has skewed the input."""
    if n_partitions == 1:
        return pack_blocks(df.coalesce(1), block_rows, preprocess_fn)

    def merge_blocks(batches):
        deserialized = (
            deserialize(block.as_py()) for batch in batches for block in batch["block"]
        )
        for batch in rebatch(deserialized, block_rows):
            yield pa.record_batch({"block": [serialize(batch)]})

    return (
        pack_blocks(df, REBALANCE_BLOCK_ROWS, preprocess_fn)
        .repartition(n_partitions)
        .mapInArrow(merge_blocks, "block binary")
    )


@contextmanager
def held_blocks(packed: DataFrame) -> Iterator[ArrowBlockCache]:
    """Cache the output of `pack_blocks` for the duration of an iterative fit."""
    # Each task emits a full-size partial sum, so scale the task count with the cluster, not the data.
    with cached_rdd(packed.coalesce(target_task_count(packed)).rdd) as blocks_rdd:
        yield ArrowBlockCache(packed.sparkSession, blocks_rdd)


def cached_blocks(
    df: DataFrame, block_rows: int = BLOCK_ROWS
) -> AbstractContextManager[ArrowBlockCache]:
    """Cache `df` as an `ArrowBlockCache` for the duration of an iterative fit."""
    return held_blocks(pack_blocks(df, block_rows))
