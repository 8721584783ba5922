"""Vectorized conversion of array columns between Arrow and NumPy."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def to_numpy(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a scalar column to a vector, or equal-length lists to a matrix. Null becomes NaN."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not isinstance(values, (pa.ListArray, pa.LargeListArray)):
        return values.to_numpy(zero_copy_only=False)
    lengths = np.diff(values.offsets.to_numpy())
    width = lengths.max(initial=0)
    if values.null_count or (lengths != width).any():
        raise ValueError("the vectors of one column must all have the same length")
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), width)


def from_numpy(values: np.ndarray) -> pa.Array:
    """Convert to Arrow with the first axis as rows: nested lists, or binary values for uint8."""
    if values.dtype == np.uint8:
        return pa.array([row.tobytes() for row in values], pa.binary())
    nested = pa.array(values.ravel())
    for axis in range(values.ndim - 1, 0, -1):
        offsets = (
            np.arange(np.prod(values.shape[:axis]) + 1, dtype=np.int32)
            * values.shape[axis]
        )
        nested = pa.ListArray.from_arrays(offsets, nested)
    return nested


def rebatch(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of exactly `batch_size` rows, preserving order. The last may be smaller."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        while buffered_rows + batch.num_rows >= batch_size:
            head = batch.slice(0, batch_size - buffered_rows)
            batch = batch.slice(batch_size - buffered_rows)
            yield pa.concat_batches([*buffer, head]) if buffer else head
            buffer, buffered_rows = [], 0
        if batch.num_rows:
            buffer.append(batch)
            buffered_rows += batch.num_rows
    if buffer:
        yield pa.concat_batches(buffer)


def serialize(batch: pa.RecordBatch) -> bytes:
    """Serialize a batch to Arrow IPC bytes, which Spark can store and move without row conversion."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def deserialize(payload: bytes) -> pa.RecordBatch:
    """Read a record batch from bytes produced by `serialize`."""
    return pa.ipc.open_stream(payload).read_next_batch()
