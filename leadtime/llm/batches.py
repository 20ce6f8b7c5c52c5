"""Helpers for processing Arrow batches in Spark tasks, in slices that keep worker memory bounded."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from leadtime.llm.arrays import lengths_to_bounds, split_by_size, run_bounds
from leadtime.llm.workers import evict_unused_resources, release_free_memory
from leadtime.session import add_package_to_worker_path

Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 1 << 21


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition, making this package importable on the workers."""

    @wraps(func)
    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        evict_unused_resources()

    add_package_to_worker_path(df.sparkSession)
    return df.mapInArrow(process_partition, schema)


def map_texts(
    texts: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to slices of about ``slice_bytes`` of ``text``. It must return the schema's columns by name."""

    @wraps(func)
    def process_slices(batches: Batches) -> Batches:
        for batch in batches:
            for batch_slice in slice_batch(batch, "text", slice_bytes):
                yield pa.record_batch(func(batch_slice))
            release_free_memory()

    return map_batches(texts, process_slices, schema)


def repartition_by_group_id(
    df: DataFrame, id_col: str, num_groups: int, *sort_cols: Column | str
) -> DataFrame:
    """Partition about ``num_groups`` similarly sized groups round-robin, sorted by ``id_col`` and ``sort_cols``.

    Hash partitioning on so few keys would cause skew, giving some tasks several groups and others none.
    """
    num_tasks = max(
        1,
        min(num_groups, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))),
    )
    return df.repartitionById(
        num_tasks, (col(id_col) % num_tasks).cast("int")
    ).sortWithinPartitions(id_col, *sort_cols)


def slice_batch(
    batch: pa.RecordBatch, column: str, slice_bytes: int = SLICE_BYTES
) -> Batches:
    """Split a batch at row boundaries by the byte size of a string or binary column, which must have no nulls."""
    for start, end in split_by_size(
        pc.binary_length(batch[column]).to_numpy(), slice_bytes
    ):
        yield batch.slice(start, end - start)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, min_rows: int = 1
) -> Batches:
    """Regroup batches sorted by an integer key into batches of about ``min_rows`` rows without splitting a key."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        bounds = run_bounds(keys)
        for start, end in split_by_size(np.diff(bounds), min_rows):
            if buffered and buffered[-1][key][-1].as_py() == keys[bounds[start]]:
                buffered.append(batch.slice(0, bounds[1]))
                start += 1
            if start < end:
                if buffered:
                    yield pa.concat_batches(buffered)
                buffered = [batch.slice(bounds[start], bounds[end] - bounds[start])]
    if buffered:
        yield pa.concat_batches(buffered)


def flatten_bytes(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's concatenated bytes, and the bounds of each element."""
    large_binary = array.cast(pa.large_binary())
    _, offsets, data = large_binary.buffers()
    bounds = np.frombuffer(
        offsets, np.int64, len(large_binary) + 1, 8 * large_binary.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a numeric list array and the bounds of each list. Null lists count as empty."""
    return lists.flatten().to_numpy(), lengths_to_bounds(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary array in which each element holds the raw bytes of one segment of ``values``."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )
