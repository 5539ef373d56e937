"""Helpers for processing Arrow batches in Python workers."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import SparkSession


def slice_by_size(sizes: pa.Array | np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield row slices whose total size exceeds ``target_size`` by at most one row, to bound task memory.

    The Arrow and libc allocators retain freed memory, and workers are reused across tasks, so both pools release
    their unused memory after each slice.
    """
    sizes = np.asarray(sizes, dtype=np.int64)
    slice_ids = (np.cumsum(sizes) - sizes) // target_size
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    for start, stop in pairwise([*starts, len(sizes)]):
        yield slice(start, stop)
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()


def ragged_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each flattened element's parent list index and its position in that list, given the list lengths."""
    parent_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        parent_indices,
        np.arange(len(parent_indices)) - (np.cumsum(lengths) - lengths)[parent_indices],
    )


def flat_map(
    lists: pa.ListArray, expand: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Flat-map ``expand`` over the elements of each list. Each distinct element is expanded only once."""
    dict_encoded = lists.flatten().dictionary_encode()
    expanded = expand(dict_encoded.dictionary).take(dict_encoded.indices)
    return pa.ListArray.from_arrays(
        expanded.offsets.take(lists.offsets), expanded.values
    )


def to_padded_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to ``width``."""
    lists = vectors.combine_chunks()
    values = lists.flatten().to_numpy()
    matrix = np.zeros((len(lists), width), values.dtype)
    matrix[np.arange(width) < lists.value_lengths().to_numpy()[:, None]] = values
    return matrix


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[[], T]
) -> Callable[[], T]:
    """Broadcast ``factory`` and return a getter for its result, built once per Python worker and freed with the job."""
    # Use cloudpickle, because a broadcast would pickle this package's classes by reference rather than by value.
    broadcast = spark.sparkContext.broadcast({"build": cloudpickle.dumps(factory)})

    def get_or_create() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = cloudpickle.loads(cache["build"])()
        return cache["built"]

    return get_or_create


class BoundedCache(dict):
    """Memoizes ``compute(key)`` for the most recent keys, retaining between ``capacity`` and twice that many."""

    def __init__(self, compute: Callable, capacity: int) -> None:
        super().__init__()
        self._compute = compute
        self._capacity = capacity
        self._older = {}

    def __missing__(self, key: Hashable) -> object:
        value = self._older.get(key)
        if value is None:
            value = self._compute(key)
        if len(self) >= self._capacity:
            self._older = dict(self)
            self.clear()
        self[key] = value
        return value
