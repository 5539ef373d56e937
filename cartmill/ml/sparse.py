"""Sparse feature vectors stored as index-to-value maps, so row size does not grow with the vocabulary."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    arrow_udf,
    coalesce,
    lit,
    map_from_arrays,
    map_keys,
    map_values,
    map_zip_with,
    pmod,
    signum,
    sqrt,
    transform,
    unwrap_udt,
    when,
    xxhash64,
)

# VectorUDT type tag for sparse vectors.
_SPARSE_VECTOR_TYPE = 0


def to_entries(vector: Column) -> Column:
    vector_struct = unwrap_udt(vector)
    indices = coalesce(
        vector_struct["indices"],
        transform(vector_struct["values"], lambda _, index: index),
    )
    return map_from_arrays(indices, vector_struct["values"])


def to_vector(entries: Column, n_features: int) -> Column:
    """Convert a map to a sparse vector. Spark has no built-in for this, so an Arrow UDF builds the underlying struct."""

    @arrow_udf(VectorUDT())
    def build_sparse_vector(indices: pa.Array, values: pa.Array) -> pa.Array:
        lengths = indices.value_lengths().to_numpy()
        order = np.argsort(
            np.arange(len(indices)).repeat(lengths) * n_features
            + indices.flatten().to_numpy(),
            kind="stable",
        )
        offsets = np.append(0, lengths.cumsum()).astype(np.int32)
        type_and_size = np.full(len(indices), _SPARSE_VECTOR_TYPE, np.int8), np.full(
            len(indices), n_features, np.int32
        )
        sorted_arrays = (
            pa.ListArray.from_arrays(offsets, array.flatten().take(order))
            for array in (indices, values)
        )
        return pa.StructArray.from_arrays(
            [*type_and_size, *sorted_arrays], ["type", "size", "indices", "values"]
        )

    return build_sparse_vector(map_keys(entries), map_values(entries))


def to_array(entries: Column, n_features: int) -> Column:
    return transform(
        array_repeat(lit(0.0), n_features),
        lambda zero, index: coalesce(entries[index], zero),
    )


def hash_features(entries: Column, n_buckets: int, n_unhashed: int) -> Column:
    """Hash features into an array of length ``n_buckets``, roughly preserving distances (Weinberger et al., 2009).

    The first ``n_unhashed`` features keep their index. The rest are summed into the remaining buckets by signed hashing.
    """

    def get_contribution(bucket: Column, index: Column) -> Column:
        index_hash = xxhash64(index)
        target_bucket = when(index < n_unhashed, index).otherwise(
            n_unhashed + pmod(index_hash, n_buckets - n_unhashed)
        )
        return when(
            target_bucket == bucket, signum(index_hash) * entries[index]
        ).otherwise(0.0)

    return transform(
        array_repeat(lit(0.0), n_buckets),
        lambda zero, bucket: aggregate(
            map_keys(entries),
            zero,
            lambda acc, index: acc + get_contribution(bucket, index),
        ),
    )


def between(start: Column, end: Column, fraction: Column) -> Column:
    return map_zip_with(
        start,
        end,
        lambda _, a, b: _null_to_zero(a)
        + fraction * (_null_to_zero(b) - _null_to_zero(a)),
    )


def euclidean_distance(start: Column, end: Column) -> Column:
    diffs = map_values(
        map_zip_with(start, end, lambda _, a, b: _null_to_zero(b) - _null_to_zero(a))
    )
    return aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff, sqrt)


def _null_to_zero(value: Column) -> Column:
    return coalesce(value, lit(0.0))
