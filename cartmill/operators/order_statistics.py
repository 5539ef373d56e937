"""Exact order statistics and quantiles without sorting or shuffling the values.

Spark's ``percentile`` holds all distinct values of a column in one task. Here each pass builds a histogram with a
bounded number of buckets, and the next pass refines the buckets that contain the target ranks. The initial buckets
are logarithmic, so long tails add no cost; two to four passes are enough even for a trillion values.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, floor, lit, log2, signum

from cartmill.runtime import create_local_dataframe

BUCKETS_PER_OCTAVE = 32
BUCKETS_PER_REFINEMENT = 4096

type Series = str | int


class _Bucket(NamedTuple):
    """A contiguous range of a series' sorted values: its minimum, its maximum and the rank of its first value."""

    low: float
    high: float
    first_rank: int


class OrderStatistics(NamedTuple):
    """The size of a series and its values at the requested ranks."""

    size: int
    values: dict[int, float]


def find_values_at_ranks(
    df: DataFrame, get_ranks: Callable[[int], Iterable[int]]
) -> dict[Series, OrderStatistics]:
    """For each series, find the values at the zero-based ranks returned by ``get_ranks(series size)``.

    ``df`` has two columns: a series name or number, and a finite numeric value. Nulls are ignored.
    """
    df = df.toDF("series", "value").dropna()
    value = col("value")
    # The offset makes even the smallest double's logarithm positive, so the sign alone separates negative and positive values.
    magnitude = floor((log2(F.abs(value.cast("double"))) + 1075) * BUCKETS_PER_OCTAVE)
    histograms = _count_by_bucket(
        df, col("series"), coalesce(signum(value) * magnitude, lit(0.0))
    )

    sizes = {
        series: sum(count for *_, count in histogram)
        for series, histogram in histograms.items()
    }
    rank_buckets = {
        (series, rank): _find_bucket_for_rank(rank, histograms[series], first_rank=0)
        for series, size in sizes.items()
        for rank in get_ranks(size)
    }
    while unresolved := sorted(
        {
            (series, bucket)
            for (series, _), bucket in rank_buckets.items()
            if bucket.low != bucket.high
        }
    ):
        refined = _refine_buckets(df, unresolved)
        for (series, rank), bucket in rank_buckets.items():
            if (series, bucket) in refined:
                rank_buckets[series, rank] = _find_bucket_for_rank(
                    rank, refined[series, bucket], bucket.first_rank
                )
    return {
        series: OrderStatistics(
            size, {rank: rank_buckets[series, rank].low for rank in get_ranks(size)}
        )
        for series, size in sizes.items()
    }


def compute_exact_quantiles(
    df: DataFrame, probabilities: Sequence[float]
) -> dict[Series, tuple[int, list[float]]]:
    """Return each series' size n and its quantiles, linearly interpolated at position ``probability * (n - 1)``."""

    def get_positions(size: int) -> list[float]:
        return [probability * (size - 1) for probability in probabilities]

    def interpolate(values_by_rank: dict[int, float], position: float) -> float:
        lower = values_by_rank[math.floor(position)]
        upper = values_by_rank[math.ceil(position)]
        return lower + (upper - lower) * (position % 1)

    stats = find_values_at_ranks(
        df,
        lambda size: [
            round_fn(pos)
            for pos in get_positions(size)
            for round_fn in (math.floor, math.ceil)
        ],
    )
    return {
        series: (
            size,
            [interpolate(values_by_rank, position) for position in get_positions(size)],
        )
        for series, (size, values_by_rank) in stats.items()
    }


def _count_by_bucket(
    df: DataFrame, group_key: Column, bucket: Column
) -> dict[object, list[tuple]]:
    """Return each group's non-empty buckets as ``(low, high, count)`` tuples in ascending order."""
    buckets = (
        df.groupBy(group_key, bucket.alias("cell"))
        .agg(F.min("value"), F.max("value"), F.count("*"))
        .drop("cell")
    )
    histograms = defaultdict(list)
    for key, low, high, count in sorted(buckets.collect()):
        histograms[key].append((low, high, count))
    return histograms


def _find_bucket_for_rank(
    rank: int, histogram: Sequence[tuple], first_rank: int
) -> _Bucket:
    """Return the bucket containing ``rank``. At a bucket boundary the value is known, so return a single-value bucket."""
    for low, high, count in histogram:
        if rank in (first_rank, first_rank + count - 1):
            boundary_value = low if rank == first_rank else high
            return _Bucket(boundary_value, boundary_value, rank)
        if rank < first_rank + count:
            return _Bucket(low, high, first_rank)
        first_rank += count
    raise ValueError(f"Rank {rank} lies beyond the last value.")


def _refine_buckets(
    df: DataFrame, buckets: Sequence[tuple[Series, _Bucket]]
) -> dict[tuple[Series, _Bucket], list[tuple]]:
    """Build an equal-width histogram of the values within each of ``buckets``."""
    (_, series_type), (_, value_type) = df.dtypes
    bounds = create_local_dataframe(
        df.sparkSession,
        [
            (index, series, bucket.low, bucket.high)
            for index, (series, bucket) in enumerate(buckets)
        ],
        f"no int, series {series_type}, low {value_type}, high {value_type}",
    )
    value = col("value")
    low = col("low")
    high = col("high")
    in_bounds = df.join(broadcast(bounds), "series").filter(value.between(low, high))
    histograms = _count_by_bucket(
        in_bounds,
        col("no"),
        floor((value - low) / (high - low) * BUCKETS_PER_REFINEMENT),
    )
    return {key: histograms[index] for index, key in enumerate(buckets)}
