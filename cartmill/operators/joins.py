"""Join helpers for skewed keys and for joining a small batch to a very large table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from cartmill.runtime import get_shuffle_partitions

HOT_KEY_THRESHOLD = 0.01
PROBE_SAMPLE_FRACTION = 0.02

# Keys are broadcast as 8-byte hashes, so this caps the lookup table at about 50 MB regardless of key length.
MAX_BROADCAST_KEYS = 1_000_000


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    keep_unmatched: bool = False,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join like ``left.join(right, on)``, salting the hot keys of ``left`` across all shuffle partitions.

    Adaptive query execution splits a skewed join only if both inputs come directly from a shuffle, which is not the
    case when ``right`` was aggregated or joined on the same key. The salt is derived from ``spread_by``, whose columns
    should vary among left rows with the same key. Hot keys (at most ``1 / HOT_KEY_THRESHOLD``) are estimated from
    ``left``, or from a ``probe`` that has the same keys and is cheaper to read. A poor estimate only affects partition
    balance, never the result.
    """
    how = "left" if keep_unmatched else "inner"
    if _will_be_broadcast(right):
        return left.join(right, list(on), how)
    key_hash_sql = f"xxhash64({', '.join(on)})"
    sampled_keys = (
        (left if probe is None else probe)
        .sample(PROBE_SAMPLE_FRACTION, seed=0)
        .selectExpr(f"{key_hash_sql} AS key")
    )
    hot_keys = sampled_keys.freqItems(["key"], HOT_KEY_THRESHOLD).first()[0]
    is_hot = (
        expr(f"{key_hash_sql} IN ({', '.join(map(str, hot_keys))})")
        if hot_keys
        else lit(False)
    )
    n_salts = when(is_hot, 4 * get_shuffle_partitions(left.sparkSession)).otherwise(1)
    salted_left = left.withColumn("_salt", pmod(F.hash(*spread_by), n_salts))
    replicated_right = right.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
    return salted_left.join(replicated_right, [*on, "_salt"], how).drop("_salt")


def _will_be_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the auto-broadcast threshold, in which case key skew is harmless."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        int(str(estimated_bytes)) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint if ``n_rows`` is small enough. Assumes ``df`` has only a few numeric columns."""
    return broadcast(df) if n_rows <= MAX_BROADCAST_KEYS else df


def prefilter_by_batch_keys(
    table: DataFrame, batch: DataFrame, on: Sequence[str], n_batch_rows: int
) -> DataFrame:
    """Drop ``table`` rows that cannot match ``batch`` during the scan, so a later join does not shuffle them.

    This is only an optimisation: all matching rows are kept. If the batch is too large to broadcast, the table is
    returned unchanged.
    """
    if n_batch_rows > MAX_BROADCAST_KEYS:
        return table
    batch_key_hashes = batch.select(xxhash64(*on).alias("_wanted"))
    return table.join(
        broadcast(batch_key_hashes), xxhash64(*on) == col("_wanted"), "left_semi"
    )
