"""Shared micro-batch utilities for the streaming jobs.

Spark may replay a batch after a restart. To keep writes idempotent, every job partitions its output by batch id, so a
replay overwrites the earlier attempt. No job uses a watermark, because late data must never be dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from cartmill.runtime import checkpoint_dataframe
from cartmill.sources.lake import Lake, PartitionedTable

STREAM_NAMESPACE = "streams"

_PROVIDER_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def create_batch_table(lake: Lake, name: str, schema: str) -> PartitionedTable:
    lake.create_namespace(STREAM_NAMESPACE)
    return lake.partitioned_table(
        STREAM_NAMESPACE, name, schema, "batch_id bigint"
    ).create()


def process_available(
    lake: Lake,
    job_name: str,
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> None:
    """Call ``write_batch`` on each micro-batch of data that has arrived since the job's last run, then stop.

    Unbounded state would outgrow the heap, so RocksDB is used unless the session has set a state store provider.
    """
    conf = stream.sparkSession.conf
    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
    )
    provider_unset = conf.get(_PROVIDER_SETTING, None) is None
    try:
        if provider_unset:
            conf.set(_PROVIDER_SETTING, _ROCKSDB)
        query = writer.start(checkpointLocation=f"{lake.root}/checkpoints/{job_name}")
    finally:
        if provider_unset:
            conf.unset(_PROVIDER_SETTING)
    query.awaitTermination()


def with_running_counts(
    stream: DataFrame, key: str, state_columns: Sequence[str] = ()
) -> DataFrame:
    """Append one row per key in each batch, with the key's running count as ``rows_so_far``. Requires update mode.

    The added row also holds the running minimum of each of the ``state_columns``. ``dropDuplicates`` could identify new
    keys too, but it sends all rows of a key to one task, whereas a count is partially aggregated before the shuffle.
    """
    min_exprs = (F.min(name).alias(name) for name in state_columns)
    counts = stream.groupBy(key).agg(count("*").alias("rows_so_far"), *min_exprs)
    return stream.unionByName(counts, allowMissingColumns=True)


def aggregate_batch_by_key(batch: DataFrame, key: str) -> DataFrame:
    """Aggregate a batch from ``with_running_counts`` to one row per key.

    Each row has the key's row count in the batch (``rows``), an ``is_new`` flag and the minimum of each other column.
    The result is materialized eagerly: state is only committed when a batch is fully read, and a join may skip an input.
    """
    row_count = count_if(col("rows_so_far").isNull())
    min_exprs = [
        F.min(name).alias(name)
        for name in batch.columns
        if name not in (key, "rows_so_far")
    ]
    is_new = row_count == F.max("rows_so_far")
    return checkpoint_dataframe(
        batch.groupBy(key).agg(
            row_count.alias("rows"), is_new.alias("is_new"), *min_exprs
        )
    )
