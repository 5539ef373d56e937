"""Consecutive row numbering without a window that moves all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
)

from cartmill.runtime import checkpoint_dataframe, get_shuffle_partitions


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], output_column: str
) -> DataFrame:
    """Number rows from 1 to N in ``output_column``, sorted by the unique key ``order_by``, ascending with nulls first.

    A distributed sort range-partitions the rows, which are numbered per partition and then offset by the row counts
    of the preceding partitions. The checkpoint is needed because Spark resamples the ranges on each evaluation.
    """
    local_id_columns = {
        "_range": spark_partition_id(),
        output_column: monotonically_increasing_id(),
    }
    sorted_df = checkpoint_dataframe(
        df.orderBy(*order_by).withColumns(local_id_columns)
    )
    partition_stats = sorted(
        sorted_df.groupBy("_range").agg(F.min(output_column), count("*")).collect()
    )

    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    next_number = 1
    for partition_id, min_id, num_rows in partition_stats:
        offsets[partition_id] = next_number - min_id
        next_number += num_rows
    return sorted_df.withColumn(
        output_column, col(output_column) + lit(offsets)[col("_range")]
    ).drop("_range")


def number_duplicates(
    df: DataFrame, output_column: str, chunk_size: int = 10_000
) -> DataFrame:
    """Number the rows from 1 to N in ``output_column`` within each group of N identical rows.

    Duplicates are counted and then exploded in chunks of ``chunk_size``, so a skewed group is spread across tasks.
    """
    counts = df.groupBy(*df.columns).agg(count("*").alias("_copies"))
    chunks = counts.withColumn(
        "_from", explode(sequence(lit(1), "_copies", lit(chunk_size)))
    )
    repartitioned = chunks.repartition(
        get_shuffle_partitions(df.sparkSession), *df.columns, "_from"
    )
    chunk_end = least(col("_from") + (chunk_size - 1), "_copies")
    return repartitioned.select(
        *df.columns, explode(sequence("_from", chunk_end)).alias(output_column)
    )
