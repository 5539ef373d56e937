"""Checks for primary key and length constraints, which a relational database enforces but Parquet cannot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    length,
    lit,
    when,
)

from cartmill.datasets import Dataset


def null_key_columns(dataset: Dataset) -> list[Column]:
    """Return one expression per key column that yields the column name when its value is null."""
    return [when(col(name).isNull(), name) for name in dataset.key]


def too_long_columns(dataset: Dataset) -> list[Column]:
    """Return one expression per length-limited column that yields the column name when its value exceeds the limit."""
    return [
        when(length(field.name) > field.limit, field.name)
        for field in dataset.fields
        if field.limit
    ]


def has_null_key(dataset: Dataset) -> Column:
    return coalesce(*null_key_columns(dataset)).isNotNull()


def is_too_long(dataset: Dataset) -> Column:
    return coalesce(*too_long_columns(dataset)).isNotNull()


def check_constraints(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return a single row counting total ``rows`` and ``null_key``, ``too_long`` and ``repeated_key`` violations.

    The first row per key and rows with a null in their key are not counted as duplicates.
    """
    key_counts = df.groupBy(*dataset.key).agg(
        count("*").alias("n"), count_if(is_too_long(dataset)).alias("long")
    )
    metrics = {
        "rows": col("n"),
        "null_key": when(has_null_key(dataset), col("n")),
        "too_long": col("long"),
        "repeated_key": when(~has_null_key(dataset), col("n") - 1),
    }
    return key_counts.agg(
        *[coalesce(F.sum(expr), lit(0)).alias(name) for name, expr in metrics.items()]
    )


def key_conflicts(df: DataFrame, key: str | None) -> DataFrame:
    """Return a single row with ``row_count`` and ``key_conflicts`` (rows minus distinct keys, or 0 without a key)."""
    conflict_count = count("*") - count_distinct(key) if key else lit(0).cast("bigint")
    return df.agg(count("*").alias("row_count"), conflict_count.alias("key_conflicts"))
