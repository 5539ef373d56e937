"""Deduplication within a batch and against an existing table.

Keys can be arbitrarily skewed, so no operator here gathers all rows for a key. The first row per key is selected by
aggregation, which combines map-side before the shuffle, and is joined back on its unique position instead of its key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, struct


def keep_first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key, sorted by ``order_by`` ascending with nulls last."""
    sort_exprs = [
        expr for name in order_by if name not in key for expr in (isnull(name), name)
    ]
    other_columns = [name for name in df.columns if name not in (*key, *order_by)]
    first_rows_df = df.groupBy(*key).agg(
        F.min(struct(*sort_exprs, *other_columns)).alias("_least")
    )
    return first_rows_df.select(
        [name if name in key else f"_least.{name}" for name in df.columns]
    )


def insert_ignore(
    batch: DataFrame, table: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the rows an INSERT IGNORE would add: the first ``batch`` row for each ``key`` not already in ``table``."""
    return keep_first_per_key(batch, key, order_by).join(
        table.select(*key).distinct(), list(key), "left_anti"
    )


def flag_matches(
    df: DataFrame, matches: DataFrame, on: Sequence[str], flag_column: str
) -> DataFrame:
    """Add a boolean column marking rows found in ``matches``, which must be unique on the join keys ``on``."""
    flagged_df = df.join(
        matches.select(*on, lit(True).alias(flag_column)), list(on), "left"
    )
    return flagged_df.withColumn(flag_column, col(flag_column).isNotNull())


def flag_first_per_key(
    batch: DataFrame, key: Sequence[str], position: Sequence[str]
) -> DataFrame:
    """Add ``is_first``: true for the first row per key, false for duplicates. ``position`` must be unique per row."""
    keys_df = batch.select(*dict.fromkeys([*key, *position]))
    return flag_matches(
        batch, keep_first_per_key(keys_df, key, position), position, "is_first"
    )


def flag_new(
    batch: DataFrame, table: DataFrame, key: Sequence[str], position: Sequence[str]
) -> DataFrame:
    """Add ``is_new``: true for the first row of each key not in ``table``. ``position`` must be unique per row."""
    keys_df = batch.select(*key, *position)
    return flag_matches(
        batch, insert_ignore(keys_df, table, key, position), position, "is_new"
    )


def flag_seen(batch: DataFrame, table: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add ``is_seen``: true if the row's key exists in ``table``. Duplicates within the batch are not detected."""
    return flag_matches(batch, table.select(*key).distinct(), key, "is_seen")
