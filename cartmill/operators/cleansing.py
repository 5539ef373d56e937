"""Cleansing and type casting for raw string columns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from cartmill.datasets import DOUBLE, INT, TIMESTAMP, Dataset
from cartmill.functions.parsing import (
    ALL_TIMESTAMP_FORMATS,
    TimestampFormats,
    parse_double,
    parse_int,
    parse_timestamp,
)
from cartmill.functions.text import base_name, strip


def normalize_timestamps(
    df: DataFrame,
    columns: Iterable[str],
    forms: TimestampFormats = ALL_TIMESTAMP_FORMATS,
) -> DataFrame:
    return df.withColumns({name: parse_timestamp(col(name), forms) for name in columns})


def coerce_integers(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    return df.withColumns({name: parse_int(col(name)) for name in columns})


def coerce_floats(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    return df.withColumns({name: parse_double(col(name)) for name in columns})


def cast_to_schema(
    df: DataFrame, dataset: Dataset, forms: TimestampFormats = ALL_TIMESTAMP_FORMATS
) -> DataFrame:
    """Cast each business column to its declared type. Unparseable values become null; string columns are unchanged."""
    df = coerce_integers(df, dataset.columns_of(INT))
    df = coerce_floats(df, dataset.columns_of(DOUBLE))
    return normalize_timestamps(df, dataset.columns_of(TIMESTAMP), forms)


def clean_keys(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Trim string key columns and replace nulls with empty strings."""
    return df.withColumns(
        {name: coalesce(strip(col(name)), lit("")) for name in columns}
    )


def cast_categoricals(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast categorical codes to strings so they are not treated as numeric values."""
    return df.withColumns({name: col(name).cast("string") for name in columns})


def add_lineage_columns(files: DataFrame) -> DataFrame:
    """Add lineage columns for each file's records: arrival time as the load timestamp and base name as ``event_id``."""
    return files.withColumns(
        {
            "dv_load_timestamp": col("arrived_at"),
            "event_id": base_name(col("file_path")),
        }
    )
