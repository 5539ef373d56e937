"""Type-agnostic column profiling: table shape, null counts and category frequencies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    lit,
    min_by,
    nullif,
    posexplode,
    struct,
)

from cartmill.runtime import create_local_dataframe, get_schema_ddl


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], data_type: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot non-null values in one pass into a zero-based ``column_no`` and a ``value`` cast to ``data_type``."""
    values = array(*[col(name).cast(data_type) for name in columns])
    return df.select(*keep, posexplode(values).alias("column_no", "value")).dropna(
        subset="value"
    )


def column_name_from_index(
    columns: Sequence[str], index_col: str = "column_no"
) -> Column:
    """Look up a column name by index. Grouping by index is about twice as fast as grouping by name."""
    return lit(list(columns))[col(index_col)].alias("column_name")


def preview(df: DataFrame, order_by: str, num_rows: int = 5) -> DataFrame:
    return df.orderBy(order_by).limit(num_rows)


def table_overview(df: DataFrame) -> DataFrame:
    """Return each column's position, type, and non-null and null counts. Empty strings and zeros are not missing."""
    counts = df.agg(
        count("*").alias("row_count"), array(*map(count, df.columns)).alias("counts")
    )
    return counts.select(
        "row_count", posexplode("counts").alias("at", "non_null")
    ).select(
        column_name_from_index(df.columns, "at"),
        (col("at") + 1).alias("column_no"),
        lit([data_type for _, data_type in df.dtypes])[col("at")].alias("data_type"),
        "row_count",
        "non_null",
        (col("row_count") - col("non_null")).alias("missing"),
    )


def value_counts(
    df: DataFrame, columns: Sequence[str], data_type: str = "string"
) -> DataFrame:
    """Count the ``rows`` for each distinct non-null ``value`` in each column."""
    counts = (
        unpivot_columns(df, columns, data_type)
        .groupBy("column_no", "value")
        .agg(count("*").alias("rows"))
    )
    return counts.select(column_name_from_index(columns), "value", "rows")


def category_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each category's row count and ``share`` of all rows. Shares sum to less than 1 if a column has nulls."""
    share = col("rows") / df.agg(count("*")).scalar()
    counts = value_counts(df, columns)
    return counts.select(
        "column_name", col("value").alias("category"), "rows", share.alias("share")
    )


def class_balance(df: DataFrame, label_col: str) -> DataFrame:
    return category_frequencies(df, [label_col]).select(
        col("category").alias(label_col), "rows", "share"
    )


def describe_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's non-null count, distinct count and mode, breaking ties by the smallest value."""
    counts = value_counts(df, columns)
    # Add a zero count per column so that all-null columns still appear in the result.
    zero_counts = create_local_dataframe(
        df.sparkSession, [(name, None, 0) for name in columns], get_schema_ddl(counts)
    )
    return (
        counts.union(zero_counts)
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("non_null"),
            nullif(count("value"), lit(0)).alias("distinct_values"),
            min_by("value", struct(-col("rows"), "value")).alias("top_value"),
            nullif(F.max("rows"), lit(0)).alias("top_count"),
        )
    )
