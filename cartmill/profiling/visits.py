"""Profile the visits table and write the results as tables for plotting and feature selection."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from cartmill.datasets import (
    CATEGORICAL_COLUMNS,
    LABEL_CLASSES,
    COLLINEAR_COLUMNS,
    LABEL,
    MODEL_NUMERIC_COLUMNS,
    NUMERIC_COLUMNS,
    COLUMNS_BY_ROLE,
    SESSIONS,
)
from cartmill.ml.features import model_input
from cartmill.profiling import columns, pairs
from cartmill.profiling.numeric import NumericProfile, density_by_class
from cartmill.runtime import run_concurrently
from cartmill.sources.lake import Lake

PROFILE_NAMESPACE = "profile"
TEXT_COLUMNS = (*CATEGORICAL_COLUMNS, LABEL)


def describe_visits(visits: DataFrame, numeric_profile: NumericProfile) -> DataFrame:
    """Return summary statistics for all business columns. Statistics that do not apply to a column are null."""
    return numeric_profile.describe().unionByName(
        columns.describe_categories(visits, TEXT_COLUMNS), allowMissingColumns=True
    )


def write_profile(lake: Lake, visits: DataFrame) -> DataFrame:
    """Overwrite the lake's profile tables and return the ``column_summary`` table."""
    numeric_profile = NumericProfile(visits, NUMERIC_COLUMNS)
    is_model_feature = col("column_name").isin(*MODEL_NUMERIC_COLUMNS)
    builders = {
        "overview": lambda: columns.table_overview(visits.select(SESSIONS.columns)),
        "summary": lambda: describe_visits(visits, numeric_profile),
        "class_balance": lambda: columns.class_balance(visits, LABEL),
        "category_frequencies": lambda: columns.category_frequencies(
            visits, TEXT_COLUMNS
        ),
        "densities": lambda: density_by_class(
            visits, NUMERIC_COLUMNS, LABEL, LABEL_CLASSES
        ),
        "histograms": numeric_profile.histograms,
        "pair_counts": lambda: pairs.pair_distributions(visits, NUMERIC_COLUMNS),
        "correlations": lambda: pairs.correlation_matrix(visits, NUMERIC_COLUMNS),
        "box_stats": lambda: numeric_profile.box_stats().filter(is_model_feature),
        "outliers": lambda: numeric_profile.tukey_outliers().filter(is_model_feature),
        "model_input": lambda: model_input(visits),
    }

    def write_table(name: str) -> DataFrame:
        return lake.save(PROFILE_NAMESPACE, name, builders[name]())

    saved_dfs = run_concurrently(
        lake.spark, [partial(write_table, name) for name in builders]
    )
    tables = dict(zip(builders, saved_dfs, strict=True))
    return lake.save(
        PROFILE_NAMESPACE, "column_summary", _build_column_summary(visits, tables)
    )


def _build_column_summary(
    visits: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Build feature selection metrics per column: null, distinct and outlier counts, and the most correlated column."""
    name = col("column_name")
    numeric_values = columns.value_counts(visits, NUMERIC_COLUMNS, "double").select(
        name
    )
    distinct_counts = (
        numeric_values.union(tables["category_frequencies"].select(name))
        .groupBy(name)
        .count()
    )
    most_correlated = (
        tables["correlations"]
        .filter((col("column_a") != col("column_b")) & col("corr").isNotNull())
        .groupBy(col("column_a").alias("column_name"))
        .agg(F.min(struct(-F.abs("corr"), "column_b", "corr")).alias("closest"))
    )
    return (
        tables["overview"]
        .join(distinct_counts, "column_name", "left")
        .join(most_correlated, "column_name", "left")
        .join(tables["outliers"], "column_name", "left")
        .select(
            name,
            coalesce(
                *[
                    when(name.isin(*cols), role)
                    for role, cols in COLUMNS_BY_ROLE.items()
                ]
            ).alias("role"),
            "missing",
            coalesce("count", lit(0)).alias("distinct_values"),
            (~name.isin(*COLLINEAR_COLUMNS)).alias("kept"),
            col("closest.column_b").alias("closest_column"),
            col("closest.corr").alias("closest_corr"),
            "outliers",
        )
    )
