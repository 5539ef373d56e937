"""Data profiling jobs for the stored visits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartmill.datasets import (
    LABEL_CLASSES,
    LABEL,
    MODEL_NUMERIC_COLUMNS,
    NUMERIC_COLUMNS,
    COLUMNS_BY_ROLE,
    SESSIONS,
)
from cartmill.ml.features import select_by_role
from cartmill.profiling import columns, numeric, pairs
from cartmill.profiling.numeric import NumericProfile
from cartmill.profiling.visits import TEXT_COLUMNS, describe_visits, write_profile
from cartmill.sources.folder import TableFolder
from cartmill.sources.lake import Lake


def _read_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_by_role(
        TableFolder(spark, data_dir).stored(SESSIONS), *COLUMNS_BY_ROLE
    )


def _rename_rows_to_sessions(profile: DataFrame) -> DataFrame:
    return profile.withColumnRenamed("rows", "sessions")


def preview_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five visits with the lowest ids."""
    return columns.preview(_read_visits(spark, data_dir), "session_id")


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type and missing values of each column."""
    return columns.table_overview(
        _read_visits(spark, data_dir).select(SESSIONS.columns)
    )


def describe_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moments and exact quartiles for numeric columns, and the mode for all other columns."""
    visits = _read_visits(spark, data_dir)
    return describe_visits(visits, NumericProfile(visits, NUMERIC_COLUMNS))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and proportion of each label."""
    return _rename_rows_to_sessions(
        columns.class_balance(_read_visits(spark, data_dir), LABEL)
    )


def category_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and proportion of each value in the categorical and label columns."""
    return _rename_rows_to_sessions(
        columns.category_frequencies(_read_visits(spark, data_dir), TEXT_COLUMNS)
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation for every pair of numeric columns."""
    return pairs.correlation_matrix(_read_visits(spark, data_dir), NUMERIC_COLUMNS)


def density_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the density of each numeric column for buyers, non-buyers and all visits."""
    return numeric.density_by_class(
        _read_visits(spark, data_dir), NUMERIC_COLUMNS, LABEL, LABEL_CLASSES
    )


def histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with up to 50 bins for each numeric column."""
    return _rename_rows_to_sessions(
        NumericProfile(_read_visits(spark, data_dir), NUMERIC_COLUMNS).histograms()
    )


def pair_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram with 20 by 20 bins for every pair of numeric columns."""
    return _rename_rows_to_sessions(
        pairs.pair_distributions(_read_visits(spark, data_dir), NUMERIC_COLUMNS)
    )


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot quartiles and whiskers for the numeric model features."""
    return NumericProfile(
        _read_visits(spark, data_dir), MODEL_NUMERIC_COLUMNS
    ).box_stats()


def tukey_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report Tukey fences and outliers for the numeric model features."""
    return NumericProfile(
        _read_visits(spark, data_dir), MODEL_NUMERIC_COLUMNS
    ).tukey_outliers()


def approx_session_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of the numeric columns in a single pass."""
    return numeric.approx_quartiles(_read_visits(spark, data_dir), NUMERIC_COLUMNS)


def profile_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all profile tables and return a per-column summary for feature selection."""
    return write_profile(Lake.scratch(spark), _read_visits(spark, data_dir))
